"""Conversations as single training strings with a loss mask, by DataFrame expressions only.

A block of turns by one role reads ``<turn>role<text>first text<next>second text</turn>`` and a line
break. A control string inside a text gets a backslash after its ``<`` (one more if it has some), so
texts can neither open nor close a turn, and ``read_turns`` gives them back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(\\*(?:<CONTROLS>))".replace("<CONTROLS>", "turn>|/turn>|text>|next>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + CONTROL, "<$1")


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", learned: str = "assistant",
) -> DataFrame:
    """One row per conversation: id, ``formatted`` and ``loss_runs``.

    ``loss_runs`` alternates, in code points of ``formatted``, between text to skip and text to learn:
    each struct says how much to ``skip`` and then to ``take``, once for every turn by ``learned``.
    Turns stand by turn number, then role, then text, nulls first; repeated rows all stay. A null role
    or text is empty. Rows with a null id make one conversation. A conversation is one string, so it
    must fit into a row.
    """
    own = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            escape(F.coalesce(role_col, F.lit(""))).alias("role"),
            escape(F.coalesce(text_col, F.lit(""))).alias("text"),
        ).alias("turn"),
    )
    rows = own.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def other(turn: Column, at: Column) -> Column:
        """Whether the turn at this place, if any, has another role."""
        return ~F.get("turns", at)["role"].eqNullSafe(turn["role"])

    def piece(turn: Column, i: Column) -> Column:
        opens = F.when((i == 0) | other(turn, i - 1), F.concat(F.lit("<turn>"), turn["role"], F.lit("<text>")))
        closes = F.when(other(turn, i + 1), F.lit("</turn>\n"))
        return F.struct(
            opens.otherwise(F.lit("<next>")).alias("before"), turn["text"].alias("text"),
            closes.otherwise(F.lit("")).alias("after"), (turn["role"] == learned).alias("learn"),
        )

    def run(state: Column, part: Column) -> Column:
        """Close a run at each learned text; carry what is skipped meanwhile."""
        skip = state["skip"] + F.length(part["before"])
        size, after = F.length(part["text"]), F.length(part["after"])
        done = F.array(F.struct(skip.alias("skip"), size.alias("take")))
        return F.when(part["learn"], F.struct(after.alias("skip"), F.concat(state["runs"], done).alias("runs"))).otherwise(
            F.struct((skip + size + after).alias("skip"), state["runs"].alias("runs")))

    start = F.struct(F.lit(0).alias("skip"), F.array().cast("array<struct<skip:int,take:int>>").alias("runs"))
    return rows.select("id", F.transform("turns", piece).alias("pieces")).select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", start, run)["runs"].alias("loss_runs"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    blocks = F.filter(F.split(formatted, "</turn>\n", -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, "<text>", 2)
        role = unescape(F.regexp_replace(parts[0], "^<turn>", ""))
        return F.transform(F.split(parts[1], "<next>", -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, in order, unescaped turn by turn."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def step(state: Column, run: Column) -> Column:
        begin = state["at"] + run["skip"]
        text = unescape(F.substring(formatted, begin, run["take"]))
        return F.struct((begin + run["take"]).alias("at"), F.concat(state["text"], text).alias("text"))

    return F.aggregate(loss_runs, start, step)["text"]
