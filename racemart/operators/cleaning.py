"""Generic cleaning and profiling operators.

All of them are single projections or aggregations, so Catalyst keeps them inside whole-stage
code generation and pushes column pruning through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from racemart.functions.numbers import to_double, to_whole
from racemart.functions.text import (
    BASIC_MISSING_TOKENS,
    MISSING_TOKENS,
    is_missing,
    normalize_header,
    null_if_token,
    unicode_trim,
)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename headers by the header rule; refuse names that collide after normalising."""
    names = [normalize_header(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def clean_text(
    df: DataFrame,
    trim: bool = True,
    tokens: Iterable[str] = MISSING_TOKENS,
    trim_first: bool = True,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Trim string cells (optionally) and null whole-cell missing tokens, in one ``select``.

    ``trim_first=True`` trims, then nulls, so a padded token such as ``' \\N '`` becomes NULL and a
    NULL never turns back into text. ``trim_first=False`` nulls the untrimmed cell first.
    """
    tokens = tuple(tokens)
    targets = set(string_columns(df, exclude))

    def fix(name: str) -> Column:
        c = F.col(name)
        if name not in targets:
            return c
        if not trim:
            out = null_if_token(c, tokens)
        elif trim_first:
            out = null_if_token(unicode_trim(c), tokens)
        else:
            out = unicode_trim(null_if_token(c, tokens))
        return out.alias(name)

    return df.select(*[fix(c) for c in df.columns])


def null_tokens(df: DataFrame, tokens: Iterable[str] = BASIC_MISSING_TOKENS) -> DataFrame:
    """Null whole string cells equal to a missing token."""
    return clean_text(df, trim=False, tokens=tokens)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string column."""
    targets = set(string_columns(df))
    return df.select(*[unicode_trim(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Make the listed columns numeric; unreadable values become NULL and absent columns are skipped.

    Integer types accept whole numbers written as decimals (``3.0``); ``double`` drops NaN.
    """
    def fix(name: str) -> Column:
        t = types.get(name)
        if t is None:
            return F.col(name)
        if t in ("double", "float"):
            return to_double(F.col(name)).cast(t).alias(name)
        return to_whole(F.col(name), t).alias(name)

    return df.select(*[fix(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, NULLs comparing equal (a partial-aggregate ``distinct``)."""
    return df.distinct()


def dedup_keep_first(df: DataFrame, keys: list[str], order_col: str, keep_order_col: bool = False) -> DataFrame:
    """Keep the first row of each key by ``order_col`` (file order).

    Written as a grouped ``min_by`` so partial aggregation collapses repeats of a hot key on the
    map side before the shuffle; a window would send every row of a key to one task.
    ``order_col`` is dropped unless ``keep_order_col``.
    """
    rest = [c for c in df.columns if c not in keys and (keep_order_col or c != order_col)]
    out_cols = [c for c in df.columns if keep_order_col or c != order_col]
    if not rest:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*out_cols)


def profile_columns(
    df: DataFrame,
    table_name: str | None = None,
    tokens: Iterable[str] = MISSING_TOKENS,
    trim: bool = True,
) -> DataFrame:
    """One row per column with its missing-cell count, plus the table's row and repeated-row counts.

    Missing means NULL or (after trimming when ``trim``) equal to a token. Repeated rows are rows
    minus distinct rows. One aggregation computes every count.
    """
    tokens = tuple(tokens)
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("n_distinct"),
        *[F.count_if(is_missing(F.col(c), tokens, trim)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "n_rows",
        "n_distinct",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                               F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
        ).alias("p"),
    ).select("n_rows", "n_distinct", "p.*")
    out = stacked.select(
        *([F.lit(table_name).alias("table_name")] if table_name is not None else []),
        "column_name",
        "position",
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("n_rows") > 0, F.col("missing") * 100.0 / F.col("n_rows")).alias("missing_pct"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("repeated_rows"),
    )
    return out


def sample_n(df: DataFrame, n: int, seed: int, tie_cols: list[str] | None = None) -> DataFrame:
    """A seeded sample of up to ``n`` rows without replacement.

    Each row gets a pseudo-random rank from a hash of the seed and its own values; the ``n`` lowest are
    kept. Ranks are first counted in some hundred size classes, a tenth wide each, and rows above the class that
    holds the last one wanted are left out. So little more than the sample is sorted, however large the table.
    """
    cols = tie_cols or df.columns
    ranked = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    share = F.greatest(F.col("_h") / 2.0**64 + 0.5, F.lit(2.0**-64))
    ranked = ranked.withColumn("_size", F.floor(F.log2(share) * 8).cast("int"))
    before = Window.orderBy("_size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy("_size").agg(F.count("*").alias("_n")).select("_size", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # 513 classes at most
    wanted = F.broadcast(sizes.where(F.col("_before") < n).select("_size"))
    return ranked.join(wanted, "_size", "left_semi").orderBy("_h", *cols).limit(n).drop("_h", "_size")
