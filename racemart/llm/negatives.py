"""Hard negatives by a vertical scan: other-label rows that score close below an anchor's positives.

Rows are packed into blocks that keep one column of numbers per dimension. For a batch of anchors the columns are
read in descending order of the anchors' magnitudes, so that scores soon come near their final values. What the
unread columns can still add lies between the sums of their least and greatest contributions. Rows that can't
reach a place of any anchor leave the block, until only exact scores are left.

Every anchor meets every row: the work is a given set of queries against all rows. Rows and anchors are dealt to a
grid whose cells hold a bounded number of both, and a cell keeps only the few best rows of each anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.llm.vectors import matrix, usable
from racemart.sources.saved import saved

BLOCK_ROWS, PACK_ROWS = 4096, 1024
#: Rows and anchors that meet in one cell of the grid at most, and cells to aim for while blocks are few.
CELL_ROWS, CELL_ANCHORS, CELLS = 2**18, 2**16, 64
#: Anchors scanned at once, and columns read between two looks at the rows left.
BATCH, STEP = 64, 32


def scan(anchors: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of all pairs whose score lies between the anchor's ``least`` and ``most``."""
    order = np.argsort(-np.abs(anchors).sum(axis=0), kind="stable")
    anchors = anchors[:, order]
    ends = np.sort(np.stack([anchors * columns.min(axis=1)[order], anchors * columns.max(axis=1)[order]]), axis=0)
    left, score = np.arange(columns.shape[1]), np.zeros((len(anchors), columns.shape[1]), columns.dtype)
    for at in range(0, len(order), STEP):
        read = columns[order[at : at + STEP]]
        score += anchors[:, at : at + STEP] @ (read if len(left) == columns.shape[1] else read[:, left])
        low, high = ends[:, :, at + STEP :].sum(axis=2)
        fits = (score >= (least - high)[:, None]) & (score <= (most - low)[:, None])
        if at + STEP < len(order) and 2 * np.count_nonzero(some := fits.any(axis=0)) < len(left):
            left, score = left[some], score[:, some]
    who, row = np.nonzero(fits)
    return who, left[row], score[who, row]


def _best(found: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` best of each place, as columns of place, score and id; ties go to the smaller id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
    return found[:, rank < n]


def _search(blocks: list[tuple], anchors: np.ndarray, ids: np.ndarray, label: int, windows: np.ndarray, same: bool, n: int) -> np.ndarray:
    """The ``n`` best rows in each window of scores of each anchor: place (anchor times windows plus window), score and id.

    The anchors share a label; rows must have it, too, or another one. Rows below what a window holds so far are passed over.
    """
    width = windows.shape[1]
    least, most = windows[..., 0].astype(float), windows[..., 1].astype(float)
    closed = least > most
    least[closed], most[closed] = np.inf, -np.inf
    last = np.full(least.shape, np.iinfo(np.int64).max)  # id of the last row held, which decides between equal scores
    best = np.empty((3, 0), np.int64)
    for row_ids, labels, columns in blocks:
        begin, end = np.searchsorted(labels, [label, label + 1])
        for part in [slice(begin, end)] if same else [slice(0, begin), slice(end, len(labels))]:
            if part.start == part.stop:
                continue
            who, row, score = scan(anchors, columns[:, part], least.min(axis=1), most.max(axis=1))
            found, score = row_ids[part][row][:, None], score[:, None]
            beats = (score > least[who]) | (score == least[who]) & (found <= last[who])
            pair, window = np.nonzero(beats & (score <= most[who]) & (found != ids[who][:, None]))
            if len(pair):
                best = _best(np.hstack([best, np.stack([who[pair] * width + window, score[pair, 0].astype(np.int64), found[pair, 0]])]), n)
                full, held = np.unique(best[0], return_counts=True)
                ends = (np.cumsum(held) - 1)[held == n]
                least.flat[full[held == n]], last.flat[full[held == n]] = best[1][ends], best[2][ends]
    return best


def _packed(rows: DataFrame, count: int, width: int, kind: np.dtype, extra: str | None = None) -> DataFrame:
    """Rows dealt to ``count`` packs: ids and labels as 64-bit integers and the vectors by column, ordered by label."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["label", "id"])
        packed = {"pack": [frame["pack"].iloc[0]], "ids": [frame["id"].to_numpy(np.int64).tobytes()], "labels": [frame["label"].to_numpy(np.int64).tobytes()],
                  "columns": [matrix(frame["vector"], width, kind).T.tobytes()]}
        if extra:
            packed[extra] = [np.concatenate(frame[extra].to_numpy()).astype(np.int64).tobytes()]
        return pd.DataFrame(packed)

    names = ["ids", "labels", "columns", *[extra] * bool(extra)]
    dealt = rows.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("pack").applyInPandas(pack, "pack int, " + ", ".join(f"{name} binary" for name in names))


def _searched(blocks: DataFrame, packs: DataFrame, grid: tuple[int, int], kinds: tuple[np.dtype, type], same: bool, n: int, share: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``n`` best rows of each anchor per cell of the grid, or those within ``share`` percent of each of its ``scores``."""
    stored, exact = kinds

    def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
        return ids, labels, np.frombuffer(row["columns"], stored).reshape(-1, len(ids)).astype(exact)

    def run(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = [unpacked(row) for row in held.to_dict("records")]
        for pack in asked.to_dict("records") if rows else []:
            ids, labels, columns = unpacked(pack)
            windows = np.tile([-(2**53), 2**53], (len(ids), 1, 1))
            if "scores" in pack:
                scores = np.frombuffer(pack["scores"], np.int64).reshape(len(ids), -1)
                windows = np.stack([-(-share[0] * scores // 100), share[1] * scores // 100], axis=2)
            starts = np.flatnonzero(np.diff(labels, prepend=labels[0] - 1))
            for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                for at in range(start, end, BATCH):
                    own = slice(at, min(at + BATCH, end))
                    place, score, row = _search(rows, np.ascontiguousarray(columns[:, own].T), ids[own], labels[at], windows[own], same, n)
                    found.append(pd.DataFrame({"id": ids[own][place // windows.shape[1]], "place": place % windows.shape[1], "found": row, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({name: np.empty(0, np.int64) for name in ("id", "place", "found", "score")})

    def dealt(frame: DataFrame, own: int) -> DataFrame:
        """Each pack in one line of the grid, and a copy of it for every cell there."""
        cell = [F.pmod("pack", F.lit(grid[own])).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(grid[1 - own] - 1)))]
        keys = [c.alias(name) for c, name in zip(cell, ("across", "down") if own == 0 else ("down", "across"), strict=True)]
        # Cells are few and cost much, so they get tasks of their own.
        return frame.select("*", *keys).repartition(2 * grid[0] * grid[1], "across", "down")

    cells = [dealt(frame, own).groupBy("across", "down") for own, frame in enumerate((blocks, packs))]
    return cells[0].cogroup(cells[1]).applyInPandas(run, "id long, place long, found long, score long")


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score just below it.

    ``vectors`` has vectors of whole numbers and whole-number labels; ``anchors`` is a condition on its rows. A
    score is the inner product with the anchor; ties go to the smaller id. Positives are the anchor's best
    other rows of its label. Negatives have another label and ``low`` to ``high`` percent of the positive's score.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component take no part. Of rows that share an id, the one with the
    smallest label, then vector, counts. Shorter vectors are padded with zeros. A positive without negatives has
    no row. Raises ``ValueError`` for numbers so large that scores would not be exact.
    """
    keep = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col))
    chosen = vectors.where(keep).select(
        F.col(id_col).cast("long").alias("id"), F.struct(
            F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    rows = saved(chosen.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    count, asked, width, largest = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if (width or 0) * (largest or 0) ** 2 >= 2**53:
        raise ValueError(f"components up to {largest} are too large for exact scores")
    n_blocks, n_packs = -(-count // BLOCK_ROWS) or 1, -(-asked // PACK_ROWS) or 1
    grid = max(-(-count // CELL_ROWS), min(n_blocks, CELLS)), -(-asked // CELL_ANCHORS) or 1
    # Sums of whole numbers are exact in 32-bit floats, too, while they stay below 2**24.
    kinds = np.min_scalar_type(-(largest or 0) - 1), np.float32 if (width or 0) * (largest or 0) ** 2 < 2**24 else np.float64
    blocks = saved(_packed(rows.drop("anchor"), n_blocks, width or 0, kinds[0]))
    queries = rows.where("anchor").drop("anchor")

    def first(frame: DataFrame, keys: list[str], n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "found"))
        return frame.withColumn("rank", place).where(F.col("rank") <= n)

    packs = _packed(queries, n_packs, width or 0, kinds[0])
    best = saved(first(_searched(blocks, packs, grid, kinds, True, positives), ["id"], positives))
    # The scores of an anchor's positives in order; -1, which no negative can match, fills the places of missing ones.
    listed = best.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("by_rank")).select(
        "id", F.array(*[F.coalesce(F.try_element_at("by_rank", F.lit(i + 1)), F.lit(-1)).alias(str(i)) for i in range(positives)]).alias("scores"))
    packs = _packed(queries.join(listed, "id"), n_packs, width or 0, kinds[0], "scores")
    found = first(_searched(blocks, packs, grid, kinds, False, negatives, (low, high)), ["id", "place"], negatives)
    asked_for = best.select("id", (F.col("rank") - 1).cast("long").alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(asked_for, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
