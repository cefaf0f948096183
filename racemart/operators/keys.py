"""Dense surrogate keys without funnelling rows through one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.sources.saved import saved

_PID = "_key_pid"
_LOCAL = "_key_local"
_OFFSET = "_key_offset"


def with_dense_key(
    df: DataFrame,
    order_cols: list[str | Column],
    key_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering rows ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``Window.orderBy`` without a partition would sort every row in one task. Instead rows are
    range-partitioned on the order columns, sorted within each partition and numbered locally, and
    each partition's offset is the number of rows before it. The numbered rows are written to the
    checkpoint folder before they are counted: Spark samples the ranges anew for each plan, so
    counts taken from a second plan would not fit the rows of the first. With ties in the order
    columns the keys stay distinct and dense. ``start`` may be a literal or a one-row scalar column
    (for appends after a stored maximum).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    number = F.monotonically_increasing_id()
    tagged = saved(ranged.withColumn(_LOCAL, number)).select(
        *[F.col(f"`{c}`") for c in df.columns], F.shiftright(_LOCAL, 33).alias(_PID),
        F.col(_LOCAL).bitwiseAND(F.lit(2**33 - 1)).alias(_LOCAL),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(key_col, (start_col + F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("bigint"))
        .drop(_PID, _LOCAL, _OFFSET)
    )
