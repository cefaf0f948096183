"""Reading the raw race-results exports.

Raw tables are read as exported, one row per line. The scan can attach a file-order ordinal
(``_ord``) taken from the file metadata, so keep-first rules follow export order without
forcing the table through a single partition.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.sources.files import entries
from racemart.sources.sinks import read_csv

# The raw tables of one export, by table name.
RAW_TABLES = (
    "circuits", "constructors", "drivers", "status_codes", "seasons",
    "races", "results", "qualifying", "pit_stops", "lap_times",
)
# Tables the warehouse loads (seasons and lap times are cleaned but not loaded).
WAREHOUSE_SOURCES = (
    "circuits", "constructors", "drivers", "status_codes", "races", "results", "qualifying", "pit_stops",
)
ORDINAL = "_ord"


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    with_ordinal: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Read one raw table (``<source_dir>/<name>.<fmt>``; a file or a folder of parts).

    ``as_text`` casts every column to its raw text. ``with_ordinal`` adds ``_ord``, ordered like
    the export: a bigint (file rank, row index) for Parquet, a struct (file path, block start,
    position within the split) for CSV.
    """
    return read_table(spark, table_path(source_dir, name, fmt), fmt, with_ordinal, as_text)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", with_ordinal: bool = False, as_text: bool = False) -> DataFrame:
    """``read_raw`` for a table at any path. CSV cells may hold line breaks, so each CSV file is read by one task."""
    if fmt == "csv":
        df = read_csv(spark, path)
    else:
        df = spark.read.format(fmt).load(path)
    cols = [F.col(f"`{c}`").cast("string").alias(c) if as_text else F.col(f"`{c}`") for c in df.columns]
    if not with_ordinal:
        return df.select(*cols)
    if fmt == "parquet":
        return _with_parquet_ordinal(spark, df, cols)
    ordinal = F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("i"),
    )
    return df.select(*cols, ordinal.alias(ORDINAL))


def _normal_path(path: str) -> str:
    return re.sub(r"^file:/+", "/", path)


def _with_parquet_ordinal(spark: SparkSession, df: DataFrame, cols: list) -> DataFrame:
    """``_ord = file_rank << 40 | row_index``: one bigint, so aggregations over it stay hash-based.

    Files are ranked by path (part files sort in export order). The rank table has one row per
    input file, a size bounded by the listing Spark already holds, so it is broadcast.
    """
    files = sorted({_normal_path(p) for p in df.inputFiles()})
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.select(*cols, row_index.alias(ORDINAL))
    ranks = spark.createDataFrame(list(enumerate(files)), "_file_rank bigint, _file string")
    file_col = F.regexp_replace(F.col("_metadata.file_path"), r"^file:/+", "/")
    tagged = df.select(*cols, file_col.alias("_file"), row_index.alias("_row"))
    joined = tagged.join(F.broadcast(ranks), "_file")
    ordinal = F.shiftleft(F.col("_file_rank"), 40) + F.col("_row")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], ordinal.alias(ORDINAL))


def csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Every CSV file in a folder, or folder of part files named like one: path by lower-cased name without the ending.

    Hidden and other files are passed over. Two names that differ only in case raise an error.
    """
    found: dict[str, str] = {}
    for name, path in entries(spark, folder):
        if name.lower().endswith(".csv") and name[0] not in "._":
            stem = name[:-4].lower()
            if stem in found:
                raise ValueError(f"{found[stem]} and {path} name the same table")
            found[stem] = path
    return found
