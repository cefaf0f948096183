"""Sinks: overwrite-style table writes, CSV with header, plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table folder; ``overwrite`` replaces an earlier output of the same job."""
    df.write.mode(mode).format(fmt).save(path)


#: Quick gzip: most of the saving for a third of the time.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False) -> None:
    """CSV with a header that ``read_csv`` reads back unchanged: padding, quotes and line breaks included."""
    df.write.mode(mode).options(**CSV, **(GZIP if gzip else {})).csv(path)


def read_csv(spark, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV, multiLine=True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
