"""Cutting lineage in the shared folder of the session."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session without ``spark.checkpoint.dir`` gets a new temporary folder, which suits one machine only.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint folder, so that a lost executor costs no rerun."""
    folder(frame.sparkSession)
    return frame.checkpoint()
