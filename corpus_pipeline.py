"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and the folder of source tables.
Its result is written before the next stage reads it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.llm.contamination import mark_benchmark_passages
from racemart.llm.packing import pack
from racemart.llm.queries import labelled, read
from racemart.sources.saved import folder
from racemart.llm.secrets import redact
from racemart.llm.simhash import keep_one_of_each
from racemart.llm.toxicity import toxicity, train_chain


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that the classifier chain, trained on the labelled ones, calls toxic."""
    labels = labelled(spark, source_dir)
    chain = train_chain(docs, labels, ("toxic_junk", "toxic"))
    return docs.where(toxicity(F.col("text"), chain)[1] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of the benchmark."""
    marked = mark_benchmark_passages(docs, read(spark, source_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text."""
    text = docs.withColumn("text", redact(F.col("text")))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; stage results stay in the session's checkpoint folder."""
    docs, base = read(spark, source_dir, "documents"), f"{folder(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
