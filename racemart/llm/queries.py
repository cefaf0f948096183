"""Each operator over its whole table: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.llm import quality, secrets
from racemart.llm.contamination import find_benchmark_passages
from racemart.llm.licenses import scan_licenses
from racemart.llm.packing import pack
from racemart.llm.passages import remove_repeated_passages
from racemart.llm.shards import shuffle_into_shards
from racemart.llm.simhash import near_duplicates
from racemart.llm.toxicity import toxicity, train_chain


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, with where its fixed phrases stand."""
    starts, labels = F.col("places.start"), F.col("places.label")
    return scan_licenses(read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    return near_duplicates(read(spark, source_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document after a uniform shuffle into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read(spark, source_dir, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the basic quality rules, and whether a document passes the whole cascade."""
    text = F.coalesce("text", F.lit(""))
    judged = quality.judge(read(spark, source_dir, "documents"))
    counted = judged.select("doc_id", "rejected_by", text.alias("text"), quality.words(text).alias("words")).select(
        "doc_id", "rejected_by", F.size("words").cast("long").alias("n_words"),
        quality.word_chars(F.col("text")).alias("word_chars"), quality.n_symbols(F.col("text")).alias("n_symbols"),
        quality.n_dup_lines(F.col("text")).alias("n_dup_lines"), quality.n_repeat_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage, its similarity and where it starts."""
    return find_benchmark_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def secret_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where secrets stand in every document: counts per fixed pattern and all spans."""
    spans = read(spark, source_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return spans.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048, one row per piece."""
    return pack(read(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    return remove_repeated_passages(read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity categories of the labelled documents; abusive junk is the easier call, so it comes first."""
    return read(spark, source_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_junk"), "toxic")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic."""
    docs = read(spark, source_dir, "documents")
    chain = train_chain(docs, labelled(spark, source_dir), ("toxic_junk", "toxic"))
    return docs.select("doc_id", toxicity(F.col("text"), chain).alias("p")).select(
        "doc_id", (F.col("p")[1] >= 0.5).alias("toxic"), F.col("p")[1].alias("toxic_probability"), F.col("p")[0].alias("toxic_junk_probability"))
