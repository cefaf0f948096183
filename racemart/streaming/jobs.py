"""Streaming cleaning, running stop summaries and the exactly-once results load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from racemart.operators.constraints import check_rows, loaded_rows, rejected_rows
from racemart.plans.cleaning import clean_results, lap_time_cells, lap_time_seconds, pit_stop_rows
from racemart.plans.warehouse import Warehouse, keyed, result_candidates
from racemart.schemas import FACT_RACE_RESULTS
from racemart.sources.raw import ORDINAL
from racemart.sources.sinks import write_table


def _source(spark: SparkSession, landing_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def stream_clean_lap_times(
    spark: SparkSession, landing_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Clean arriving lap times and append every row not seen in this or an earlier batch.

    The output itself tells which rows were seen, so they needn't fit in the executors' memory. A batch that is
    repeated after a stop adds only what its first attempt had not written yet.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        cells = lap_time_cells(batch)
        columns = cells.columns
        rows, earlier = cells.withColumn("_seen", F.lit(False)), _read_or_none(batch.sparkSession, output_dir)
        if earlier is not None:
            rows = rows.unionByName(earlier.select(*columns, F.lit(True).alias("_seen")))
        new = rows.groupBy(*columns).agg(F.max("_seen").alias("_seen")).where(~F.col("_seen")).drop("_seen")
        write_table(lap_time_seconds(new), output_dir, mode="append")

    writer = (_source(spark, landing_dir, schema, max_files).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def pit_summary_rows(rows: DataFrame) -> DataFrame:
    """Per (raceid, driverid) stop count, mean, total, least and greatest duration."""
    d = F.col("pit_duration_s")
    return rows.groupBy("raceid", "driverid").agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.avg(d).alias("avg_duration_s"),
        F.sum(d).alias("total_pit_time_s"),
        F.min(d).alias("min_stop_s"),
        F.max(d).alias("max_stop_s"),
    )


def stream_pit_summary(
    spark: SparkSession, landing_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep a running stop summary per race and driver id as pit stops arrive.

    Repeated rows are dropped by streaming dedup state; the aggregation state is updated per
    batch and the summary table is rewritten from the complete result after every batch.
    """
    rows = pit_stop_rows(_source(spark, landing_dir, schema, max_files)).dropDuplicates()
    summary = pit_summary_rows(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, output_dir)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stream_results_load(
    spark: SparkSession, landing_dir: str, schema: StructType, warehouse: Warehouse, output_dir: str,
    rejects_dir: str, checkpoint_dir: str, max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Load arriving results into a results fact table, each valid entry exactly once.

    Every micro-batch is cleaned and looked up against the published dimensions like the batch
    load, with the same rules. A ``result_id`` already loaded by an earlier batch breaks
    uniqueness. Batch ``b`` is written to ``batch=b`` folders with overwrite, so replaying a
    batch after a restart rewrites it instead of appending twice; keys continue from the
    largest key of the earlier batches.
    """
    dims = warehouse.tables()

    def load(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_results(batch.withColumn(ORDINAL, F.monotonically_increasing_id()))
        candidates = result_candidates(cleaned, dims)
        earlier = _read_or_none(spark, output_dir)
        if earlier is not None:
            earlier = earlier.where(F.col("batch") != batch_id)
        existing = None if earlier is None else earlier.select("result_id")
        checked = check_rows(FACT_RACE_RESULTS, candidates, order_col=ORDINAL, existing_keys=existing)
        staged = f"{output_dir}_staging/batch={batch_id}"
        write_table(checked, staged)
        checked = spark.read.parquet(staged)
        start = 0
        if earlier is not None:
            start = earlier.agg(F.coalesce(F.max("result_key"), F.lit(0))).first()[0]
        out = keyed(FACT_RACE_RESULTS, loaded_rows(checked), ["result_id"], start)
        write_table(out, f"{output_dir}/batch={batch_id}")
        write_table(rejected_rows(checked, FACT_RACE_RESULTS.name), f"{rejects_dir}/batch={batch_id}")

    writer = (_source(spark, landing_dir, schema, max_files).writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()

