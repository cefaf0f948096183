"""Loading the star schema: six dimensions and three facts, validated before publishing.

Each table is built in three steps:

1. *candidates*: the cleaned rows renamed and parsed into wide types, with lookups of the
   dimension keys (left joins, so a missing parent leaves a NULL key);
2. *checks*: every rule of the table's ``TableSpec`` evaluated per row; the checked rows are
   written once to a staging folder, which cuts the lineage and lets the loaded rows, the
   rejected rows and the rule counts all be read from the same files;
3. *load*: the rows breaking no rule get a dense surrogate key (rank of the natural id, so a
   rebuild gives the same keys) and are written with the declared types.

Nothing is visible to readers until every table and check is written: publishing flips one
marker file to the new build folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from racemart.functions.dates import calendar_parts, iso_date, parse_day_first, time_of_day
from racemart.functions.durations import strict_seconds
from racemart.functions.numbers import to_decimal, to_whole
from racemart.functions.rules import QUALI_SENTINEL, best_time, keyword_classify, outcome_flags
from racemart.functions.text import full_name
from racemart.operators.constraints import (
    TableSpec,
    cast_to_spec,
    check_rows,
    loaded_rows,
    rejected_rows,
    rule_counts,
)
from racemart.operators.keys import with_dense_key
from racemart.plans.cleaning import UNORDERED, clean_table
from racemart.schemas import (
    DIM_CIRCUIT,
    DIM_CONSTRUCTOR,
    DIM_DATE,
    DIM_DRIVER,
    DIM_RACE,
    DIM_STATUS,
    FACT_LAP_TIMES,
    FACT_PIT_STOPS,
    FACT_QUALIFYING,
    FACT_RACE_RESULTS,
    RESULT_FLAGS,
    WAREHOUSE_TABLES,
)
from racemart.sources.raw import ORDINAL, RAW_TABLES, read_raw
from racemart.sources.sinks import write_csv, write_table

DATE_START = "1950-01-01"
DATE_END = "2024-12-31"
CURRENT = "_current"
#: Catalog namespace under which tables and views are registered.
NAMESPACE = "racemart_dw"


def _pick(df: DataFrame, name: str, type_name: str = "string") -> Column:
    """The column if present, else a typed NULL (optional source columns)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name)


def _ordinal(df: DataFrame) -> list[Column]:
    return [F.col(ORDINAL)] if ORDINAL in df.columns else []


# ---------------------------------------------------------------- candidates


def dim_date_rows(spark: SparkSession, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Every day from ``start`` to ``end``; ``date_key`` counts days from 1."""
    d0, d1 = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    days = spark.range(0, (d1 - d0).days + 1)
    full = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    out = days.select((F.col("id") + 1).alias("date_key"), full.alias("full_date"))
    return out.withColumns(calendar_parts(F.col("full_date")))


def circuit_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("circuitid").alias("circuit_id"),
        F.col("circuitref").alias("circuit_ref"),
        F.col("name").alias("circuit_name"),
        _pick(clean, "location").alias("location"),
        _pick(clean, "country").alias("country"),
        to_decimal(_pick(clean, "lat"), 9, 6).alias("latitude"),
        to_decimal(_pick(clean, "lng"), 9, 6).alias("longitude"),
        to_whole(_pick(clean, "alt"), "bigint").alias("altitude_m"),
        _pick(clean, "url").alias("url"),
        *_ordinal(clean),
    )


def driver_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("driverid").alias("driver_id"),
        F.col("driverref").alias("driver_ref"),
        _pick(clean, "number").alias("driver_number"),
        _pick(clean, "code").alias("driver_code"),
        full_name(_pick(clean, "forename"), _pick(clean, "surname")).alias("full_name"),
        iso_date(_pick(clean, "dob")).alias("date_of_birth"),
        _pick(clean, "nationality").alias("nationality"),
        _pick(clean, "url").alias("url"),
        *_ordinal(clean),
    )


def constructor_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("constructorid").alias("constructor_id"),
        F.col("constructorref").alias("constructor_ref"),
        F.col("name").alias("constructor_name"),
        _pick(clean, "nationality").alias("nationality"),
        _pick(clean, "url").alias("url"),
        *_ordinal(clean),
    )


def status_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(
        F.col("statusid").alias("status_id"),
        F.col("status"),
        keyword_classify(F.col("status")).alias("status_group"),
        *_ordinal(clean),
    )


def race_candidates(clean: DataFrame, dim_date: DataFrame, dim_circuit: DataFrame) -> DataFrame:
    """Races with their date and circuit keys looked up (NULL on a miss)."""
    # dim_date has a fixed size (one row per day of the covered seasons), so broadcasting it is safe.
    dates = F.broadcast(dim_date.select(F.col("full_date").alias("_race_date"), "date_key"))
    circuits = dim_circuit.select(F.col("circuit_id").alias("circuitid"), "circuit_key")
    races = clean.withColumn("_race_date", parse_day_first(F.col("date")))
    joined = races.join(dates, "_race_date", "left").join(circuits, "circuitid", "left")
    return joined.select(
        F.col("raceid").alias("race_id"),
        F.col("year"),
        F.col("round"),
        F.col("name").alias("race_name"),
        F.col("date_key"),
        F.col("circuit_key"),
        *[iso_date(_pick(joined, c)).alias(c) for c in ("fp1_date", "fp2_date", "fp3_date", "quali_date", "sprint_date")],
        *_ordinal(joined),
    )


def _race_lookup(dim_race: DataFrame) -> DataFrame:
    return dim_race.select(F.col("race_id").alias("raceid"), "race_key", "date_key")


def _driver_lookup(dim_driver: DataFrame) -> DataFrame:
    return dim_driver.select(F.col("driver_id").alias("driverid"), "driver_key")


def _constructor_lookup(dim_constructor: DataFrame) -> DataFrame:
    return dim_constructor.select(F.col("constructor_id").alias("constructorid"), "constructor_key")


def _decimal_of_double(c: Column, scale: int) -> Column:
    return F.round(c.try_cast("decimal(38,12)"), scale)


def result_candidates(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Results with race, driver, team and status keys; the date key comes from the race."""
    status = dims["dim_status"].select(F.col("status_id").alias("statusid"), "status_key")
    joined = (
        clean.join(_race_lookup(dims["dim_race"]), "raceid", "left")
        .join(_driver_lookup(dims["dim_driver"]), "driverid", "left")
        .join(_constructor_lookup(dims["dim_constructor"]), "constructorid", "left")
        .join(status, "statusid", "left")
    )
    return joined.select(
        "race_key", "driver_key", "constructor_key", "status_key", "date_key",
        F.col("resultid").alias("result_id"),
        F.col("grid").alias("grid_position"),
        to_whole(F.col("position"), "bigint").alias("finish_position"),
        F.col("positionorder").alias("position_order"),
        F.col("positiontext").alias("position_text"),
        _decimal_of_double(F.col("points"), 2).alias("points"),
        F.col("laps").alias("laps_completed"),
        F.col("milliseconds").alias("race_time_ms"),
        F.col("fastestlap").alias("fastest_lap"),
        F.col("rank").alias("fastest_lap_rank"),
        _decimal_of_double(strict_seconds(_pick(joined, "fastestlaptime")), 4).alias("fastest_lap_time_s"),
        to_decimal(_pick(joined, "fastestlapspeed"), 8, 3).alias("fastest_lap_speed"),
        *_ordinal(joined),
    )


def qualifying_candidates(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Qualifying rows with keys; session times re-read from the text by the strict rule."""
    joined = (
        clean.join(_race_lookup(dims["dim_race"]), "raceid", "left")
        .join(_driver_lookup(dims["dim_driver"]), "driverid", "left")
        .join(_constructor_lookup(dims["dim_constructor"]), "constructorid", "left")
    )
    return joined.select(
        F.col("qualifyid").alias("qualify_id"),
        "race_key", "driver_key", "constructor_key", "date_key",
        F.col("position").alias("quali_position"),
        *[_decimal_of_double(strict_seconds(_pick(joined, q)), 4).alias(f"{q}_time_s") for q in ("q1", "q2", "q3")],
        *_ordinal(joined),
    )


def pit_stop_candidates(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    joined = (
        clean.join(_race_lookup(dims["dim_race"]), "raceid", "left")
        .join(_driver_lookup(dims["dim_driver"]), "driverid", "left")
    )
    return joined.select(
        "race_key", "driver_key", "date_key",
        F.col("stop").alias("stop_number"),
        F.col("lap").alias("lap_number"),
        time_of_day(_pick(joined, "time")).alias("pit_time_of_day"),
        _decimal_of_double(F.col("pit_duration_s"), 4).alias("pit_duration_s"),
        F.col("milliseconds").alias("pit_duration_ms"),
        *_ordinal(joined),
    )


def lap_time_candidates(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    joined = (
        clean.join(_race_lookup(dims["dim_race"]), "raceid", "left")
        .join(_driver_lookup(dims["dim_driver"]), "driverid", "left")
    )
    return joined.select(
        "race_key", "driver_key", "date_key",
        F.col("lap").alias("lap_number"),
        F.col("position").alias("lap_position"),
        _decimal_of_double(F.col("lap_time_s"), 4).alias("lap_time_s"),
        F.col("milliseconds").alias("lap_time_ms"),
    )


# ---------------------------------------------------------------- finishing


def declared(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Rows that have their surrogate key, projected to the declared types, with the columns that follow from others."""
    out = cast_to_spec(spec, rows)
    if spec.name == FACT_RACE_RESULTS.name:
        out = out.withColumns(outcome_flags(F.col("finish_position"), F.col("points")))
    if spec.name == FACT_QUALIFYING.name:
        out = out.withColumn(
            "best_quali_time_s", best_time(F.col("q3_time_s"), F.col("q2_time_s"), F.col("q1_time_s"),
                                           sentinel=QUALI_SENTINEL)
        )
    return out


def keyed(spec: TableSpec, loaded: DataFrame, order_cols: list[str], start: int | Column = 0) -> DataFrame:
    """Loaded rows with the dense surrogate key, projected to the declared types."""
    return declared(spec, with_dense_key(loaded, order_cols, spec.key, start=start))


KEY_ORDER = {
    "dim_circuit": ["circuit_id"],
    "dim_driver": ["driver_id"],
    "dim_constructor": ["constructor_id"],
    "dim_status": ["status_id"],
    "dim_race": ["race_id"],
    "fact_race_results": ["result_id"],
    "fact_qualifying": ["qualify_id"],
    "fact_pit_stops": ["race_key", "driver_key", "stop_number", "lap_number", "pit_time_of_day",
                       "pit_duration_ms", "pit_duration_s"],
    "fact_lap_times": ["race_key", "driver_key", "lap_number"],
}


def checked_candidates(spec: TableSpec, candidates: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    order = ORDINAL if ORDINAL in candidates.columns else None
    return check_rows(spec, candidates, order_col=order, existing_keys=existing_keys)


# ---------------------------------------------------------------- warehouse folder


@dataclass
class Warehouse:
    """A published warehouse: ``root/<build>/<table>`` folders and a marker naming the build.

    ``moved`` names the folders of tables that were replaced since the build; the marker lists them, too.
    """

    spark: SparkSession
    root: str
    build: str
    fmt: str = "parquet"
    namespace: str = NAMESPACE
    moved: dict[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.build}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{self.moved.get(name, name)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.table_path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {s.name: self.table(s.name) for s in WAREHOUSE_TABLES}

    def refresh(self) -> None:
        """Make rows appended to the folders visible under the tables' registered names."""
        for spec in WAREHOUSE_TABLES:
            if self.spark.catalog.tableExists(f"{self.namespace}.{spec.name}"):
                self.spark.catalog.refreshTable(f"{self.namespace}.{spec.name}")


def open_warehouse(spark: SparkSession, root: str, fmt: str = "parquet") -> Warehouse | None:
    """The published build under ``root``, or None when nothing was published there."""
    try:
        lines = [row[0].strip() for row in spark.read.text(f"{root}/{CURRENT}").collect()]
    except AnalysisException:
        return None
    builds = [line for line in lines if "=" not in line]
    if not builds:
        return None
    return Warehouse(spark, root, builds[0], fmt, moved=dict(line.split("=") for line in lines if "=" in line))


def publish(spark: SparkSession, root: str, build: str, moved: dict[str, str] | None = None) -> None:
    lines = [build, *(f"{name}={folder}" for name, folder in (moved or {}).items())]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/{CURRENT}")


def load_table(
    wh: Warehouse,
    spec: TableSpec,
    candidates: DataFrame,
    existing_keys: DataFrame | None = None,
    key_start: int | Column = 0,
) -> DataFrame:
    """Check, stage, key and write one table; returns the written table."""
    spark = wh.spark
    staged = f"{wh.path}/_staging/{spec.name}"
    write_table(checked_candidates(spec, candidates, existing_keys), staged, wh.fmt)
    checked = spark.read.format(wh.fmt).load(staged)
    write_table(keyed(spec, loaded_rows(checked), KEY_ORDER[spec.name], key_start), wh.table_path(spec.name), wh.fmt)
    return wh.table(spec.name)


def staged_candidates(wh: Warehouse, name: str) -> DataFrame:
    return wh.spark.read.format(wh.fmt).load(f"{wh.path}/_staging/{name}")


def cleaned_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet", names=RAW_TABLES) -> dict[str, DataFrame]:
    """Cleaned DataFrames of the raw tables, carrying the export-order ordinal."""
    return {n: clean_table(n, read_raw(spark, source_dir, n, fmt, with_ordinal=n not in UNORDERED)) for n in names}


def run_together(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark jobs from driver threads; single-task jobs then share the cores."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}


def write_clean_outputs(cleaned: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each cleaned table as ``<name>_clean``, gzipped CSV with a header, replacing earlier output."""
    paths = {name: f"{out_dir}/{name}_clean" for name in cleaned}
    run_together({name: (lambda n=name: write_csv(cleaned[n].drop(ORDINAL), paths[n], gzip=True)) for name in cleaned})
    return paths


def load_dimensions(wh: Warehouse, cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    spark = wh.spark

    def load_dates() -> DataFrame:
        write_table(checked_candidates(DIM_DATE, dim_date_rows(spark)), f"{wh.path}/_staging/dim_date", wh.fmt)
        write_table(cast_to_spec(DIM_DATE, loaded_rows(staged_candidates(wh, "dim_date"))), wh.table_path("dim_date"), wh.fmt)
        return wh.table("dim_date")

    dims = run_together({
        "dim_date": load_dates,
        "dim_circuit": lambda: load_table(wh, DIM_CIRCUIT, circuit_candidates(cleaned["circuits"])),
        "dim_driver": lambda: load_table(wh, DIM_DRIVER, driver_candidates(cleaned["drivers"])),
        "dim_constructor": lambda: load_table(wh, DIM_CONSTRUCTOR, constructor_candidates(cleaned["constructors"])),
        "dim_status": lambda: load_table(wh, DIM_STATUS, status_candidates(cleaned["status_codes"])),
    })
    dims["dim_race"] = load_table(
        wh, DIM_RACE, race_candidates(cleaned["races"], dims["dim_date"], dims["dim_circuit"])
    )
    return dims


def load_facts(wh: Warehouse, cleaned: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return run_together({
        "fact_race_results": lambda: load_table(wh, FACT_RACE_RESULTS, result_candidates(cleaned["results"], dims)),
        "fact_qualifying": lambda: load_table(wh, FACT_QUALIFYING, qualifying_candidates(cleaned["qualifying"], dims)),
        "fact_pit_stops": lambda: load_table(wh, FACT_PIT_STOPS, pit_stop_candidates(cleaned["pit_stops"], dims)),
    })


def constraint_report(wh: Warehouse) -> DataFrame:
    """(table_name, column_name, rule, n) over the staged candidates of all nine tables."""
    out = None
    for spec in WAREHOUSE_TABLES:
        part = rule_counts(staged_candidates(wh, spec.name), spec.name)
        out = part if out is None else out.unionByName(part)
    return out


def rejects_report(wh: Warehouse) -> DataFrame:
    out = None
    for spec in WAREHOUSE_TABLES:
        part = rejected_rows(staged_candidates(wh, spec.name), spec.name)
        out = part if out is None else out.unionByName(part)
    return out


def row_counts(wh: Warehouse) -> DataFrame:
    """Exact row count of each published table, by name."""
    out = None
    for spec in WAREHOUSE_TABLES:
        part = wh.table(spec.name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    source_format: str = "parquet",
    fmt: str = "parquet",
) -> Warehouse:
    """Clean the raw files, load and validate every table, then publish the build under ``root``.

    Cleaned tables go to ``root/clean/<name>_clean``; tables, rejects and checks to a new
    build folder, which becomes visible only when the marker is flipped at the end. A rerun
    therefore never appends twice and a stopped run leaves the previous build published.
    """
    cleaned = cleaned_tables(spark, source_dir, source_format)
    return build_from_cleaned(spark, cleaned, root, fmt)


def build_from_cleaned(spark: SparkSession, cleaned: dict[str, DataFrame], root: str, fmt: str = "parquet") -> Warehouse:
    """The build and publish steps of ``build_warehouse`` for already cleaned tables."""
    build = "build-" + uuid.uuid4().hex[:12]
    wh = Warehouse(spark, root, build, fmt)
    with ThreadPoolExecutor(max_workers=1) as side:
        # the cleaned CSV outputs are not read by the loads, so they are written alongside them
        clean_done = side.submit(write_clean_outputs, cleaned, f"{root}/clean")
        dims = load_dimensions(wh, cleaned)
        load_facts(wh, cleaned, dims)
        clean_done.result()
    run_together({
        "checks": lambda: write_table(constraint_report(wh), f"{wh.path}/_rule_counts", fmt),
        "rejects": lambda: write_table(rejects_report(wh), f"{wh.path}/_rejects", fmt),
    })
    publish(spark, root, build)
    return wh


def append_batch(wh: Warehouse, cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Append a later batch of races and their entries to a published warehouse.

    New rows go through the same candidates and rules as a full load. Ids already loaded
    break uniqueness (so a repeated or restarted append adds nothing), pit stops already
    present for the same race, driver and stop are skipped, and surrogate keys continue from
    each table's stored maximum in the order of the new natural ids. Returns the appended rows, which
    also stay in a log folder of their own, written before the table is touched.
    """
    spark = wh.spark
    token = uuid.uuid4().hex[:12]
    dims = wh.tables()
    added: dict[str, DataFrame] = {}

    def append(spec: TableSpec, candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
        staged = f"{wh.path}/_staging_append/{token}/{spec.name}"
        write_table(checked_candidates(spec, candidates, existing), staged, wh.fmt)
        checked = spark.read.format(wh.fmt).load(staged)
        start = wh.table(spec.name).agg(F.coalesce(F.max(spec.key), F.lit(0))).first()[0]
        new_rows = keyed(spec, loaded_rows(checked), KEY_ORDER[spec.name], start)
        out = f"{wh.path}/_appended/{token}/{spec.name}"
        write_table(new_rows, out, wh.fmt)
        new_rows = spark.read.format(wh.fmt).load(out)
        new_rows.write.mode("append").format(wh.fmt).save(wh.table_path(spec.name))
        write_table(rejected_rows(checked, spec.name), f"{wh.path}/_rejects_append/{token}/{spec.name}", wh.fmt)
        return new_rows

    races = race_candidates(cleaned["races"], dims["dim_date"], dims["dim_circuit"])
    added["dim_race"] = append(DIM_RACE, races, dims["dim_race"].select("race_id"))
    dims["dim_race"] = wh.table("dim_race")
    added["fact_race_results"] = append(FACT_RACE_RESULTS, result_candidates(cleaned["results"], dims),
                                        dims["fact_race_results"].select("result_id"))
    added["fact_qualifying"] = append(FACT_QUALIFYING, qualifying_candidates(cleaned["qualifying"], dims),
                                      dims["fact_qualifying"].select("qualify_id"))
    stop_key = ["race_key", "driver_key", "stop_number"]
    stops = pit_stop_candidates(cleaned["pit_stops"], dims).join(
        dims["fact_pit_stops"].select(*stop_key), stop_key, "left_anti")
    added["fact_pit_stops"] = append(FACT_PIT_STOPS, stops, None)
    wh.refresh()
    return added


def load_lap_times(wh: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Load cleaned lap times into a further fact table of a published warehouse; rows that break a rule are set aside."""
    laps = load_table(wh, FACT_LAP_TIMES, lap_time_candidates(cleaned, wh.tables()))
    write_table(rejected_rows(staged_candidates(wh, FACT_LAP_TIMES.name), FACT_LAP_TIMES.name), f"{wh.path}/_rejects_laps", wh.fmt)
    return laps
