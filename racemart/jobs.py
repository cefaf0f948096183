"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables (``<name>.parquet``). Jobs that need the warehouse use the
build published for exactly these inputs, building it first if there is none; the build and
every other output live under the session's ``spark.checkpoint.dir`` (a shared folder on a
cluster), in ``<checkpoint dir>/racemart/<fingerprint of the inputs>``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.plans import derived as D
from racemart.plans import reports as R
from racemart.plans import views as V
from racemart.plans.catalog import object_counts, register
from racemart.plans.cleaning import UNORDERED, clean_table
from racemart.plans.csv_folder import clean_folder, describe_cells
from racemart.plans.comparisons import dashboard_figures as _dashboard_figures, teammate_duels as _teammate_duels
from racemart.plans.missing import missing_results as _missing_results
from racemart.plans.pace import race_trace as _race_trace, stint_pace
from racemart.plans.warehouse import (
    NAMESPACE,
    Warehouse,
    build_warehouse as _build,
    cleaned_tables,
    constraint_report,
    load_lap_times,
    open_warehouse as _open,
    row_counts,
    write_clean_outputs,
)
from racemart.operators.cleaning import profile_columns
from racemart.operators.effects import two_way_effects
from racemart.functions.text import STANDARD_MISSING_TOKENS, MISSING_TOKENS
from racemart.sources.raw import RAW_TABLES, WAREHOUSE_SOURCES, read_raw
from racemart.sources.sinks import read_csv, write_table

#: Raise it with every change of a cleaning or loading rule, so that no build by the old rules is reused.
RULES_VERSION = 2


def work_root(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{root.rstrip('/')}/racemart"


def input_fingerprint(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> str:
    """Hash of the input files' paths, sizes and modification times, and of the version of the rules."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(f"{source_dir}/{{{','.join(names)}}}.*").select("path", "length", "modificationTime")
    )
    own = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(own)).first()
    return hashlib.sha1(f"{RULES_VERSION}|{source_dir}|{count}|{total}".encode()).hexdigest()[:16]


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    return f"{work_root(spark)}/{input_fingerprint(spark, source_dir)}"


def ensure_warehouse(spark: SparkSession, source_dir: str, rebuild: bool = False) -> Warehouse:
    root = warehouse_root(spark, source_dir)
    wh = None if rebuild else _open(spark, root)
    return _build(spark, source_dir, root) if wh is None else wh


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder was committed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _derived(wh: Warehouse, name: str, build) -> DataFrame:
    """A table derived from the published tables as they are now, written once and then reused.

    Its folder is named for the files that the tables consist of, so an append leads to a new one.
    """
    files = sorted(path for table in wh.tables().values() for path in table.inputFiles())
    path = f"{wh.path}/_derived/{hashlib.sha1(chr(10).join(files).encode()).hexdigest()[:16]}/{name}"
    if not _complete(wh.spark, path):
        write_table(build(), path, wh.fmt)
    return wh.spark.read.format(wh.fmt).load(path)


def entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched results of the published warehouse, materialised once per build."""
    wh = ensure_warehouse(spark, source_dir)
    return _derived(wh, "enriched_results", lambda: V.enriched_results(wh.tables()))


def _pits(spark, source_dir):
    return R.pit_entries(entries(spark, source_dir))


def _by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = ensure_warehouse(spark, source_dir)
    return _derived(wh, "spearman_by_race", lambda: R.spearman_by_race(V.ranking_dataset(wh.tables())))


def _tables(spark, source_dir):
    return ensure_warehouse(spark, source_dir).tables()


# ---------------------------------------------------------------- cleaning


def _clean(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return clean_table(name, read_raw(spark, source_dir, name, with_ordinal=name not in UNORDERED)).drop("_ord")
    job.__name__ = f"clean_{name}"
    job.__doc__ = f"The cleaned ``{name}`` table."
    return job


clean_circuits = _clean("circuits")
clean_constructors = _clean("constructors")
clean_drivers = _clean("drivers")
clean_status = _clean("status_codes")
clean_seasons = _clean("seasons")
clean_races = _clean("races")
clean_results = _clean("results")
clean_pit_stops = _clean("pit_stops")
clean_lap_times = _clean("lap_times")
clean_qualifying = _clean("qualifying")


def clean_all_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every raw table, write each as ``<name>_clean`` CSV, report rows in and out."""
    out_dir = f"{work_root(spark)}/clean/{input_fingerprint(spark, source_dir)}"
    cleaned = cleaned_tables(spark, source_dir)
    paths = write_clean_outputs(cleaned, out_dir)
    counts = None
    for name in RAW_TABLES:
        rows_in = read_raw(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = read_csv(spark, paths[name]).agg(F.count(F.lit(1)).alias("rows_out"))
        part = rows_in.select(F.lit(name).alias("table_name"), "rows_in").join(
            rows_out.select(F.lit(name).alias("table_name"), "rows_out"), "table_name")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def clean_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every CSV file in a folder, known or not, read the cleaned files back and describe their columns."""
    out_dir = f"{work_root(spark)}/clean-folder/{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    tables = clean_folder(spark, folder, out_dir)
    parts = [describe_cells(table, name) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, per-column missing counts (standard tokens, untrimmed) and repeated rows of raw races."""
    raw = read_raw(spark, source_dir, "races")
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    prof = profile_columns(raw, tokens=STANDARD_MISSING_TOKENS, trim=False)
    type_col = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return prof.select(
        "column_name",
        type_col[F.col("column_name")].alias("data_type"),
        F.col("missing").alias("null_count"),
        "n_rows",
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        "repeated_rows",
    )


def profile_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name in RAW_TABLES:
        prof = profile_columns(read_raw(spark, source_dir, name), table_name=name, tokens=MISSING_TOKENS, trim=True)
        part = prof.select("table_name", "column_name", "missing", "missing_pct", "n_rows", "repeated_rows")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- warehouse


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the warehouse from the raw tables; report each table's row count."""
    wh = ensure_warehouse(spark, source_dir, rebuild=True)
    register(wh)
    return row_counts(wh)


def open_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make a published warehouse readable by name in SQL, in a session that doesn't know it; count each object's rows."""
    register(ensure_warehouse(spark, source_dir))
    return object_counts(spark)


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return ensure_warehouse(spark, source_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The published ``{name}`` table (built first when absent)."
    return job


dim_circuit = _table("dim_circuit")
dim_driver = _table("dim_driver")
dim_constructor = _table("dim_constructor")
dim_status = _table("dim_status")
dim_race = _table("dim_race")
fact_race_results = _table("fact_race_results")
fact_qualifying = _table("fact_qualifying")
fact_pit_stops = _table("fact_pit_stops")


def fact_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lap-time fact table of the published warehouse, loaded on first use."""
    wh = ensure_warehouse(spark, source_dir)
    # The rejected rows are written last, so they tell whether an earlier load was complete.
    if _complete(spark, f"{wh.path}/_rejects_laps"):
        return wh.table("fact_lap_times")
    return load_lap_times(wh, clean_lap_times(spark, source_dir))


def missing_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why results of the raw export are absent from the reports: the file and row at fault, with the reason."""
    names = ["results", "races", "drivers", "constructors", "status_codes", "circuits"]
    return _missing_results(cleaned_tables(spark, source_dir, names=names), _tables(spark, source_dir))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraint_report(ensure_warehouse(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(ensure_warehouse(spark, source_dir)).select(
        F.lit(NAMESPACE).alias("schema_name"), "table_name", "row_count")


# ---------------------------------------------------------------- views


def vw_race_analysis(spark, source_dir):
    return V.race_analysis(_tables(spark, source_dir))


def vw_driver_season(spark, source_dir):
    return V.driver_season(_tables(spark, source_dir))


def vw_constructor_season(spark, source_dir):
    return V.constructor_season(_tables(spark, source_dir))


def vw_qualifying_vs_race(spark, source_dir):
    return V.qualifying_vs_race(_tables(spark, source_dir))


def vw_pitstop_strategy(spark, source_dir):
    return V.pitstop_strategy(_tables(spark, source_dir))


def pit_summary(spark, source_dir):
    return V.pit_summary(_tables(spark, source_dir))


def quali_results(spark, source_dir):
    return V.quali_results(_tables(spark, source_dir))


def ranking_dataset(spark, source_dir):
    return V.ranking_dataset(_tables(spark, source_dir))


def enriched_results(spark, source_dir):
    return entries(spark, source_dir)


def driver_form(spark, source_dir):
    return D.driver_form(_tables(spark, source_dir))


def championship_progress(spark, source_dir):
    return D.championship_progress(_tables(spark, source_dir))


def circuit_profile(spark, source_dir):
    return D.circuit_profile(_tables(spark, source_dir))


def driver_team_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected finish of every driver in an average car, and of every team's season with an average driver."""
    t = _tables(spark, source_dir)
    finishes = t["fact_race_results"].where("finish_position IS NOT NULL").join(t["dim_race"].select("race_key", "year"), "race_key")
    return two_way_effects(finishes, ["driver_key"], ["constructor_key", "year"], "finish_position").select(
        "driver_key", "constructor_key", "year", F.col("n").alias("entries"),
        (F.col("mean") + F.col("left_effect")).alias("driver_finish"), (F.col("mean") + F.col("right_effect")).alias("team_finish"))


def lap_time_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return stint_pace(clean_lap_times(spark, source_dir), clean_pit_stops(spark, source_dir))


def race_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _race_trace(clean_lap_times(spark, source_dir))


def teammate_duels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _teammate_duels(_tables(spark, source_dir))


def dashboard_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures for every choice of season, driver and team, saved as a table for the dashboard to read."""
    wh = ensure_warehouse(spark, source_dir)
    return _derived(wh, "dashboard_figures", lambda: _dashboard_figures(wh.tables()))


# ---------------------------------------------------------------- reports over entries


def overview(spark, source_dir):
    return R.overview(entries(spark, source_dir))


def key_column_nulls(spark, source_dir):
    return R.key_column_nulls(entries(spark, source_dir))


def podium_by_grid_band(spark, source_dir):
    return R.podium_by_grid_band(entries(spark, source_dir))


def podium_by_constructor(spark, source_dir):
    return R.podium_by_constructor(entries(spark, source_dir))


def points_histogram(spark, source_dir):
    return R.points_histogram(entries(spark, source_dir))


def podium_by_nationality(spark, source_dir):
    return R.podium_by_nationality(entries(spark, source_dir))


def constructor_wins_by_decade(spark, source_dir):
    return R.constructor_wins_by_decade(entries(spark, source_dir))


def top_driver_by_decade(spark, source_dir):
    return R.top_driver_by_decade(entries(spark, source_dir))


def constructor_points_by_year(spark, source_dir):
    return R.constructor_points_by_year(entries(spark, source_dir))


def top_drivers_by_wins(spark, source_dir):
    return R.top_drivers_by_wins(entries(spark, source_dir))


def grid_finish_sample(spark, source_dir):
    return R.grid_finish_sample(entries(spark, source_dir))


def held_position_by_band(spark, source_dir):
    return R.held_position_by_band(entries(spark, source_dir))


def grid_finish_corr_by_era(spark, source_dir):
    return R.grid_finish_corr_by_era(entries(spark, source_dir))


def era_sample(spark, source_dir):
    return R.era_sample(entries(spark, source_dir))


def podium_by_grid_slot(spark, source_dir):
    return R.podium_by_grid_slot(entries(spark, source_dir))


def pit_entries(spark, source_dir):
    return _pits(spark, source_dir)


def stops_density_by_era(spark, source_dir):
    return R.stops_density_by_era(_pits(spark, source_dir))


def finish_by_stop_count(spark, source_dir):
    return R.finish_by_stop_count(_pits(spark, source_dir))


def median_stop_by_year(spark, source_dir):
    return R.median_stop_by_year(_pits(spark, source_dir))


def median_stop_by_year_approx(spark, source_dir):
    return R.median_stop_by_year_approx(_pits(spark, source_dir))


def podium_by_stop_count(spark, source_dir):
    return R.podium_by_stop_count(_pits(spark, source_dir))


def numeric_correlations(spark, source_dir):
    return R.numeric_correlations(entries(spark, source_dir))


# ---------------------------------------------------------------- rank study


def spearman_by_race(spark, source_dir):
    return _by_race(spark, source_dir)


def spearman_summary(spark, source_dir):
    return R.spearman_summary(_by_race(spark, source_dir))


def spearman_histogram(spark, source_dir):
    return R.spearman_histogram(_by_race(spark, source_dir))


def spearman_by_season(spark, source_dir):
    return R.spearman_by_season(_by_race(spark, source_dir))


def spearman_by_season_approx(spark, source_dir):
    return R.spearman_by_season_approx(_by_race(spark, source_dir))


def predictable_races(spark, source_dir):
    return R.predictable_races(_by_race(spark, source_dir))


def eda_summary_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary text lines; also written as one text file next to the warehouse build."""
    wh = ensure_warehouse(spark, source_dir)
    e = entries(spark, source_dir)
    lines = R.summary_lines(R.overview(e), R.key_column_nulls(e), R.spearman_summary(_by_race(spark, source_dir)))
    out = f"{wh.path}/_reports/summary_text"
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(out)
    return lines


# ---------------------------------------------------------------- podium model


def podium_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the podium classifier on seasons up to 2021, save it, and score 2022-2024 entries."""
    from racemart.plans import model as M

    wh = ensure_warehouse(spark, source_dir)
    e = entries(spark, source_dir)
    fitted = M.fit_podium_model(e, model_path=f"{wh.path}/_models/podium")
    return M.score_podium_model(fitted, e).select("result_id", "race_key", "year", "podium_probability")


def podium_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four kinds of podium model and the plain grid order, scored on the same 2022-2024 entries."""
    from racemart.plans import model as M

    return M.compare_podium_models(entries(spark, source_dir))


def podium_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC, F-score and mean per-race Spearman of the classifier beside the grid baseline."""
    from racemart.plans import model as M

    wh = ensure_warehouse(spark, source_dir)
    e = entries(spark, source_dir)
    fitted = M.fit_podium_model(e, model_path=f"{wh.path}/_models/podium")
    return M.evaluate_podium_model(M.score_podium_model(fitted, e))


def podium_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each fact known before the start predicts the podium alone."""
    from racemart.plans import podiums

    return podiums.podium_factors(entries(spark, source_dir))


def predicted_podium(spark: SparkSession, source_dir: str) -> DataFrame:
    """The podium classifier's first three of every 2022-2024 race beside the actual podium."""
    from racemart.plans import podiums

    return podiums.predicted_podium(podium_model(spark, source_dir), _tables(spark, source_dir))


# ---------------------------------------------------------------- end-to-end report run


def report_tables(e: DataFrame, by_race: DataFrame) -> dict[str, DataFrame]:
    """Every report over one shared ``entries`` table and one per-race rank table."""
    pits = R.pit_entries(e)
    return {
        "overview": R.overview(e),
        "key_column_nulls": R.key_column_nulls(e),
        "podium_by_grid_band": R.podium_by_grid_band(e),
        "podium_by_constructor": R.podium_by_constructor(e),
        "points_histogram": R.points_histogram(e),
        "podium_by_nationality": R.podium_by_nationality(e),
        "constructor_wins_by_decade": R.constructor_wins_by_decade(e),
        "top_driver_by_decade": R.top_driver_by_decade(e),
        "constructor_points_by_year": R.constructor_points_by_year(e),
        "top_drivers_by_wins": R.top_drivers_by_wins(e),
        "grid_finish_sample": R.grid_finish_sample(e),
        "held_position_by_band": R.held_position_by_band(e),
        "grid_finish_corr_by_era": R.grid_finish_corr_by_era(e),
        "era_sample": R.era_sample(e),
        "podium_by_grid_slot": R.podium_by_grid_slot(e),
        "stops_density_by_era": R.stops_density_by_era(pits),
        "finish_by_stop_count": R.finish_by_stop_count(pits),
        "median_stop_by_year": R.median_stop_by_year(pits),
        "podium_by_stop_count": R.podium_by_stop_count(pits),
        "numeric_correlations": R.numeric_correlations(e),
        "spearman_by_race": by_race,
        "spearman_summary": R.spearman_summary(by_race),
        "spearman_histogram": R.spearman_histogram(by_race),
        "spearman_by_season": R.spearman_by_season(by_race),
        "predictable_races": R.predictable_races(by_race),
    }


def eda_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shared entries once, write every report as its own table and the summary text.

    Outputs go to ``<build>/_reports/<name>`` and are replaced on a rerun; returns each report's
    row count read back from what was written.
    """
    from racemart.plans.warehouse import run_together

    wh = ensure_warehouse(spark, source_dir)
    out = f"{wh.path}/_reports"
    e_path = f"{out}/_entries"
    write_table(V.enriched_results(wh.tables()), e_path, wh.fmt)
    e = spark.read.format(wh.fmt).load(e_path)
    write_table(R.spearman_by_race(V.ranking_dataset(wh.tables())), f"{out}/spearman_by_race", wh.fmt)
    by_race = spark.read.format(wh.fmt).load(f"{out}/spearman_by_race")
    tables = report_tables(e, by_race)
    run_together({name: (lambda n=name: write_table(tables[n], f"{out}/{n}", wh.fmt))
               for name in tables if name != "spearman_by_race"})
    lines = R.summary_lines(R.overview(e), R.key_column_nulls(e), R.spearman_summary(by_race))
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(f"{out}/summary_text")
    counts = None
    for name in tables:
        part = spark.read.format(wh.fmt).load(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
