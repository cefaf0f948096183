"""Podium classifier: trained on earlier seasons, scored on later ones, from pre-race facts only.

``compare_podium_models`` sets it beside tree ensembles, a support vector machine and the grid order.

Features are known before the start: grid slot (pit-lane and unknown starts last), qualifying
position and gap to the race's best qualifying time, and the driver's and team's podium rate
over earlier seasons. The model is MLlib logistic regression, trained and scored as
distributed DataFrame jobs; the fitted pipeline is saved for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.stats import spearman_by_group
from racemart.sources.saved import saved

FEATURES = ["grid_slot", "pit_lane_start", "quali_slot", "quali_gap_s", "driver_prior_rate", "team_prior_rate",
            "driver_prior_entries"]
BACK_OF_GRID = 40.0


def labelled(entries: DataFrame) -> DataFrame:
    """Entries with the label: podium finish (unclassified entries are not podiums)."""
    return entries.withColumn("label", F.coalesce(F.col("finish_position") <= 3, F.lit(False)).cast("double"))


def _prior_rates(e: DataFrame, who: str, prefix: str) -> DataFrame:
    """Podium rate and entry count of ``who`` over all seasons before each season it raced in."""
    per_year = e.where(F.col(who).isNotNull()).groupBy(who, "year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_p"))
    earlier = Window.partitionBy(who).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return per_year.select(
        who, "year",
        F.coalesce(F.sum("_p").over(earlier) / F.sum("_n").over(earlier), F.lit(0.0)).alias(f"{prefix}_prior_rate"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("double").alias(f"{prefix}_prior_entries"),
    )


def features(entries: DataFrame) -> DataFrame:
    """Pre-race features of every entry."""
    e = labelled(entries)
    # A race has one year. Naming it here lets a later choice of years drop the other entries before they are shuffled.
    race = Window.partitionBy("race_key", "year")
    grid = F.col("grid_position").cast("double")
    best = F.min(F.when(F.col("best_quali_time_s") < 9999, F.col("best_quali_time_s"))).over(race)
    gap = F.when(F.col("best_quali_time_s") < 9999, F.col("best_quali_time_s") - best)
    out = e.withColumns({
        "grid_slot": F.when(grid > 0, grid).otherwise(F.lit(BACK_OF_GRID)),
        "pit_lane_start": F.when(grid > 0, 0.0).otherwise(1.0),
        "quali_slot": F.coalesce(F.col("quali_position").cast("double"), F.lit(BACK_OF_GRID)),
        "quali_gap_s": F.coalesce(gap.cast("double"), F.lit(10.0)),
    })
    drivers = _prior_rates(e, "driver_name", "driver")
    teams = _prior_rates(e, "constructor_name", "team").drop("team_prior_entries")
    out = out.join(drivers, ["driver_name", "year"], "left").join(teams, ["constructor_name", "year"], "left")
    return out.fillna(0.0, subset=["driver_prior_rate", "team_prior_rate", "driver_prior_entries"])


def fit_podium_model(entries: DataFrame, last_train_year: int = 2021, model_path: str | None = None) -> PipelineModel:
    # Fitting would carry every column through the shuffles.
    train = features(entries).where(F.col("year") <= last_train_year).select(*FEATURES, "label")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_podium_model(model: PipelineModel, entries: DataFrame, first_test_year: int = 2022,
                       last_test_year: int = 2024) -> DataFrame:
    test = features(entries).where(F.col("year").between(first_test_year, last_test_year))
    scored = model.transform(test)
    return scored.select(
        "result_id", "race_key", "year",
        vector_to_array(F.col("probability"))[1].alias("podium_probability"),
        "label", "finish_position", "grid_position",
    )


def _auc(df: DataFrame, score: str) -> float | None:
    if df.where(F.col("label") == 1).isEmpty() or df.where(F.col("label") == 0).isEmpty():
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df))


def evaluate_podium_model(scored: DataFrame) -> DataFrame:
    """Test rows, ROC-AUC, F-score at 0.5, mean per-race Spearman and the grid-only baseline AUC."""
    spark = scored.sparkSession
    s = scored.withColumn("baseline", F.when(F.col("grid_position") > 0, -F.col("grid_position").cast("double"))
                          .otherwise(F.lit(-1e9)))
    # every figure below is a one-row aggregate, so fetching it is bounded
    c = s.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((F.col("podium_probability") >= 0.5) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("podium_probability") >= 0.5) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("podium_probability") < 0.5) & (F.col("label") == 1)).alias("fn"),
    ).first()
    classified = s.where(F.col("finish_position").isNotNull()).withColumn("_neg", -F.col("podium_probability"))
    per_race = spearman_by_group(classified, ["race_key"], "_neg", "finish_position", min_rows=5)
    mean_rho = per_race.agg(F.avg("spearman")).first()[0]
    denominator = 2 * c["tp"] + c["fp"] + c["fn"]
    f_score = 2 * c["tp"] / denominator if denominator else None
    row = (c["test_rows"], _auc(s, "podium_probability"), f_score, mean_rho, _auc(s, "baseline"))
    return spark.createDataFrame(
        [row], "test_rows bigint, auc double, f_score double, mean_race_spearman double, baseline_auc double")


def classifiers() -> dict:
    """The models to compare, each with the output column that ranks entries."""
    common = {"featuresCol": "features", "labelCol": "label"}
    return {
        "logistic_regression": (LogisticRegression(maxIter=50, regParam=0.001, **common), "probability"),
        "random_forest": (RandomForestClassifier(numTrees=60, maxDepth=7, seed=11, **common), "probability"),
        "support_vector_machine": (LinearSVC(maxIter=50, regParam=0.001, **common), "rawPrediction"),
        "boosted_trees": (GBTClassifier(maxIter=25, maxDepth=4, seed=11, **common), "probability"),
    }


def compare_podium_models(entries: DataFrame, last_train_year: int = 2021, last_test_year: int = 2024) -> DataFrame:
    """One row per model and one for the grid order: test rows, ROC-AUC, F-score of its yes or no, mean per-race Spearman.

    All models learn from the same entries up to ``last_train_year`` and score the same ones after it. A figure
    that is undefined, such as the AUC of test rows without a podium, is null.
    """
    ready = saved(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(entries)).select(
        "year", "race_key", "label", "finish_position", "grid_position", "features"))
    train = ready.where(F.col("year") <= last_train_year)
    test = ready.where((F.col("year") > last_train_year) & (F.col("year") <= last_test_year))
    grid = F.col("grid_position").cast("double")
    kept = ["race_key", "label", "finish_position"]
    scored = {"grid_only": test.select(*kept, F.when(grid > 0, -grid).otherwise(-1e9).alias("score"), F.coalesce(grid.between(1, 3), F.lit(False)).alias("yes"))}
    for name, (classifier, column) in classifiers().items():
        scored[name] = saved(classifier.fit(train).transform(test).select(
            *kept, vector_to_array(F.col(column))[1].alias("score"), (F.col("prediction") == 1).alias("yes")))
    rows = []
    for name, found in scored.items():  # five models; each figure is one number
        n, hits, said, podiums = found.agg(
            F.count("*"), F.count_if(F.col("yes") & (F.col("label") == 1)), F.count_if("yes"), F.count_if(F.col("label") == 1)).first()
        classified = found.where("finish_position IS NOT NULL").withColumn("placed", -F.col("score"))
        rho = spearman_by_group(classified, ["race_key"], "placed", "finish_position", min_rows=5).agg(F.avg("spearman")).first()[0]
        rows.append((name, n, _auc(found, "score"), 2 * hits / (said + podiums) if hits else 0.0, rho))
    return entries.sparkSession.createDataFrame(rows, "model string, test_rows bigint, auc double, f_score double, mean_race_spearman double")
