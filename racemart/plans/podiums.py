"""What leads to a podium: how well single facts predict it, and the predicted podium beside the actual one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.plans.model import labelled

FACTORS = ["grid_position", "quali_position", "driver_key", "constructor_name", "circuit_name", "driver_nationality"]


def podium_factors(entries: DataFrame, last_train_year: int = 2021, last_test_year: int = 2024) -> DataFrame:
    """Per factor known before the start: the ROC-AUC of its values' earlier podium rates on later entries.

    A value's score is its share of podiums up to ``last_train_year``; values not seen by then get the share of all
    entries. Null is a value like any other. The AUC is null if all later entries have the same outcome.
    """
    value = lambda name: F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("value"))
    long = labelled(entries).where(F.col("year") <= last_test_year).select(
        (F.col("year") <= last_train_year).alias("early"), "label", F.explode(F.array(*map(value, FACTORS))).alias("f")).select("early", "label", "f.*")
    counts = long.groupBy("factor", "value").agg(*[
        F.count_if(when & (F.col("label") == label)).alias(name)
        for name, when, label in (("early_yes", F.col("early"), 1), ("early_no", F.col("early"), 0), ("yes", ~F.col("early"), 1), ("no", ~F.col("early"), 0))])
    whole = Window.partitionBy("factor")
    seen = F.col("early_yes") + F.col("early_no")
    overall = F.try_divide(F.sum("early_yes").over(whole), F.sum(seen).over(whole))
    scored = counts.withColumns({"seen": seen, "score": F.coalesce(F.try_divide(F.col("early_yes"), seen), overall)})
    by_score = scored.groupBy("factor", "score").agg(
        F.count_if(F.col("seen") > 0).alias("training_values"), F.sum(F.when(F.col("seen") == 0, F.col("yes") + F.col("no")).otherwise(0)).alias("unseen"),
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    below = Window.partitionBy("factor").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("beaten", F.col("yes") * (F.coalesce(F.sum("no").over(below), F.lit(0)) + F.col("no") / 2))
    return ranked.groupBy("factor").agg(
        F.sum("training_values").alias("training_values"), F.sum(F.col("yes") + F.col("no")).alias("test_rows"), F.sum("unseen").alias("unseen_rows"),
        F.try_divide(F.sum("beaten"), F.sum("yes").cast("double") * F.sum("no")).alias("auc"))


def predicted_podium(scored: DataFrame, t: dict[str, DataFrame], places: int = 3) -> DataFrame:
    """For each race with scored entries and each podium place: the predicted driver, the actual one, and whether the prediction took part in the podium.

    ``scored`` has ``result_id`` and ``podium_probability``. A driver counts with the best entry; equal probabilities go
    to the lower driver id, a shared place to the lower result id. Races with too few drivers have null predictions.
    """
    facts = t["fact_race_results"].select("result_id", "race_key", "driver_key", "finish_position")
    entries = scored.select("result_id", "podium_probability").join(facts, "result_id").join(t["dim_driver"].select("driver_key", "driver_id"), "driver_key")
    best = entries.groupBy("race_key", "driver_id").agg(
        F.max("podium_probability").alias("podium_probability"), F.coalesce(F.min("finish_position") <= places, F.lit(False)).alias("hit"))
    order = Window.partitionBy("race_key").orderBy(F.desc("podium_probability"), "driver_id")
    predicted = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).withColumnRenamed("driver_id", "predicted_driver_id")
    actual = entries.where(F.col("finish_position") <= places).groupBy("race_key", F.col("finish_position").cast("int").alias("place")).agg(
        F.min_by("driver_id", "result_id").alias("actual_driver_id"))
    podiums = entries.select("race_key").distinct().withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(places))))
    races = t["dim_race"].select("race_key", "race_id", "year", "race_name")
    return podiums.join(races, "race_key").join(predicted, ["race_key", "place"], "left").join(actual, ["race_key", "place"], "left").select(
        "race_id", "year", "race_name", "place", "predicted_driver_id", "podium_probability", "actual_driver_id", "hit")
