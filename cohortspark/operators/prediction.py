"""Predictions tested where the model has not been trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.cox import SingularDesignError
from cohortspark.operators.weighting import logistic_fit
from cohortspark.session import checkpoint_dir


def tested_elsewhere(rows: DataFrame, place: str, outcome: str, terms: list[str]) -> DataFrame:
    """Per ``place``, how a logistic model of all other places predicts its 0/1 ``outcome``.

    ``expected_deaths`` sums the probabilities, ``auc`` is the share of pairs of a dead and a surviving
    patient that they put in the right order, and ``brier`` their mean squared error. All three are null
    where the other places give no model. One model is fitted per place, so places must be few, such as
    the centres of a hospital group.
    """
    checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy(place, outcome, *terms).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    chance = F.lit(None).cast("double")
    for (value,) in counts.select(place).distinct().orderBy(place).collect():
        try:
            fit = logistic_fit(rows.where(F.col(place) != value), outcome, terms)
        except SingularDesignError:
            continue
        chance = F.when(F.col(place) == value, 1 / (1 + F.exp(-fit.log_odds()))).otherwise(chance)

    dead = F.when(F.col(outcome) == 1, F.col("n")).otherwise(0)
    error = F.col("n") * (F.col(outcome) - F.col("p")) * (F.col(outcome) - F.col("p"))
    # One row per probability: as many as there are combinations of covariates, not patients.
    levels = counts.withColumn("p", chance).groupBy(place, "p").agg(F.sum("n").alias("n"), F.sum(dead).alias("dead"), F.sum(error).alias("error"))
    alive = F.col("n") - F.col("dead")
    below = F.coalesce(F.sum(alive).over(Window.partitionBy(place).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = levels.withColumn("ordered", F.when(F.col("p").isNotNull(), F.col("dead") * (below + alive / 2)))
    pairs = F.sum("dead") * F.sum(alive)
    return ordered.groupBy(place).agg(
        F.sum("n").alias("patients"),
        F.sum("dead").alias("deaths"),
        F.sum(F.col("n") * F.col("p")).alias("expected_deaths"),
        F.when(pairs > 0, F.sum("ordered") / pairs).alias("auc"),
        (F.sum("error") / F.sum("n")).alias("brier"),
    )
