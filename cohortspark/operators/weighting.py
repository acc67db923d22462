"""Inverse-probability weighting: patients of two groups made comparable by their covariates.

A logistic model gives every patient the probability of being in the group that they are in; weighted
by its inverse, both groups have the covariates of the whole population. The model is fitted by Newton
steps over distinct covariate patterns with their counts. Only sums of the size of the model reach the
Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.operators.cox import ConvergenceError, SingularDesignError
from cohortspark.session import checkpoint_dir


@dataclass(frozen=True)
class LogisticFit:
    """Intercept and slopes on covariates that are centred and divided by their deviation."""

    terms: list[str]
    coef: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_odds(self) -> Column:
        scaled = [(F.col(t) - F.lit(float(m))) / F.lit(float(d)) for t, m, d in zip(self.terms, self.means, self.deviations)]
        return sum((F.lit(float(b)) * x for b, x in zip(self.coef[1:], scaled)), F.lit(float(self.coef[0])))


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i, n)]


def _symmetric(row, name: str, n: int) -> np.ndarray:
    matrix = np.zeros((n, n))
    for i, j in _pairs(n):
        matrix[i, j] = matrix[j, i] = row[f"{name}{i}_{j}"]
    return matrix


def logistic_fit(rows: DataFrame, group: str, terms: list[str], max_steps: int = 40) -> LogisticFit:
    """Maximum likelihood of ``group`` = 1 given ``terms``, without a penalty.

    Raises SingularDesignError when only one group is present or covariates depend linearly on each
    other, and ConvergenceError when covariates tell the groups apart so well that no finite maximum
    exists.
    """
    spark, n = rows.sparkSession, len(terms)
    checkpoint_dir(spark)
    x = [F.col(f"x{i}") for i in range(n)]
    patterns = (
        rows.select(F.col(group).cast("int").alias("y"), *[F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)])
        .groupBy(*[f"x{i}" for i in range(n)])
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").cast("double").alias("ones"))
        .checkpoint()
    )
    count = F.col("n")
    total = patterns.agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), *[F.sum(count * x[i]).alias(f"m{i}") for i in range(n)]).first()
    if not total["n"] or total["ones"] in (0.0, total["n"]):
        raise SingularDesignError(f"only one value of {group} is present")
    means = np.array([total[f"m{i}"] / total["n"] for i in range(n)])
    centred = [x[i] - F.lit(float(means[i])) for i in range(n)]
    spread = _symmetric(patterns.agg(*[(F.sum(count * centred[i] * centred[j]) / total["n"]).alias(f"c{i}_{j}") for i, j in _pairs(n)]).first(), "c", n)
    deviations = np.sqrt(np.diag(spread))
    if (deviations <= 1e-12 * np.maximum(np.abs(means), 1.0)).any() or np.linalg.eigvalsh(spread / np.outer(deviations, deviations)).min() < 1e-10:
        raise SingularDesignError(f"the covariates {terms} are constant or linearly dependent")

    z = [F.lit(1.0), *[c / F.lit(float(d)) for c, d in zip(centred, deviations)]]
    size = n + 1

    def evaluate(coef: np.ndarray):
        eta = sum((F.lit(float(b)) * z[i] for i, b in enumerate(coef)), F.lit(0.0))
        known = patterns.withColumn("eta", eta).withColumn("p", 1 / (1 + F.exp(-F.col("eta"))))
        # log(1 + e^eta) without overflow
        softplus = F.greatest("eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("eta")))
        sums = [F.sum(F.col("ones") * F.col("eta") - count * softplus).alias("likelihood")]
        sums += [F.sum((F.col("ones") - count * F.col("p")) * z[i]).alias(f"g{i}") for i in range(size)]
        sums += [F.sum(count * F.col("p") * (1 - F.col("p")) * z[i] * z[j]).alias(f"h{i}_{j}") for i, j in _pairs(size)]
        row = known.agg(*sums).first()
        return row["likelihood"], np.array([row[f"g{i}"] for i in range(size)]), _symmetric(row, "h", size)

    coef = np.zeros(size)
    coef[0] = np.log(total["ones"] / (total["n"] - total["ones"]))
    likelihood, gradient, information = evaluate(coef)
    for _ in range(max_steps):
        if np.linalg.eigvalsh(information).min() <= 1e-12 * total["n"]:
            break  # fitted probabilities run into 0 and 1
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-9:
            return LogisticFit(terms, coef + step, means, deviations)
        for _ in range(30):
            tried = evaluate(coef + step)
            if tried[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        coef, (likelihood, gradient, information) = coef + step, tried
    raise ConvergenceError(f"no finite maximum: the covariates {terms} separate the values of {group}")


def with_weights(rows: DataFrame, group: str, fit: LogisticFit) -> DataFrame:
    """``rows`` with ``weight``, one over the fitted probability of the group that the row is in."""
    away = F.when(F.col(group) == 1, -fit.log_odds()).otherwise(fit.log_odds())
    return rows.withColumn("weight", 1 + F.exp(away))


def weighted_survival(weighted: DataFrame, *groups: str) -> DataFrame:
    """Per group, a value of each column in ``groups``: patients, deaths, survival at the end with and without weights, and how many equally
    weighted patients would tell as much."""
    died = F.col("event") == 1
    days = weighted.groupBy(*groups, "time").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(died).alias("deaths"),
        F.sum("weight").alias("weight"),
        F.coalesce(F.sum(F.when(died, F.col("weight"))), F.lit(0.0)).alias("weight_died"),
        F.sum(F.col("weight") * F.col("weight")).alias("square"),
    )
    later = Window.partitionBy(*groups).orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = days.withColumn("at_risk", F.sum("patients").over(later)).withColumn("weight_at_risk", F.sum("weight").over(later))
    # On the last day everybody may die; rounding must not leave a trace of weight then.
    share = F.when(F.col("deaths") == F.col("at_risk"), 1.0).otherwise(F.col("weight_died") / F.col("weight_at_risk"))
    return left.groupBy(*groups).agg(
        F.sum("patients").cast("bigint").alias("patients"),
        F.sum("deaths").cast("bigint").alias("deaths"),
        F.product(1 - F.col("deaths") / F.col("at_risk")).alias("crude_survival_365"),
        F.product(1 - share).alias("weighted_survival_365"),
        (F.sum("weight") * F.sum("weight") / F.sum("square")).alias("effective_patients"),
    )


def balance_table(spark: SparkSession, weighted: DataFrame, group: str, terms: list[str]) -> DataFrame:
    """Per covariate, group 1's mean less group 0's, in standard deviations, before and after weighting.

    The deviation is that of the groups before weighting, in both cases. Differences within a tenth
    count as balanced.
    """
    sums = []
    for value in (0, 1):
        inside = F.when(F.col(group) == value, 1.0)
        weight = F.when(F.col(group) == value, F.col("weight"))
        for i, term in enumerate(terms):
            x = F.col(term).cast("double")
            sums += [F.avg(inside * x).alias(f"m{value}_{i}"), F.var_samp(inside * x).alias(f"v{value}_{i}"), (F.sum(weight * x) / F.sum(weight)).alias(f"w{value}_{i}")]
    row = weighted.agg(*sums).first()
    found = []
    for i, term in enumerate(terms):
        deviation = float(np.sqrt(((row[f"v0_{i}"] or 0.0) + (row[f"v1_{i}"] or 0.0)) / 2))
        difference = [(row[f"{kind}1_{i}"] - row[f"{kind}0_{i}"]) / deviation if deviation else None for kind in "mw"]
        found.append((term, *difference))
    return spark.createDataFrame(found, "covariate STRING, difference_before DOUBLE, difference_after DOUBLE")
