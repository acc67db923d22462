"""Uncertainty of a weighted comparison: weights and survival worked out anew in every resample.

A resample lets every patient occur a Poisson number of times, read off a hash of the patient, so
results depend neither on row order nor on partitioning. The logistic models of all resamples take
their Newton steps together: a step is one pass over the patients, and only sums of the size of the
model reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.bootstrap import poisson_count
from cohortspark.operators.weighting import LogisticFit, weighted_survival

#: Newton steps double the correct digits: one below this leaves an error of about its square.
_LAST_STEP = 1e-5


def _matrix(row, name: str, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            matrix[i, j] = matrix[j, i] = row[f"{name}{i}_{j}"]
    return matrix


def _products(weight, z) -> list:
    return [F.sum(weight * z[i] * z[j]).alias(f"h{i}_{j}") for i in range(len(z)) for j in range(i, len(z))]


class _Resamples:
    """Patients of a fitted study, drawn again and again."""

    def __init__(self, rows: DataFrame, group: str, fit: LogisticFit, id_col: str, count: int):
        scaled = [((F.col(t) - F.lit(float(m))) / F.lit(float(d))).alias(f"z{i}") for i, (t, m, d) in enumerate(zip(fit.terms, fit.means, fit.deviations), 1)]
        people = rows.select(F.col(id_col).alias("id"), F.col(group).alias("y"), "time", "event", *scaled)
        # few rows now, but every one is drawn for all resamples: spread them over all tasks
        self._people = people.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id").checkpoint()
        self._z = [F.lit(1.0), *[F.col(f"z{i}") for i in range(1, len(scaled) + 1)]]

        self._numbered = self._people.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(count))))

    def _drawn(self, numbered: DataFrame) -> DataFrame:
        return numbered.withColumn("n", poisson_count(F.col("id"), F.col("resample"))).where("n > 0")

    def usable(self) -> list[int]:
        """Resamples with patients of both groups, whose covariates do not depend on each other."""
        found = []
        sums = [F.sum(F.col("n") * F.col("y")).alias("ones"), *_products(F.col("n"), self._z)]
        for row in self._drawn(self._numbered).groupBy("resample").agg(*sums).collect():
            moments = _matrix(row, "h", len(self._z)) / row["h0_0"]
            spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
            deviations = np.sqrt(np.maximum(np.diag(spread), 0))
            if 0 < row["ones"] < row["h0_0"] and deviations.min() > 1e-7 and np.linalg.eigvalsh(spread / np.outer(deviations, deviations)).min() >= 1e-10:
                found.append(row["resample"])
        return sorted(found)

    def with_odds(self, coefs: dict[int, np.ndarray]) -> DataFrame:
        """Drawn patients with ``eta``, their log-odds by the coefficients of their resample."""
        names = [f"b{i}" for i in range(len(self._z))]
        table = self._people.sparkSession.createDataFrame(
            [(r, *map(float, coef)) for r, coef in coefs.items()], "resample INT, " + ", ".join(f"{name} DOUBLE" for name in names)
        )
        wanted = self._numbered.join(F.broadcast(table), "resample")  # one row per resample
        return self._drawn(wanted).withColumn("eta", sum((F.col(name) * z for name, z in zip(names, self._z)), F.lit(0.0)))

    def evaluate(self, coefs: dict[int, np.ndarray]):
        """Likelihood, gradient and information of every resample at its coefficients."""
        n, size = F.col("n"), len(self._z)
        known = self.with_odds(coefs).withColumn("p", 1 / (1 + F.exp(-F.col("eta"))))
        softplus = F.greatest("eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("eta")))
        sums = [F.sum(n).alias("patients"), F.sum(n * (F.col("y") * F.col("eta") - softplus)).alias("likelihood")]
        sums += [F.sum(n * (F.col("y") - F.col("p")) * z).alias(f"g{i}") for i, z in enumerate(self._z)]
        sums += _products(n * F.col("p") * (1 - F.col("p")), self._z)
        for row in known.groupBy("resample").agg(*sums).collect():
            yield row["resample"], row["patients"], row["likelihood"], np.array([row[f"g{i}"] for i in range(size)]), _matrix(row, "h", size)


def _fit_all(resamples: _Resamples, numbers: list[int], start: np.ndarray, max_steps: int = 60) -> dict[int, np.ndarray]:
    """Coefficients of every resample that has a finite maximum."""
    fitted: dict[int, np.ndarray] = {}
    tried = {r: start for r in numbers}
    best: dict[int, tuple[np.ndarray, float]] = {}
    for _ in range(max_steps):
        if not tried:
            break
        following = {}
        for r, patients, likelihood, gradient, information in resamples.evaluate(tried):
            if r in best and likelihood < best[r][1] - 1e-9 * abs(best[r][1]):
                following[r] = (best[r][0] + tried[r]) / 2  # too far: go back half the way
                continue
            best[r] = tried[r], likelihood
            if np.linalg.eigvalsh(information).min() <= 1e-12 * patients:
                continue  # fitted probabilities run into 0 and 1
            step = np.linalg.solve(information, gradient)
            (fitted if np.abs(step).max() < _LAST_STEP else following)[r] = tried[r] + step
        tried = following
    return fitted


def weighted_difference(rows: DataFrame, group: str, fit: LogisticFit, resamples: int = 1000, id_col: str = "patient_id") -> DataFrame:
    """One row: standard error and 95% interval of the weighted survival of ``group`` 1 less that of 0.

    ``fit`` is the model of ``group`` on the patients themselves. Resamples without such a model, with
    one group only or covariates that tell the groups apart, are left out; ``resamples`` counts the others.
    """
    drawn = _Resamples(rows, group, fit, id_col, resamples)
    coefs = _fit_all(drawn, drawn.usable(), fit.coef)
    kind = "se DOUBLE, lower_95 DOUBLE, upper_95 DOUBLE, resamples BIGINT"
    if not coefs:
        return rows.sparkSession.createDataFrame([(None, None, None, 0)], kind)
    away = F.when(F.col("y") == 1, -F.col("eta")).otherwise(F.col("eta"))
    weighted = drawn.with_odds(coefs).withColumn("weight", F.col("n") * (1 + F.exp(away)))
    survival = F.col("weighted_survival_365")
    differences = weighted_survival(weighted, "y", "resample").groupBy("resample").agg(F.sum(F.when(F.col("y") == 1, survival).otherwise(-survival)).alias("d"))
    return differences.agg(
        F.stddev("d").alias("se"), F.percentile("d", F.lit(0.025)).alias("lower_95"), F.percentile("d", F.lit(0.975)).alias("upper_95"), F.count("d").alias("resamples")
    )
