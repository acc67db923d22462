"""Regression on the incidence of an event that another event can prevent.

Patients with the competing event stay in the later risk sets, with the chance that they would still
have been observed by then. A coefficient so tells how a covariate changes the share of patients who
ever have the event, not just its rate among those left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators import cox


def _observed_chance(patterns: DataFrame) -> DataFrame:
    """Chance of not being censored before each distinct time."""
    times = patterns.groupBy("time").agg(F.sum("w").alias("n"), F.sum(F.when(F.col("event") == 0, F.col("w")).otherwise(0.0)).alias("censored"))
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    # Nobody is left after a time at which all are censored, so its undefined logarithm is never used.
    kept = times.withColumn("kept", F.log1p(-F.col("censored") / F.sum("n").over(later)))
    return kept.select("time", F.exp(F.coalesce(F.sum("kept").over(earlier), F.lit(0.0))).alias("observed"))


def _evaluate(patterns: DataFrame, beta: np.ndarray, means: np.ndarray):
    """Log-likelihood, gradient and information at ``beta``; patients of one day share a risk set."""
    size = range(len(beta))
    pairs = [(i, j) for i in size for j in size if i <= j]
    x = [F.col(f"x{i}") - F.lit(float(means[i])) for i in size]
    rows = patterns.withColumn("eta", sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0)))
    share = F.col("w") * F.exp("eta")
    moments = {"0": F.lit(1.0), **{f"1_{i}": x[i] for i in size}, **{f"2_{i}_{j}": x[i] * x[j] for i, j in pairs}}
    here = F.when(F.col("event") == 1, F.col("w")).otherwise(0.0)
    prevented = F.when(F.col("event") == 2, share / F.col("observed")).otherwise(0.0)
    sums = [F.sum(here).alias("d"), F.sum(here * F.col("eta")).alias("eta"), F.first("observed").alias("observed")]
    sums += [F.sum(here * x[i]).alias(f"x{i}") for i in size]
    sums += [c for name, m in moments.items() for c in (F.sum(share * m).alias(f"left{name}"), F.sum(prevented * m).alias(f"gone{name}"))]
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = {
        f"s{name}": F.sum(f"left{name}").over(later) + F.col("observed") * F.coalesce(F.sum(f"gone{name}").over(earlier), F.lit(0.0)) for name in moments
    }
    times = rows.groupBy("time").agg(*sums).withColumns(at_risk).where(F.col("d") > 0)
    d, s = F.col("d"), F.col("s0")
    mean = [F.col(f"s1_{i}") / s for i in size]
    total = [F.sum(F.col("eta") - d * F.log(s)).alias("likelihood")]
    total += [F.sum(F.col(f"x{i}") - d * mean[i]).alias(f"g{i}") for i in size]
    total += [F.sum(d * (F.col(f"s2_{i}_{j}") / s - mean[i] * mean[j])).alias(f"h{i}_{j}") for i, j in pairs]
    row = times.agg(*total).first()
    information = np.zeros((len(beta), len(beta)))
    for i, j in pairs:
        information[i, j] = information[j, i] = row[f"h{i}_{j}"]
    return row["likelihood"], np.array([row[f"g{i}"] for i in size]), information


def incidence_fit(rows: DataFrame, terms: list[str]) -> cox.CoxFit:
    """Fit of ``terms`` to rows with ``time`` and ``event``: 1 the event, 2 the competing one, 0 neither.

    Raises SingularDesignError when terms depend linearly on each other or no row has the event, and
    ConvergenceError when no finite maximum exists.
    """
    patterns = cox.collapse_patterns(rows, terms)
    n, _, means, cov = cox.design_moments(patterns, terms)
    events = int(patterns.where("event = 1").agg(F.coalesce(F.sum("w"), F.lit(0.0))).first()[0])
    if not events:
        raise cox.SingularDesignError("no row has the event")
    known = patterns.join(_observed_chance(patterns), "time").checkpoint()
    beta, covariance, likelihood, null_likelihood, steps = cox.maximise(lambda beta: _evaluate(known, beta, means), terms, cov)
    return cox.CoxFit(terms, beta, covariance, likelihood, null_likelihood, n, events, steps, patterns, means)
