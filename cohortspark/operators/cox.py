"""Cox proportional-hazards regression with Efron's handling of tied death times.

The fit runs on the executors: patient rows are first collapsed into weighted patterns
(time, event, covariates), which are checkpointed, and every Newton step is one aggregate over
those patterns by death time, a reverse cumulative sum over distinct times for the risk sets, and
a final sum. Only the score vector and the p x p information matrix reach the Spark driver, where
the Newton step is solved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.functions.stats import chi2_sf, normal_two_sided_p
from cohortspark.session import checkpoint_dir


#: Deaths of one day that are weighed together; a day with more is spread over several tasks.
TIED_DEATHS = 10_000


class SingularDesignError(ValueError):
    """A covariate is constant or a linear combination of the others."""


@dataclass
class CoxFit:
    terms: list[str]
    coef: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    null_log_likelihood: float
    rows: int
    events: int
    iterations: int
    patterns: DataFrame
    means: np.ndarray


def _pairs(p: int):
    return [(i, j) for i in range(p) for j in range(i, p)]


def collapse_patterns(df: DataFrame, terms, duration: str = "time", event: str = "event", start: str | None = None) -> DataFrame:
    """Distinct (time, event, covariates) with their row counts, checkpointed to cut lineage.

    Risk sets are sums over all later times. A row that enters at ``start`` is taken out of those up to
    then by a pattern of that time with a negative count.
    """
    xs = [F.col(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)]
    data = df.select(F.col(duration).cast("int").alias("time"), F.col(event).cast("int").alias("event"), *xs)
    if start is not None:
        entries = df.where(F.col(start).isNotNull()).select(F.col(start).cast("int").alias("time"), F.lit(0).alias("event"), *xs)
        entries = entries.groupBy(*entries.columns).agg((-F.count(F.lit(1))).cast("double").alias("w"))
        counted = data.groupBy(*data.columns).agg(F.count(F.lit(1)).cast("double").alias("w"))
        checkpoint_dir(df.sparkSession)
        return counted.unionByName(entries).checkpoint(eager=True)
    patterns = data.groupBy("time", "event", *[f"x{i}" for i in range(len(terms))]).agg(F.count(F.lit(1)).cast("double").alias("w"))
    checkpoint_dir(df.sparkSession)
    return patterns.checkpoint(eager=True)


def _moments(patterns: DataFrame, p: int):
    w = F.col("w")
    aggs = [F.sum(w).alias("n"), F.sum(w * F.col("event")).alias("d")]
    aggs += [F.sum(w * F.col(f"x{i}")).alias(f"m{i}") for i in range(p)]
    aggs += [F.sum(w * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"c{i}_{j}") for i, j in _pairs(p)]
    row = patterns.where(w > 0).agg(*aggs).first()
    n = row["n"] or 0.0
    if n == 0:
        raise ValueError("the Cox model has no rows")
    means = np.array([row[f"m{i}"] / n for i in range(p)])
    cov = np.zeros((p, p))
    for i, j in _pairs(p):
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] / n - means[i] * means[j]
    return int(round(n)), int(round(row["d"] or 0.0)), means, cov


def _check_rank(cov: np.ndarray, terms) -> None:
    p = cov.shape[0]
    scale = max(1.0, float(np.max(np.abs(np.diag(cov))))) if p else 1.0
    eig = np.linalg.eigvalsh(cov) if p else np.array([])
    if p and (eig.min() <= 1e-10 * scale):
        raise SingularDesignError(
            f"singular design: the terms {list(terms)} are constant or linearly dependent in the data"
        )


def design_moments(patterns: DataFrame, terms: list[str]):
    """Rows, events, means and covariance of the terms, which must not depend linearly on each other."""
    rows, events, means, cov = _moments(patterns, len(terms))
    _check_rank(cov, terms)
    return rows, events, means, cov


def _weighed_deaths(patterns: DataFrame, beta: np.ndarray, means: np.ndarray) -> DataFrame:
    """One row per death with the sums of its risk set at ``beta`` (centred covariates).

    The ``j``-th of ``d`` deaths of a day takes j/d off the weights of that day's deaths (Efron).
    """
    p = len(beta)
    xc = [F.col(f"x{i}") - F.lit(float(means[i])) for i in range(p)]
    eta = sum((F.lit(float(beta[i])) * xc[i] for i in range(p)), F.lit(0.0))
    centred = patterns.select("time", "event", "w", *[xc[i].alias(f"c{i}") for i in range(p)], eta.alias("eta"))
    w, ev, r = F.col("w"), F.col("event"), F.exp(F.col("eta"))
    c = [F.col(f"c{i}") for i in range(p)]
    aggs = [F.sum(w * r).alias("s0"), F.sum(w * ev).alias("d"), F.sum(w * ev * r).alias("e0"), F.sum(w * ev * F.col("eta")).alias("etad")]
    aggs += [F.sum(w * r * c[i]).alias(f"s1_{i}") for i in range(p)]
    aggs += [F.sum(w * ev * r * c[i]).alias(f"e1_{i}") for i in range(p)]
    aggs += [F.sum(w * ev * c[i]).alias(f"xd_{i}") for i in range(p)]
    aggs += [F.sum(w * r * c[i] * c[j]).alias(f"s2_{i}_{j}") for i, j in _pairs(p)]
    aggs += [F.sum(w * ev * r * c[i] * c[j]).alias(f"e2_{i}_{j}") for i, j in _pairs(p)]
    per_time = centred.groupBy("time").agg(*aggs)
    later_first = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk_cols = ["s0"] + [f"s1_{i}" for i in range(p)] + [f"s2_{i}_{j}" for i, j in _pairs(p)]
    risk = per_time.withColumns({f"R{name}": F.sum(name).over(later_first) for name in risk_cols})
    last = F.round(F.col("d")).cast("bigint") - 1
    slices = risk.where(F.col("d") > 0).withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(TIED_DEATHS).cast("bigint"))))
    spread = slices.repartition(patterns.sparkSession.sparkContext.defaultParallelism, "time", "start")
    return spread.withColumn("j", F.explode(F.sequence("start", F.least(last, F.col("start") + (TIED_DEATHS - 1)))))


def _evaluate(patterns: DataFrame, beta: np.ndarray, means: np.ndarray):
    """Efron partial log-likelihood, score and information at ``beta`` (centred covariates)."""
    p = len(beta)
    deaths = _weighed_deaths(patterns, beta, means)
    frac = F.col("j") / F.col("d")
    den = F.col("Rs0") - frac * F.col("e0")
    n1 = [F.col(f"Rs1_{i}") - frac * F.col(f"e1_{i}") for i in range(p)]
    first = F.col("j") == 0
    out = [F.sum(F.when(first, F.col("etad")).otherwise(0.0) - F.log(den)).alias("ll")]
    out += [F.sum(F.when(first, F.col(f"xd_{i}")).otherwise(0.0) - n1[i] / den).alias(f"g{i}") for i in range(p)]
    for i, j in _pairs(p):
        n2 = F.col(f"Rs2_{i}_{j}") - frac * F.col(f"e2_{i}_{j}")
        out.append(F.sum(n2 / den - n1[i] * n1[j] / (den * den)).alias(f"i{i}_{j}"))
    row = deaths.agg(*out).first()
    ll = row["ll"] or 0.0
    grad = np.array([row[f"g{i}"] or 0.0 for i in range(p)])
    info = np.zeros((p, p))
    for i, j in _pairs(p):
        info[i, j] = info[j, i] = row[f"i{i}_{j}"] or 0.0
    return ll, grad, info


class ConvergenceError(SingularDesignError):
    """The likelihood has no finite maximum, or Newton steps did not reach it."""


def maximise(evaluate: Callable, terms: list[str], cov: np.ndarray, max_iter: int = 50, tol: float = 1e-10):
    """Newton-Raphson with step halving from 0 on.

    ``evaluate`` gives the log-likelihood, its gradient and the information at given coefficients;
    ``cov`` is the covariance of the terms. Returns coefficients, their covariance, the log-likelihood
    there and at 0, and the number of steps.
    """
    beta = np.zeros(len(terms))
    ll, grad, info = evaluate(beta)
    ll0 = ll
    iterations = 0
    for iterations in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError as exc:
            kind = SingularDesignError if iterations == 1 else ConvergenceError
            raise kind(f"singular information matrix for terms {terms} in step {iterations}") from exc
        candidate = beta + step
        new_ll, new_grad, new_info = evaluate(candidate)
        halvings = 0
        rounding = max(1.0, abs(ll))  # sums over more rows carry larger rounding errors
        while (not np.isfinite(new_ll) or new_ll < ll - 1e-12 * rounding) and halvings < 40:
            step = step / 2.0
            candidate = beta + step
            new_ll, new_grad, new_info = evaluate(candidate)
            halvings += 1
        change = abs(new_ll - ll)
        beta, ll, grad, info = candidate, new_ll, new_grad, new_info
        if change < tol * rounding and float(np.max(np.abs(step))) < 1e-8:
            break
        if change < tol * rounding and float(np.max(np.abs(step) * np.sqrt(np.diag(cov)))) > 0.1:
            raise ConvergenceError(f"no finite maximum for terms {terms}: coefficients grow while the likelihood stays the same")
    else:
        raise ConvergenceError(f"no finite maximum found for terms {terms} in {max_iter} steps")
    try:
        covariance = np.linalg.inv(info)
    except np.linalg.LinAlgError as exc:
        raise SingularDesignError(f"singular information matrix for terms {terms}") from exc
    return beta, covariance, ll, ll0, iterations


def cox_fit(
    df: DataFrame, terms, duration: str = "time", event: str = "event", max_iter: int = 50, tol: float = 1e-10, start: str | None = None
) -> CoxFit:
    """Maximum partial likelihood fit by Newton-Raphson with step halving.

    With ``start``, a row is an interval: at risk after ``start`` up to ``duration``, or from the
    beginning when ``start`` is null. A patient whose covariates change has one row per interval.

    Raises SingularDesignError when the covariates are collinear and ConvergenceError when no finite
    maximum is reached. Results do not depend on row order or partitioning: every sum runs over the
    same collapsed patterns.
    """
    terms = list(terms)
    patterns = collapse_patterns(df, terms, duration, event, start)
    rows, events, means, cov = design_moments(patterns, terms)
    found = maximise(lambda beta: _evaluate(patterns, beta, means), terms, cov, max_iter, tol)
    return CoxFit(terms, *found[:4], rows, events, found[4], patterns, means)


def cox_summary(spark: SparkSession, fit: CoxFit, z: float = rules.Z_95) -> DataFrame:
    """One row per term: coefficient, hazard ratio, standard error, 95% interval, z and p."""
    rows = []
    for i, term in enumerate(fit.terms):
        coef = float(fit.coef[i])
        se = float(np.sqrt(fit.covariance[i, i]))
        rows.append((term, coef, se))
    df = spark.createDataFrame(rows, "term STRING, coef DOUBLE, se DOUBLE")
    coef, se = F.col("coef"), F.col("se")
    return df.select(
        "term",
        "coef",
        F.exp(coef).alias("hazard_ratio"),
        "se",
        F.exp(coef - F.lit(z) * se).alias("lower_95"),
        F.exp(coef + F.lit(z) * se).alias("upper_95"),
        (coef / se).alias("z"),
        normal_two_sided_p(coef / se).alias("p_value"),
    )


def concordance(fit: CoxFit) -> float:
    """Harrell's C over comparable pairs (the shorter time is a death, times differ), exactly.

    No pair is formed. Predictors get whole numbers in their order. Of two different numbers, the
    lower one has a 0 where they first differ in binary, so every pair is counted once: at that bit,
    among the rows that agree in all higher bits. There, rows are summed per day and the later days
    are added up. A group holds one row per day at most, however many patients it covers.
    """
    terms = range(len(fit.terms))
    eta = sum((F.lit(float(fit.coef[i])) * (F.col(f"x{i}") - F.lit(float(fit.means[i]))) for i in terms), F.lit(0.0))
    cells = fit.patterns.groupBy("time", eta.alias("eta")).agg(
        F.sum(F.col("w") * F.col("event")).alias("deaths"), F.sum("w").alias("n")
    )
    per_time = cells.groupBy("time").agg(F.sum("deaths").alias("d"), F.sum("n").alias("n"))
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    comparable = per_time.select((F.col("d") * F.coalesce(F.sum("n").over(later), F.lit(0.0))).alias("c")).agg(F.sum("c")).first()[0] or 0.0
    if comparable == 0:
        return float("nan")

    checkpoint_dir(fit.patterns.sparkSession)
    ranks = cells.select("eta").distinct().orderBy("eta").withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    used = ranks.agg(F.bit_or("rank")).first()[0]
    # Equal predictors form groups of their own, in which every later row is a tie.
    places = [F.struct(F.col("rank").alias("group"), F.lit(-1).alias("bit"), F.lit(True).alias("lower"), F.lit(True).alias("upper"))]
    for bit in range(used.bit_length()):
        if used >> bit & 1:
            upper = F.shiftright("rank", bit) % 2 == 1
            places.append(F.struct(F.shiftright("rank", bit + 1).alias("group"), F.lit(bit).alias("bit"), (~upper).alias("lower"), upper.alias("upper")))
    placed = cells.join(ranks, "eta").select("time", "deaths", "n", F.inline(F.array(*places)))
    days = placed.groupBy("bit", "group", "time").agg(
        F.sum(F.when(F.col("upper"), F.col("deaths")).otherwise(0.0)).alias("deaths"),
        F.sum(F.when(F.col("lower"), F.col("n")).otherwise(0.0)).alias("n"),
    )
    later = Window.partitionBy("bit", "group").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pairs = days.select("bit", (F.col("deaths") * F.coalesce(F.sum("n").over(later), F.lit(0.0))).alias("pairs"))
    agreeing = pairs.agg(F.sum(F.when(F.col("bit") < 0, 0.5).otherwise(1.0) * F.col("pairs"))).first()[0]
    return agreeing / comparable


def cox_model_fit(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Model statistics: rows, events, log-likelihood, AIC, likelihood-ratio test and concordance."""
    p = len(fit.terms)
    lr = 2.0 * (fit.log_likelihood - fit.null_log_likelihood)
    row = (fit.rows, fit.events, float(fit.log_likelihood), float(-2.0 * fit.log_likelihood + 2.0 * p), float(lr), p, float(concordance(fit)))
    df = spark.createDataFrame(
        [row],
        "rows BIGINT, events BIGINT, log_likelihood DOUBLE, aic DOUBLE, lr_statistic DOUBLE, lr_dof INT, concordance DOUBLE",
    )
    return df.select(
        "rows", "events", "log_likelihood", "aic", "lr_statistic", "lr_dof",
        chi2_sf("lr_statistic", "lr_dof").alias("lr_p_value"), "concordance",
    )


def scaled_residuals(fit: CoxFit) -> DataFrame:
    """Scaled Schoenfeld residuals ``s0``, ``s1``, ... of all deaths by ``time``.

    Deaths of one day with equal covariates have equal residuals and are one row, ``w`` times.
    """
    p = len(fit.terms)
    frac = F.col("j") / F.col("d")
    weight = F.col("Rs0") - frac * F.col("e0")
    expected = _weighed_deaths(fit.patterns, fit.coef, fit.means).groupBy("time").agg(
        *[F.avg((F.col(f"Rs1_{i}") - frac * F.col(f"e1_{i}")) / weight).alias(f"mean{i}") for i in range(p)]
    )
    residual = [F.col(f"x{i}") - F.lit(float(fit.means[i])) - F.col(f"mean{i}") for i in range(p)]
    scale = fit.events * fit.covariance
    scaled = [sum((F.lit(float(scale[k, i])) * residual[i] for i in range(p)), F.lit(0.0)).alias(f"s{k}") for k in range(p)]
    return fit.patterns.where("event = 1").join(expected, "time").select("time", "w", *scaled)


def proportional_hazards_test(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Per term, whether its effect changes with time: scaled residuals of all deaths against time.

    Correlation, statistic and p-value are null when all deaths share one time.
    """
    residuals = scaled_residuals(fit)
    terms = range(len(fit.terms))
    mean_time = residuals.agg(F.sum(F.col("w") * F.col("time")) / F.sum("w")).first()[0]
    w, late = F.col("w"), F.col("time") - F.lit(mean_time)
    sums = [F.sum(w * late * late).alias("time")]
    for k in terms:
        s = F.col(f"s{k}")
        sums += [F.sum(w * s).alias(f"sum{k}"), F.sum(w * s * s).alias(f"square{k}"), F.sum(w * late * s).alias(f"cross{k}")]
    total = residuals.agg(*sums).first()
    rows = []
    for k in terms:
        spread = total[f"square{k}"] - total[f"sum{k}"] ** 2 / fit.events
        correlation = statistic = None
        if total["time"] > 0:
            correlation = float(total[f"cross{k}"] / np.sqrt(total["time"] * spread)) if spread > 0 else None
            statistic = float(total[f"cross{k}"] ** 2 / (fit.events * fit.covariance[k, k] * total["time"]))
        rows.append((fit.terms[k], fit.events, correlation, statistic))
    df = spark.createDataFrame(rows, "term STRING, deaths BIGINT, correlation DOUBLE, statistic DOUBLE")
    return df.withColumn("p_value", chi2_sf(F.col("statistic"), F.lit(1)))
