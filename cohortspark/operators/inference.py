"""Hypothesis tests on follow-up rows: log-rank (two or more groups) and chi-square independence.

The patient rows are reduced on the executors; only a vector and a covariance matrix of size
(k - 1) reach the Spark driver for the log-rank quadratic form.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.stats import chi2_sf
from cohortspark.operators.common import count_rows, count_where

LOGRANK_SCHEMA = "grouping STRING, groups INT, statistic DOUBLE, dof INT"


def _group_values(followup: DataFrame, group: str) -> list:
    """Distinct non-null group values, sorted (a handful of study groups)."""
    rows = followup.where(F.col(group).isNotNull()).select(group).distinct().orderBy(group).collect()
    return [r[0] for r in rows]


def logrank_sums(followup: DataFrame, group: str, values: list, weight: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Observed-minus-expected vector Z and covariance V over all pooled death times.

    Per time the rows are pivoted to one column pair (deaths, rows) per group; a reverse cumulative
    sum over the distinct times gives every group's risk set at every time, including times at
    which the group has no row.
    """
    k = len(values)
    rows = followup.where(F.col(group).isNotNull())
    wide = (
        rows.groupBy("time")
        .pivot(group, values)
        .agg(count_where(F.col("event") == 1, weight).alias("d"), count_rows(weight).alias("n"))
        .na.fill(0)
    )
    names = [str(v) for v in values]
    later_first = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = wide.select(
        "time",
        *[F.col(f"`{v}_d`").cast("double").alias(f"d{i}") for i, v in enumerate(names)],
        *[F.sum(F.col(f"`{v}_n`")).over(later_first).cast("double").alias(f"n{i}") for i, v in enumerate(names)],
    )
    N = sum((F.col(f"n{i}") for i in range(k)), F.lit(0.0))
    D = sum((F.col(f"d{i}") for i in range(k)), F.lit(0.0))
    pooled = at_risk.withColumns({"N": N, "D": D}).where(F.col("D") > 0)
    N, D = F.col("N"), F.col("D")
    scale = F.when(N > 1, D * (N - D) / (N - F.lit(1.0))).otherwise(F.lit(0.0))
    aggs = [F.sum(F.col(f"d{i}") - D * F.col(f"n{i}") / N).alias(f"z{i}") for i in range(k)]
    for i in range(k):
        for j in range(k):
            share_i = F.col(f"n{i}") / N
            share_j = F.col(f"n{j}") / N
            kron = F.lit(1.0 if i == j else 0.0)
            aggs.append(F.sum(scale * share_i * (kron - share_j)).alias(f"v{i}_{j}"))
    sums = pooled.agg(*aggs).first()
    z = np.array([sums[f"z{i}"] or 0.0 for i in range(k)])
    v = np.array([[sums[f"v{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)])
    return z, v


def logrank_statistic(z: np.ndarray, v: np.ndarray) -> tuple[float, int]:
    """Z' V^- Z over the first k - 1 groups (pseudo-inverse) and its degrees of freedom."""
    k = len(z)
    if k < 2:
        return 0.0, 0
    zk, vk = z[: k - 1], v[: k - 1, : k - 1]
    return float(zk @ np.linalg.pinv(vk) @ zk), k - 1


def logrank(spark: SparkSession, followup: DataFrame, group: str, label: str | None = None, weight: str | None = None) -> DataFrame:
    """One-row log-rank test across the present values of ``group``: statistic, dof, p-value."""
    values = _group_values(followup, group)
    if len(values) < 2:
        statistic, dof = 0.0, 0
    else:
        statistic, dof = logrank_statistic(*logrank_sums(followup, group, values, weight))
    row = spark.createDataFrame([(label or group, len(values), statistic, dof)], LOGRANK_SCHEMA)
    return row.withColumn("p_value", chi2_sf("statistic", "dof"))


def logrank_test(spark: SparkSession, followup: DataFrame, groupings, weight: str | None = None) -> DataFrame:
    """Log-rank tests for several groupings, one row each, with a significance flag at 5%."""
    parts = [logrank(spark, followup, g, weight=weight) for g in groupings]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("grouping", "statistic", "dof", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def chi_square(followup: DataFrame, group: str, outcome: str = "event", label: str | None = None, weight: str | None = None) -> DataFrame:
    """Chi-square test of independence between ``group`` and a 0/1 ``outcome``.

    The contingency table holds the present group values by the present outcome values, empty
    cells included; Yates's correction applies with one degree of freedom.
    """
    rows = followup.where(F.col(group).isNotNull())
    cells = rows.groupBy(group).agg(
        count_where(F.col(outcome) == 0, weight).cast("double").alias("o0"),
        count_where(F.col(outcome) == 1, weight).cast("double").alias("o1"),
    )
    whole = Window.partitionBy()
    table = cells.withColumns(
        {
            "c0": F.sum("o0").over(whole),
            "c1": F.sum("o1").over(whole),
            "r": F.count(F.lit(1)).over(whole),
        }
    )
    n = F.col("c0") + F.col("c1")
    columns_present = (F.col("c0") > 0).cast("int") + (F.col("c1") > 0).cast("int")
    dof = ((F.col("r") - 1) * (columns_present - 1)).cast("int")
    row_total = F.col("o0") + F.col("o1")

    def terms(corrected: bool):
        out = F.lit(0.0)
        for o, c in (("o0", "c0"), ("o1", "c1")):
            e = row_total * F.col(c) / n
            diff = F.abs(F.col(o) - e)
            if corrected:
                diff = F.greatest(diff - F.lit(0.5), F.lit(0.0))
            out = out + F.when(F.col(c) > 0, diff * diff / e).otherwise(F.lit(0.0))
        return out

    per_row = table.select(
        dof.alias("dof"),
        terms(False).alias("plain"),
        terms(True).alias("yates"),
    )
    summary = per_row.agg(
        F.max("dof").alias("dof"),
        F.sum("plain").alias("statistic_uncorrected"),
        F.sum("yates").alias("yates"),
    )
    dof_c = F.coalesce(F.col("dof"), F.lit(0))
    statistic = (
        F.when(dof_c <= 0, F.lit(0.0))
        .when(dof_c == 1, F.col("yates"))
        .otherwise(F.col("statistic_uncorrected"))
    )
    return summary.select(
        F.lit(label or group).alias("grouping"),
        statistic.alias("statistic"),
        F.coalesce(F.col("statistic_uncorrected"), F.lit(0.0)).alias("statistic_uncorrected"),
        dof_c.cast("int").alias("dof"),
    ).withColumn("p_value", F.when(F.col("dof") <= 0, F.lit(1.0)).otherwise(chi2_sf("statistic", "dof")))


def chi_square_test(followup: DataFrame, groupings) -> DataFrame:
    """Chi-square tests for several groupings, one row each."""
    parts = [chi_square(followup, g) for g in groupings]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def chi_square_expected(followup: DataFrame, groupings, outcome: str = "event") -> DataFrame:
    """Observed and expected rows of every cell behind ``chi_square_test``, empty cells included."""
    parts = []
    for group in groupings:
        cells = followup.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("group_value")).agg(
            *[F.count_if(F.col(outcome) == value).alias(f"o{value}") for value in (0, 1)]
        )
        whole = Window.partitionBy()
        totals = cells.withColumns({f"c{value}": F.sum(f"o{value}").over(whole) for value in (0, 1)})
        row_share = (F.col("o0") + F.col("o1")) / (F.col("c0") + F.col("c1"))
        cell = [
            F.struct(F.lit(value).cast("tinyint").alias("event"), F.col(f"o{value}").alias("observed"), (row_share * F.col(f"c{value}")).alias("expected"))
            for value in (0, 1)
        ]
        parts.append(totals.select(F.lit(group).alias("grouping"), F.col("group_value").cast("tinyint").alias("group_value"), F.inline(F.array(*cell))))
    return reduce(DataFrame.unionByName, parts)


STRATIFIED_SCHEMA = "stratum STRING, groups INT, statistic DOUBLE, dof INT"


def stratified_logrank(
    spark: SparkSession, followup: DataFrame, group: str, stratum: str, weight: str | None = None
) -> DataFrame:
    """Log-rank across ``group`` within each value of ``stratum``, and the stratified test.

    Risk sets are pooled within a stratum only. One job pivots the rows to (stratum, time) by
    group, builds risk sets with a reverse cumulative window per stratum and sums Z and V per
    stratum; the stratified statistic uses the sums of Z and V over strata. Within a stratum only
    the groups present there count; the stratified test uses every group present anywhere.
    """
    rows = followup.where(F.col(group).isNotNull() & F.col(stratum).isNotNull())
    values = _group_values(rows, group)
    k = len(values)
    names = [str(v) for v in values]
    if k == 0:
        return spark.createDataFrame([], STRATIFIED_SCHEMA).withColumn("p_value", F.lit(None).cast("double"))
    wide = (
        rows.groupBy(stratum, "time")
        .pivot(group, values)
        .agg(count_where(F.col("event") == 1, weight).alias("d"), count_rows(weight).alias("n"))
        .na.fill(0)
    )
    later_first = Window.partitionBy(stratum).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = wide.select(
        stratum,
        "time",
        *[F.col(f"`{v}_d`").cast("double").alias(f"d{i}") for i, v in enumerate(names)],
        *[F.col(f"`{v}_n`").cast("double").alias(f"m{i}") for i, v in enumerate(names)],
        *[F.sum(F.col(f"`{v}_n`")).over(later_first).cast("double").alias(f"n{i}") for i, v in enumerate(names)],
    )
    N = sum((F.col(f"n{i}") for i in range(k)), F.lit(0.0))
    D = sum((F.col(f"d{i}") for i in range(k)), F.lit(0.0))
    pooled = at_risk.withColumns({"N": N, "D": D})
    N, D = F.col("N"), F.col("D")
    death_time = D > 0
    scale = F.when(N > 1, D * (N - D) / (N - F.lit(1.0))).otherwise(F.lit(0.0))
    aggs = [F.sum(F.col(f"m{i}")).alias(f"size{i}") for i in range(k)]
    aggs += [F.sum(F.when(death_time, F.col(f"d{i}") - D * F.col(f"n{i}") / N).otherwise(0.0)).alias(f"z{i}") for i in range(k)]
    for i in range(k):
        for j in range(k):
            kron = F.lit(1.0 if i == j else 0.0)
            term = scale * (F.col(f"n{i}") / N) * (kron - F.col(f"n{j}") / N)
            aggs.append(F.sum(F.when(death_time, term).otherwise(0.0)).alias(f"v{i}_{j}"))
    per_stratum = pooled.groupBy(stratum).agg(*aggs).collect()

    results = []
    z_all, v_all = np.zeros(k), np.zeros((k, k))
    for row in sorted(per_stratum, key=lambda r: r[stratum]):
        z = np.array([row[f"z{i}"] or 0.0 for i in range(k)])
        v = np.array([[row[f"v{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)])
        z_all, v_all = z_all + z, v_all + v
        present = [i for i in range(k) if (row[f"size{i}"] or 0) > 0]
        statistic, dof = logrank_statistic(z[present], v[np.ix_(present, present)])
        results.append((str(row[stratum]), len(present), statistic, dof))
    statistic, dof = logrank_statistic(z_all, v_all)
    results.append(("stratified", k, statistic, dof))
    return spark.createDataFrame(results, STRATIFIED_SCHEMA).withColumn("p_value", chi2_sf("statistic", "dof"))
