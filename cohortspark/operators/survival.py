"""Kaplan-Meier curves, confidence bands, risk and life tables.

Everything starts from one reduction: patients are grouped by (group, time) into an event table
of at most one row per distinct follow-up day and group. Cumulative windows then run over that
small table only, partitioned by group, never over patient rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.common import count_rows, count_where


def _cols(groups) -> list[str]:
    return [groups] if isinstance(groups, str) else list(groups or [])


def event_counts(followup: DataFrame, groups=(), weight: str | None = None) -> DataFrame:
    """Deaths and rows per (groups, time): the one shuffle of every survival computation.

    With ``weight``, input rows are already counted and their weights are summed.
    """
    return followup.groupBy(*_cols(groups), "time").agg(
        count_where(F.col("event") == 1, weight).alias("deaths"),
        count_rows(weight).alias("rows"),
    )


def event_table(followup: DataFrame, groups=(), weight: str | None = None) -> DataFrame:
    """Per (groups, time): deaths, censored and at risk (rows of the group with time >= t)."""
    g = _cols(groups)
    counts = event_counts(followup, g, weight)
    later_first = Window.partitionBy(*g).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        *g,
        "time",
        F.col("deaths").cast("bigint").alias("deaths"),
        (F.col("rows") - F.col("deaths")).cast("bigint").alias("censored"),
        F.sum("rows").over(later_first).cast("bigint").alias("at_risk"),
    )


def _survival(table: DataFrame, g) -> DataFrame:
    running = Window.partitionBy(*g).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) - F.col("deaths") / F.col("at_risk")
    return table.withColumn("survival", F.product(factor).over(running))


def kaplan_meier(followup: DataFrame, groups=(), weight: str | None = None) -> DataFrame:
    """Product-limit survival at every observed time of each group."""
    g = _cols(groups)
    return _survival(event_table(followup, g, weight), g).select(*g, "time", "survival")


def kaplan_meier_ci(followup: DataFrame, groups=(), z: float = rules.Z_95, weight: str | None = None) -> DataFrame:
    """Survival with risk counts and a log-log Greenwood band, with a time-0 row per group.

    The time-0 row is a zero-count row added before the windows, so it carries the group size as
    its risk set and leaves the product and the variance sum unchanged.
    """
    g = _cols(groups)
    counts = event_counts(followup, g, weight)
    starts = counts.groupBy(*g).agg(F.min("time").alias("__first")).where(F.col("__first") > 0)
    zero_rows = starts.select(*g, F.lit(0).cast("int").alias("time"), F.lit(0).cast("long").alias("deaths"), F.lit(0).cast("long").alias("rows"))
    counts = counts.unionByName(zero_rows)
    later_first = Window.partitionBy(*g).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = Window.partitionBy(*g).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = counts.select(
        *g,
        "time",
        F.col("deaths").cast("bigint").alias("deaths"),
        (F.col("rows") - F.col("deaths")).cast("bigint").alias("censored"),
        F.sum("rows").over(later_first).cast("bigint").alias("at_risk"),
    )
    n, d = F.col("at_risk").cast("double"), F.col("deaths").cast("double")
    with_terms = table.withColumns(
        {
            "survival": F.product(F.lit(1.0) - d / n).over(running),
            "__g": F.sum(F.coalesce(F.try_divide(d, n * (n - d)), F.lit(0.0))).over(running),
        }
    )
    s = F.col("survival")
    w = F.lit(z) * F.sqrt(F.col("__g")) / F.abs(F.log(s))
    edge = (s <= 0.0) | (s >= 1.0)
    return with_terms.select(
        *g,
        "time",
        "at_risk",
        "deaths",
        "censored",
        "survival",
        F.when(edge, s).otherwise(F.pow(s, F.exp(w))).alias("lower"),
        F.when(edge, s).otherwise(F.pow(s, F.exp(-w))).alias("upper"),
    )


def survival_at_end(followup: DataFrame, groups, weight: str | None = None) -> DataFrame:
    """Per group: patients, deaths and survival after all observed times (1.0 without deaths)."""
    g = _cols(groups)
    table = event_table(followup, g, weight)
    return table.groupBy(*g).agg(
        (F.sum("deaths") + F.sum("censored")).cast("bigint").alias("patients"),
        F.sum("deaths").cast("bigint").alias("deaths"),
        F.product(F.lit(1.0) - F.col("deaths") / F.col("at_risk")).alias("survival_365"),
    )


def risk_table(followup: DataFrame, group: str, ticks=rules.RISK_TICKS, group_values=None, weight: str | None = None) -> DataFrame:
    """At risk (time > k), events and censored (time <= k) per group and tick, every tick present.

    One aggregate computes every (tick, count) cell; with ``group_values`` the listed groups are
    all reported, even when empty.
    """
    time, event = F.col("time"), F.col("event")
    ticks = list(ticks)

    def cells(pred):
        return [
            F.struct(
                F.lit(k).cast("int").alias("tick"),
                count_where(pred & (time > k), weight).cast("bigint").alias("at_risk"),
                count_where(pred & (time <= k) & (event == 1), weight).cast("bigint").alias("events"),
                count_where(pred & (time <= k) & (event == 0), weight).cast("bigint").alias("censored"),
            )
            for k in ticks
        ]

    if group_values is None:
        wide = followup.where(F.col(group).isNotNull()).groupBy(group).agg(F.array(*cells(F.lit(True))).alias("__cells"))
        return wide.select(group, F.inline("__cells"))
    gtype = followup.schema[group].dataType
    structs = []
    for value in group_values:
        pred = F.col(group) == F.lit(value)
        for cell in cells(pred):
            structs.append(F.struct(F.lit(value).cast(gtype).alias(group), cell.alias("c")))
    wide = followup.agg(F.array(*structs).alias("__cells"))
    return wide.select(F.inline("__cells")).select(group, "c.*")


def life_table(
    followup: DataFrame, intervals: int = rules.LIFE_TABLE_INTERVALS, horizon: int = rules.HORIZON_DAYS, weight: str | None = None
) -> DataFrame:
    """Equal intervals over the horizon, right-closed, day 0 in the first: entering, deaths, censored.

    The interval is ceil(intervals * time / horizon), at least 1, computed in integers.
    """
    month = F.greatest(F.lit(1), F.expr(f"(time * {intervals} + {horizon - 1}) div {horizon}"))
    rows = followup.select(month.alias("month"), "event", *([weight] if weight else []))
    m, event = F.col("month"), F.col("event")
    cells = [
        F.struct(
            F.lit(i).cast("int").alias("month"),
            count_where(m >= i, weight).cast("bigint").alias("at_risk"),
            count_where((m == i) & (event == 1), weight).cast("bigint").alias("observed"),
            count_where((m == i) & (event == 0), weight).cast("bigint").alias("censored"),
        )
        for i in range(1, intervals + 1)
    ]
    table = rows.agg(F.array(*cells).alias("__cells")).select(F.inline("__cells"))
    return table.withColumn("removed", (F.col("observed") + F.col("censored")).cast("bigint")).select(
        "month", "at_risk", "observed", "censored", "removed"
    )
