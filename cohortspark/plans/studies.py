"""Survival studies: one parameterised composition of follow-up, curves, tables and tests.

A study names a population (a filter on follow-up rows), a grouping and the outputs it reports.
Its main result is the set of curves; the other outputs are saved next to it as small tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators import describe, followup as fu, inference, survival
from cohortspark.session import checkpoint_dir, work_path


@dataclass
class StudyReport:
    name: str
    curves: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    def save(self, spark: SparkSession, source: str) -> str:
        """Write every side output under the shared work folder; returns the folder."""
        folder = f"{work_path(spark, 'reports/' + self.name, source)}/{spark.sparkContext.applicationId}"
        for name, df in self.outputs.items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
        return folder


def curves_by_group(rows: DataFrame, group: str, include_all: bool = False, weight: str | None = None) -> DataFrame:
    """``kaplan_meier_ci`` per value of ``group`` (as text), optionally with an 'all' group.

    Each row is exploded into its groups before the reducing shuffle, so the whole population and
    its subgroups are computed together.
    """
    label = F.col(group).cast("string")
    labels = F.array(F.lit("all"), label) if include_all else F.array(label)
    carried = ["time", "event"] + ([weight] if weight else [])
    exploded = rows.select(F.explode(labels).alias("group_value"), *carried).where(F.col("group_value").isNotNull())
    return survival.kaplan_meier_ci(exploded, "group_value", weight=weight)


def survival_study(
    spark: SparkSession,
    name: str,
    followup_rows: DataFrame,
    group: str,
    population: Column | None = None,
    include_all: bool = False,
    ticks=rules.RISK_TICKS,
    two_group_tests: bool = True,
    life_table: bool = False,
) -> StudyReport:
    """Curves with bands by ``group`` within ``population``, with risk table, outcomes and tests.

    The population's patients are reduced once to counts per (group, day, event), at most a few
    hundred rows per group, and checkpointed; every curve, table and test then reads those counts
    instead of the patient rows.
    """
    rows = followup_rows if population is None else followup_rows.where(population)
    checkpoint_dir(spark)
    counts = rows.groupBy(group, "time", "event").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
    w = "w"
    report = StudyReport(name, curves_by_group(counts, group, include_all, weight=w))
    report.outputs["risk_table"] = survival.risk_table(counts, group, ticks, weight=w)
    if life_table:
        report.outputs["life_table"] = survival.life_table(counts, weight=w)
    if two_group_tests:
        report.outputs["outcome_table"] = describe.outcome_table(counts, group, weight=w)
        report.outputs["outcome_crosstab"] = describe.outcome_crosstab(counts, group, group_name=group, weight=w)
        report.outputs["chi_square_test"] = inference.chi_square(counts, group, weight=w)
        report.outputs["logrank_test"] = inference.logrank_test(spark, counts, [group], weight=w)
    else:
        report.outputs["multigroup_logrank"] = inference.logrank(spark, counts, group, weight=w)
    return report


def icu_study(spark, calendar_rows) -> StudyReport:
    """Intensive-care exposure: whole population and ICU groups, with life table and tests."""
    return survival_study(spark, "study_icu", calendar_rows, "icu_stay_flag", include_all=True, life_table=True)


def icu_by_cv_study(spark, calendar_rows, icu: int) -> StudyReport:
    """Cardiovascular history within intensive-care (icu=1) or other (icu=0) patients."""
    name = "study_icu_by_cv" if icu == 1 else "study_non_icu_by_cv"
    return survival_study(spark, name, calendar_rows, "cv_history", population=F.col("icu_stay_flag") == icu)


def omt_study(spark, calendar_rows, name: str, population: Column | None = None) -> StudyReport:
    """Therapy score groups within a population, with a multigroup log-rank test."""
    return survival_study(
        spark, name, calendar_rows, "omt_score", population=population, ticks=rules.RISK_TICKS_OMT, two_group_tests=False
    )


def cv_curve_study(spark, cohort: DataFrame, patient: DataFrame, rule: str) -> StudyReport:
    """Kaplan-Meier curves by cardiovascular history under one follow-up rule."""
    rows = fu.followup(cohort, patient, rule).where(F.col("cv_history").isNotNull())
    report = StudyReport(f"study_cv_{rule}", survival.kaplan_meier(rows, "cv_history"))
    if rule == "unbounded":
        report.outputs["followup_audit"] = fu.followup_audit(cohort, patient).where(F.col("rule") == "unbounded")
    return report
