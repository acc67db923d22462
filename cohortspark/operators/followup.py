"""The three follow-up rules that turn the cohort into time-to-event rows.

``unbounded``  time to death or last contact, no horizon, elapsed 24-hour days.
``last_seen``  one-year horizon censored at last contact, elapsed 24-hour days.
``calendar``   one-year horizon on calendar dates, last contact ignored (the survival studies' rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.functions.dates import at_midnight, calendar_days, days_elapsed
from cohortspark.operators.common import any_of
from cohortspark.operators.patients import patient_vital_status

CARRIED = ["icu_stay_flag", "cv_history", "omt_score"]
RULES = ["unbounded", "last_seen", "calendar"]


def with_study_groups(cohort: DataFrame) -> DataFrame:
    """Add ``cv_history`` (any of the six cardiovascular flags) to cohort rows."""
    return cohort.withColumn("cv_history", any_of(rules.CV_DISEASES))


def _last_seen(cohort: DataFrame, patient: DataFrame) -> DataFrame:
    seen = patient.select("patient_id", "last_seen_date").dropDuplicates(["patient_id"])
    return cohort.join(seen, "patient_id", "left")


def _time_event(rule: str, horizon: int) -> tuple[Column, Column]:
    admission = F.col("hosp_admission_datetime")
    death = F.col("death_date")
    if rule == "unbounded":
        event = death.isNotNull()
        end = at_midnight(F.coalesce(death, F.col("last_seen_date")))
        return days_elapsed(admission, end), event
    if rule == "last_seen":
        limit = admission + F.make_dt_interval(F.lit(horizon))
        d = at_midnight(death)
        event = F.coalesce((d >= admission) & (d <= limit), F.lit(False))
        end = F.when(event, d).otherwise(F.least(at_midnight(F.col("last_seen_date")), limit))
        return days_elapsed(admission, end), event
    if rule == "calendar":
        start = F.to_date(admission)
        limit = F.date_add(start, horizon)
        event = F.coalesce(death < limit, F.lit(False))
        end = F.least(death, limit)
        return calendar_days(start, end), event
    raise ValueError(f"unknown follow-up rule {rule!r}; expected one of {RULES}")


def followup_raw(cohort: DataFrame, patient: DataFrame | None, rule: str, horizon: int = rules.HORIZON_DAYS, carry=CARRIED) -> DataFrame:
    """Time and event of every cohort row under ``rule``, before invalid times are dropped."""
    rows = with_study_groups(cohort) if "cv_history" not in cohort.columns else cohort
    if rule in ("unbounded", "last_seen"):
        if patient is None:
            raise ValueError(f"the {rule} rule needs the patient table for last_seen_date")
        rows = _last_seen(rows, patient)
    time, event = _time_event(rule, horizon)
    return rows.select("patient_id", time.cast("int").alias("time"), event.cast("tinyint").alias("event"), *carry)


def valid_time(rule: str, horizon: int = rules.HORIZON_DAYS, time: str = "time") -> Column:
    """The rule's filter: non-null, non-negative times, and at most the horizon for ``last_seen``."""
    t = F.col(time)
    ok = t.isNotNull() & (t >= 0)
    if rule == "last_seen":
        ok = ok & (t <= horizon)
    return ok


def followup(cohort: DataFrame, patient: DataFrame | None, rule: str, horizon: int = rules.HORIZON_DAYS, carry=CARRIED) -> DataFrame:
    """Time-to-event rows under ``rule`` with invalid times dropped."""
    return followup_raw(cohort, patient, rule, horizon, carry).where(valid_time(rule, horizon))


def followup_audit(cohort: DataFrame, patient: DataFrame, horizon: int = rules.HORIZON_DAYS) -> DataFrame:
    """Per rule: cohort rows, missing, negative and zero times, and rows kept by the rule's filter.

    The three rules' times are computed side by side in one projection and counted in one
    aggregate, so the cohort is read once.
    """
    rows = _last_seen(cohort, patient)
    times = rows.select(*[_time_event(rule, horizon)[0].cast("int").alias(rule) for rule in RULES])
    aggs = [F.count(F.lit(1)).alias("rows_before")]
    for rule in RULES:
        t = F.col(rule)
        aggs += [
            F.count_if(t.isNull()).alias(f"{rule}__missing"),
            F.count_if(t < 0).alias(f"{rule}__negative"),
            F.count_if(t == 0).alias(f"{rule}__zero"),
            F.count_if(valid_time(rule, horizon, rule)).alias(f"{rule}__kept"),
        ]
    wide = times.agg(*aggs)
    structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col("rows_before").cast("bigint").alias("rows_before"),
            F.col(f"{rule}__missing").cast("bigint").alias("missing_time"),
            F.col(f"{rule}__negative").cast("bigint").alias("negative_time"),
            F.col(f"{rule}__zero").cast("bigint").alias("zero_time"),
            F.col(f"{rule}__kept").cast("bigint").alias("rows_after"),
        )
        for rule in RULES
    ]
    return wide.select(F.inline(F.array(*structs)))


def invalid_followups(index: DataFrame, patient: DataFrame, horizon: int = rules.HORIZON_DAYS) -> DataFrame:
    """Index patients whose follow-up time is missing, negative or zero, one row per rule, with the
    dates that cause it. ``followup_audit`` counts the same patients."""
    deaths = patient_vital_status(patient).select("patient_id", "death_date")
    rows = _last_seen(index.join(deaths, "patient_id", "left"), patient)
    times = [F.struct(F.lit(rule).alias("rule"), _time_event(rule, horizon)[0].cast("int").alias("time")) for rule in RULES]
    time = F.col("time")
    problem = F.when(time.isNull(), "missing").when(time < 0, "negative").when(time == 0, "zero")
    return (
        rows.select("patient_id", "hosp_admission_datetime", "death_date", "last_seen_date", F.inline(F.array(*times)))
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("rule", "patient_id", "problem", "time", "hosp_admission_datetime", "death_date", "last_seen_date")
    )
