"""Readmission after the index hospitalisation, with death as a competing event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.episodes import HOSP_KEYS


def _days_to_events(index: DataFrame, hosps: DataFrame, deaths: DataFrame) -> DataFrame:
    """Days from index discharge to the first ``readmission`` and to ``death``, null where there is none.

    A readmission is another hospitalisation admitted after the index discharge. Patients without a
    discharge, or dead by its day, are left out.
    """
    left = index.join(deaths.select("patient_id", "death_date"), "patient_id", "left").withColumn("start", F.to_date("hosp_discharge_datetime"))
    left = left.where(F.col("start").isNotNull() & (F.col("death_date").isNull() | (F.col("death_date") > F.col("start"))))
    other = hosps.select("patient_id", *[F.col(k).alias(f"other_{k}") for k in HOSP_KEYS[1:]], F.col("hosp_admission_datetime").alias("readmitted"))
    itself = F.col("hosp_id").eqNullSafe(F.col("other_hosp_id")) & F.col("centre").eqNullSafe(F.col("other_centre"))
    later = left.join(other, "patient_id").where((F.col("readmitted") > F.col("hosp_discharge_datetime")) & ~itself)
    first = later.groupBy("patient_id").agg(F.to_date(F.min("readmitted")).alias("readmission_date"))
    return left.join(first, "patient_id", "left").select(
        "patient_id",
        "icu_stay_flag",
        F.datediff("readmission_date", "start").alias("readmission"),
        F.datediff("death_date", "start").alias("death"),
    )


def readmission_followup(index: DataFrame, hosps: DataFrame, deaths: DataFrame, horizon: int = rules.HORIZON_DAYS) -> DataFrame:
    """Days from index discharge to the first of readmission, death and the horizon, and which it was.

    On the day of a death a readmission comes first.
    """
    days = _days_to_events(index, hosps, deaths)
    time = F.least("readmission", "death", F.lit(horizon))
    event = F.when(time == horizon, "none").when(F.col("readmission") == time, "readmission").otherwise("death")
    return days.select("patient_id", "icu_stay_flag", time.alias("time"), event.alias("event"))


def cumulative_incidence(followup: DataFrame, group: str = "icu_stay_flag") -> DataFrame:
    """Aalen-Johansen incidence of readmission and death at every distinct time of each group."""
    counts = followup.groupBy(group, "time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event") == "readmission").alias("readmissions"),
        F.count_if(F.col("event") == "death").alias("deaths"),
    )
    by_time = Window.partitionBy(group).orderBy("time")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("rows").over(by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    risk = counts.withColumn("at_risk", at_risk)
    # No time follows one at which everybody left has an event, so its undefined logarithm is never used.
    stays_free = F.log1p(-(F.col("readmissions") + F.col("deaths")) / F.col("at_risk"))
    free = F.exp(F.coalesce(F.sum(stays_free).over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    return risk.withColumn("free", free).select(
        group,
        "time",
        "at_risk",
        "readmissions",
        "deaths",
        F.sum(F.col("free") * F.col("readmissions") / F.col("at_risk")).over(so_far).alias("readmission_incidence"),
        F.sum(F.col("free") * F.col("deaths") / F.col("at_risk")).over(so_far).alias("death_incidence"),
    )


def readmission_intervals(index: DataFrame, hosps: DataFrame, deaths: DataFrame, horizon: int = rules.HORIZON_DAYS) -> DataFrame:
    """Follow-up from index discharge to death or the horizon, cut at the first readmission.

    One row per patient and state: ``readmitted`` is 0 up to the day of the readmission and 1 after it.
    ``start`` is null in the first interval. A death on the day of the readmission belongs to the first.
    """
    days = _days_to_events(index, hosps, deaths).withColumn("end", F.least("death", F.lit(horizon)))
    died = F.coalesce(F.col("death") <= horizon, F.lit(False)).cast("int")
    changes = F.coalesce(F.col("readmission") < F.col("end"), F.lit(False))

    def interval(start, end, event, readmitted: int):
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("time"), event.cast("int").alias("event"), F.lit(readmitted).alias("readmitted"))

    whole = F.array(interval(F.lit(None), F.col("end"), died, 0))
    cut = F.array(interval(F.lit(None), F.col("readmission"), F.lit(0), 0), interval(F.col("readmission"), F.col("end"), died, 1))
    return days.select("patient_id", "icu_stay_flag", F.inline(F.when(changes, cut).otherwise(whole)))


def censored_at_last_contact(followup: DataFrame, index: DataFrame, patient: DataFrame) -> DataFrame:
    """``followup`` of patients without an event cut at their last contact, on the day of discharge at
    the earliest."""
    seen = patient.select("patient_id", "last_seen_date").dropDuplicates(["patient_id"])
    dates = index.select("patient_id", F.to_date("hosp_discharge_datetime").alias("start")).join(seen, "patient_id", "left")
    contact = F.when(F.col("last_seen_date").isNotNull(), F.greatest(F.datediff("last_seen_date", "start"), F.lit(0)))
    time = F.when(F.col("event") == "none", F.least("time", contact)).otherwise(F.col("time"))
    return followup.join(dates, "patient_id").withColumn("time", time).select(followup.columns)
