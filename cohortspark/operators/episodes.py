"""Hospitalisations: roll-up of unit stays, index selection, inclusion and history.

A hospitalisation is keyed by (patient_id, hosp_id, centre): visit numbers restart at every centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.dates import hours_between

HOSP_KEYS = ["patient_id", "hosp_id", "centre"]
HOSP_COLUMNS = HOSP_KEYS + [
    "hosp_admission_datetime",
    "hosp_discharge_datetime",
    "inclusion_flag",
    "icu_stay_flag",
]


def hospitalisations(stays_with_icu: DataFrame) -> DataFrame:
    """One row per hospitalisation: first admission, last discharge, max inclusion flag, ICU exposure.

    Repeated stay rows cannot change a minimum or maximum, so no de-duplication is needed; Spark
    aggregates partially before the shuffle.
    """
    return stays_with_icu.groupBy(*HOSP_KEYS).agg(
        F.min("hosp_admission_datetime").alias("hosp_admission_datetime"),
        F.max("hosp_discharge_datetime").alias("hosp_discharge_datetime"),
        F.max("inclusion_flag").alias("inclusion_flag"),
        F.max("icu_stay").cast("tinyint").alias("icu_stay_flag"),
    )


def inclusion_hospitalisations(hosps: DataFrame) -> DataFrame:
    """Hospitalisations flagged as study inclusions (a null flag never qualifies)."""
    return hosps.where(F.col("inclusion_flag") == 1)


def index_hospitalisations(hosps: DataFrame) -> DataFrame:
    """Each patient's earliest inclusion; a null admission counts as earliest, ties by hosp_id, centre.

    A top-1 row_number filter, which Spark runs as a group limit on each side of the shuffle:
    every map task keeps one row per patient before the exchange, so a patient with very many
    hospitalisations never lands whole in one task.
    """
    order = Window.partitionBy("patient_id").orderBy(
        F.col("hosp_admission_datetime").asc_nulls_first(),
        F.col("hosp_id").asc_nulls_first(),
        F.col("centre").asc_nulls_first(),
    )
    ranked = inclusion_hospitalisations(hosps).withColumn("__rank", F.row_number().over(order))
    return ranked.where(F.col("__rank") == 1).select(*HOSP_COLUMNS)


def included_patient_ids(stay: DataFrame) -> DataFrame:
    """Distinct patients with at least one hospitalisation whose maximum inclusion flag is 1."""
    per_hosp = stay.groupBy(*HOSP_KEYS).agg(F.max("inclusion_flag").alias("inclusion_flag"))
    return per_hosp.where(F.col("inclusion_flag") == 1).select("patient_id").distinct()


def history_hospitalisations(hosps: DataFrame, included: DataFrame) -> DataFrame:
    """Flag-0 hospitalisations of included patients; the flag alone defines history, not dates."""
    history = hosps.where(F.col("inclusion_flag") == 0)
    return history.join(included.select("patient_id"), "patient_id", "left_semi").select(*HOSP_COLUMNS)


def before_index(history: DataFrame, index: DataFrame) -> DataFrame:
    """History hospitalisations admitted before the index one; later ones tell what happened since."""
    starts = index.select("patient_id", F.col("hosp_admission_datetime").alias("__index"))
    earlier = history.join(starts, "patient_id").where(F.col("hosp_admission_datetime") < F.col("__index"))
    return earlier.select(history.columns)


def icu_episodes(stays_with_icu: DataFrame) -> DataFrame:
    """Continuous intensive-care episodes of each hospitalisation.

    Unit stays that overlap or touch are one episode, also through a chain of stays. Stays without
    both times, or that end before they start, do not count.
    """
    start, end = F.col("unit_admission_datetime"), F.col("unit_discharge_datetime")
    stays = stays_with_icu.where((F.col("icu_stay") == 1) & (end >= start))
    in_order = Window.partitionBy(*HOSP_KEYS).orderBy(start, end)
    latest_end = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(start <= latest_end, 0).otherwise(1)
    numbered = stays.withColumn("__opens", opens).withColumn(
        "__episode", F.sum("__opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    episodes = numbered.groupBy(*HOSP_KEYS, "__episode").agg(
        F.min(start).alias("episode_start"), F.max(end).alias("episode_end"), F.count(F.lit(1)).alias("stays")
    )
    return episodes.drop("__episode").withColumn("hours", hours_between("episode_start", "episode_end"))
