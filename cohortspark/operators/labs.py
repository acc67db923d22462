"""Laboratory results during and before hospitalisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.diagnoses import casings
from cohortspark.operators.episodes import HOSP_KEYS


def numeric_results(document_data: DataFrame, terminology: str = rules.LAB_TERMINOLOGY) -> DataFrame:
    """Coded facts that are laboratory results with a number."""
    value = F.col("numeric_value")
    return document_data.where(
        F.col("terminology_code").isin(casings(terminology)) & F.col("concept_code").isNotNull() & value.isNotNull() & ~F.isnan(value)
    ).select(*HOSP_KEYS, "concept_code", "document_data_id", "datetime", "numeric_value", "unit")


def first_lab_results(index: DataFrame, document_data: DataFrame, terminology: str = rules.LAB_TERMINOLOGY) -> DataFrame:
    """First numeric result of every lab test in each patient's index hospitalisation.

    Undated results come last, ties go to the lower ``document_data_id``. ``results`` counts the
    numeric results of that test, repeated rows once.
    """
    facts = numeric_results(document_data, terminology)
    results = facts.join(index.select(*HOSP_KEYS), HOSP_KEYS).distinct()
    order = F.struct(F.col("datetime").isNull(), "datetime", "document_data_id")
    first = F.min_by(F.struct("numeric_value", "unit", F.col("datetime").alias("measured_at")), order).alias("first")
    grouped = results.groupBy("patient_id", "concept_code").agg(first, F.count(F.lit(1)).alias("results"))
    return grouped.select("patient_id", "concept_code", "first.*", "results")


def last_results_before_admission(hosps: DataFrame, document_data: DataFrame, terminology: str = rules.LAB_TERMINOLOGY) -> DataFrame:
    """The patient's last dated result of every lab test from before each admission, wherever it was taken.

    Ties go to the higher ``document_data_id``. Results are reduced to the last one per patient, test
    and day before admissions look for the latest day, so that no task holds all results of a patient;
    only those of the day of admission are compared by time.
    """
    latest = F.struct("datetime", "document_data_id", "numeric_value", "unit").alias("latest")
    facts = numeric_results(document_data, terminology).where(F.col("datetime").isNotNull()).select("patient_id", "concept_code", F.to_date("datetime").alias("day"), latest)
    daily = facts.groupBy("patient_id", "concept_code", "day").agg(F.max("latest").alias("latest"))
    admission = F.struct("hosp_id", "centre", F.col("hosp_admission_datetime").alias("admitted")).alias("admission")
    admissions = hosps.where(F.col("hosp_admission_datetime").isNotNull()).select("patient_id", F.to_date("hosp_admission_datetime").alias("day"), admission)

    asked = admissions.join(daily.select("patient_id", "concept_code").distinct(), "patient_id")
    in_order = Window.partitionBy("patient_id", "concept_code").orderBy("day", F.col("admission").isNull())
    so_far = F.max("latest").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = asked.unionByName(daily, allowMissingColumns=True).withColumn("latest", so_far).where(F.col("admission").isNotNull())
    same_day = admissions.join(facts, ["patient_id", "day"]).where(F.col("latest.datetime") < F.col("admission.admitted"))

    found = earlier_days.unionByName(same_day).groupBy("patient_id", "admission", "concept_code").agg(F.max("latest").alias("latest"))
    return found.where(F.col("latest").isNotNull()).select(
        "patient_id",
        "admission.hosp_id",
        "admission.centre",
        "concept_code",
        "latest.numeric_value",
        "latest.unit",
        F.col("latest.datetime").alias("measured_at"),
        F.datediff("admission.admitted", "latest.datetime").alias("days_before"),
    )
