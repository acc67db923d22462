"""Patient demographics: consolidated death date and age at the index admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.dates import at_midnight, days_elapsed


def patient_vital_status(patient: DataFrame) -> DataFrame:
    """One row per patient: registry death date, else hospital death date, and a death flag."""
    death = F.coalesce(F.col("external_death_date"), F.col("internal_death_date"))
    return patient.dropDuplicates(["patient_id"]).select(
        "patient_id",
        "gender",
        "birth_date",
        death.alias("death_date"),
        death.isNotNull().cast("tinyint").alias("death_flag"),
    )


def age_at(birth_date="birth_date", admission="hosp_admission_datetime") -> Column:
    """floor(whole elapsed days from birth at midnight to admission / 365.25); not birthday age."""
    days = days_elapsed(at_midnight(birth_date), admission)
    return F.floor(days / F.lit(365.25)).cast("int")


def age_at_index(index: DataFrame, patient: DataFrame) -> DataFrame:
    """Age at the index admission per index patient; null without birth date or admission."""
    births = patient.select("patient_id", "birth_date").dropDuplicates(["patient_id"])
    joined = index.select("patient_id", "hosp_admission_datetime").join(births, "patient_id", "left")
    return joined.select("patient_id", age_at().alias("age_at_admission"))
