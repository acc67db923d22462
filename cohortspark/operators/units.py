"""Care units: adult intensive-care classification and its attachment to unit stays.

The classification runs on the small unit table, never on stays: stays only receive a 0/1 flag
through an equi-join on (centre, unit_code), because a unit code means different units at
different centres. Spark broadcasts the unit side while it is under its broadcast size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.functions.text import matches_vocabulary, normalize_text
from cohortspark.operators.common import flag


def unit_icu_flags(
    unit_mapping: DataFrame,
    name_col: str = "unit_name",
    group_col: str = "unit_group",
    icu_substrings=rules.ICU_SUBSTRINGS,
    icu_words=rules.ICU_WORDS,
    paediatric_substrings=rules.PAEDIATRIC_SUBSTRINGS,
    paediatric_words=rules.PAEDIATRIC_WORDS,
) -> DataFrame:
    """One row per (centre, unit_code) with normalised name and group and ``icu_unit``.

    A unit is adult ICU when its name or its group matches the ICU vocabulary and neither matches
    the paediatric one. Name and group are tested separately so a phrase never spans the two.
    """
    normed = unit_mapping.select(
        "centre",
        "unit_code",
        normalize_text(name_col).alias("unit_name_norm"),
        normalize_text(group_col).alias("unit_group_norm"),
    )
    name, group = F.col("unit_name_norm"), F.col("unit_group_norm")
    icu = matches_vocabulary(name, icu_substrings, icu_words) | matches_vocabulary(group, icu_substrings, icu_words)
    paed = matches_vocabulary(name, paediatric_substrings, paediatric_words) | matches_vocabulary(
        group, paediatric_substrings, paediatric_words
    )
    flagged = normed.withColumn("icu_unit", flag(icu & ~paed))
    return flagged.groupBy("centre", "unit_code").agg(
        F.min("unit_name_norm").alias("unit_name_norm"),
        F.min("unit_group_norm").alias("unit_group_norm"),
        F.max("icu_unit").cast("tinyint").alias("icu_unit"),
    )


def attach_unit_flags(stay: DataFrame, unit_flags: DataFrame) -> DataFrame:
    """Add ``icu_stay`` to stay rows: the unit's flag at the same centre and exact code, else 0."""
    units = (unit_flags.select("centre", "unit_code", "icu_unit"))
    joined = stay.join(units, ["centre", "unit_code"], "left")
    return joined.withColumn("icu_stay", F.coalesce(F.col("icu_unit"), F.lit(0)).cast("tinyint")).drop("icu_unit")


def stay_icu_flags(stay: DataFrame, unit_flags: DataFrame) -> DataFrame:
    """One row per stay (exact repeats once) with its intensive-care flag."""
    stays = stay.dropDuplicates(["stay_id"])
    return attach_unit_flags(stays, unit_flags).select(
        "stay_id", "patient_id", "centre", "hosp_id", "unit_code", "icu_stay"
    )


def unmapped_stays(stay: DataFrame, unit_mapping: DataFrame) -> DataFrame:
    """Per (centre, unit_code) of stays without a mapping at their centre: stays and patients."""
    units = (unit_mapping.select("centre", "unit_code").distinct())
    stays = stay.select("stay_id", "patient_id", "centre", "unit_code").dropDuplicates(["stay_id"])
    orphans = stays.join(units, ["centre", "unit_code"], "left_anti")
    return orphans.groupBy("centre", "unit_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.count_distinct("patient_id").cast("bigint").alias("patients"),
    )
