"""Baseline flags that only records from the index admission onwards have set.

A disease or drug first recorded during or after the index hospitalisation does not describe the
patient before it. Such flags bias a baseline table, so this audit dates the earliest evidence of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.diagnoses import cancer_range_rule, diagnosis_facts
from cohortspark.operators.episodes import HOSP_KEYS
from cohortspark.operators.treatments import drug_class_columns

CV_HISTORY = "cv_history"


def day_of_number(number: Column) -> Column:
    """The date written as the whole number yyyymmdd; null when there is no such day."""
    written = F.when(number.between(10_000_101, 99_991_231), number.cast("string"))
    return F.to_date(F.try_to_timestamp(written, F.lit("yyyyMMdd")))


def _evidence(condition: Column, date: Column, name: str) -> list[Column]:
    """Aggregates: the first date of rows that meet the condition, and whether one has no date."""
    return [
        F.min(F.when(condition, date)).alias(f"{name}__first"),
        F.coalesce(F.bool_or(F.when(condition, date.isNull())), F.lit(False)).alias(f"{name}__undated"),
        F.coalesce(F.bool_or(condition), F.lit(False)).alias(f"{name}__flagged"),
    ]


def disease_evidence(history: DataFrame, document_data: DataFrame, code_rules: DataFrame, diseases=rules.DISEASES) -> DataFrame:
    """Per patient and disease, the first admission of a history hospitalisation with a code of it."""
    dated = history.select(*HOSP_KEYS, F.to_date("hosp_admission_datetime").alias("date"))
    facts = diagnosis_facts(document_data).where(F.col("concept_code").isNotNull()).join(dated, HOSP_KEYS)
    lookup = code_rules.select(F.col("code").alias("concept_code"), "disease")
    matched = facts.join(lookup, "concept_code", "left")
    conditions = {d: F.coalesce(F.col("disease") == d, F.lit(False)) for d in diseases}
    conditions[rules.CANCER_DISEASE] = conditions[rules.CANCER_DISEASE] | F.coalesce(cancer_range_rule(F.col("concept_code")), F.lit(False))
    return matched.groupBy("patient_id").agg(*[c for d in diseases for c in _evidence(conditions[d], F.col("date"), d)])


def drug_evidence(traitement: DataFrame, drug_rules=rules.DRUG_RULES) -> DataFrame:
    """Per patient and drug class, the first day of a mention."""
    flags = drug_class_columns("code_atc", drug_rules)
    mentions = traitement.select("patient_id", day_of_number(F.col("ent_start")).alias("date"), *[c.alias(n) for n, c in flags.items()])
    return mentions.groupBy("patient_id").agg(*[c for n in flags for c in _evidence(F.col(n) == 1, F.col("date"), n)])


def leakage_audit(index: DataFrame, diseases: DataFrame, drugs: DataFrame) -> DataFrame:
    """One row per flag: patients who have it, and whether evidence before the index admission sets it.

    Each patient counts once: ``before_index`` with any evidence dated before the day of the index
    admission; else ``undated`` with any undated evidence, or without an index date; else
    ``after_only``. Cardiovascular history has the evidence of its six diseases.
    """
    names = [*rules.DISEASES, *rules.DRUGS]
    rows = index.select("patient_id", F.to_date("hosp_admission_datetime").alias("index_date")).join(diseases, "patient_id", "left").join(drugs, "patient_id", "left")
    parts = {name: [F.col(f"{name}__{part}") for part in ("first", "undated", "flagged")] for name in names}
    of_cv = [parts[d] for d in rules.CV_DISEASES]
    some = lambda place: F.greatest(*[F.coalesce(part[place], F.lit(False)) for part in of_cv])
    parts[CV_HISTORY] = [F.least(*[part[0] for part in of_cv]), some(1), some(2)]
    counts = []
    for name, (first, undated, flagged) in parts.items():
        before = F.coalesce(first < F.col("index_date"), F.lit(False))
        unclear = ~before & (undated | F.col("index_date").isNull())
        totals = [F.count_if(flagged), F.count_if(flagged & before), F.count_if(flagged & unclear), F.count_if(flagged & ~before & ~unclear)]
        columns = ("flagged", "before_index", "undated", "after_only")
        counts.append(F.struct(F.lit(name).alias("flag"), *[total.alias(c) for total, c in zip(totals, columns)]))
    return rows.agg(F.array(*counts).alias("flags")).select(F.inline("flags"))
