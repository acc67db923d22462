"""Diagnosis codes: extraction from coded facts, history diagnoses and comorbidity flags."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.common import fill_flags, max_flag
from cohortspark.operators.episodes import HOSP_KEYS


def casings(lower: str) -> list[str]:
    """Every casing of an ASCII word, for an ``IN`` list that Spark pushes down to the scan."""
    return sorted("".join(chars) for chars in itertools.product(*[{ch.lower(), ch.upper()} for ch in lower]))


def diagnosis_terminologies(
    exact: str = rules.DIAGNOSIS_TERMINOLOGY, lower: str = rules.DIAGNOSIS_TERMINOLOGY_LOWER
) -> list[str]:
    """Terminology values that mark a diagnosis: ``exact`` as written, or any casing of ``lower``.

    Listing every casing turns ``lower(t) = 'cim10'`` into an ``IN`` list, which Spark pushes down
    to the Parquet scan; the two tests are equivalent for ASCII letters.
    """
    return sorted({*casings(lower), exact})


def recode_terminology(document_data: DataFrame, exact: str = rules.DIAGNOSIS_TERMINOLOGY, lower: str = rules.DIAGNOSIS_TERMINOLOGY_LOWER) -> DataFrame:
    """Rewrite the terminology value ``exact`` (``CIM-10``) to ``lower`` (``cim10``); others pass through."""
    t = F.col("terminology_code")
    return document_data.withColumn("terminology_code", F.when(t == exact, F.lit(lower)).otherwise(t))


def diagnosis_facts(document_data: DataFrame) -> DataFrame:
    """Coded facts that are diagnoses, projected to the hospitalisation key and the code."""
    return document_data.where(F.col("terminology_code").isin(diagnosis_terminologies())).select(
        *HOSP_KEYS, "concept_code"
    )


def history_diagnoses(history: DataFrame, document_data: DataFrame) -> DataFrame:
    """Distinct codes of each history hospitalisation; one null-code row when it has none."""
    return history.select(*HOSP_KEYS).join(diagnosis_facts(document_data), HOSP_KEYS, "left").distinct()


def disease_code_rules(disease_codes: DataFrame) -> DataFrame:
    """Distinct (disease, code) pairs with a non-empty code; labels dropped."""
    return disease_codes.where(F.col("code") != "").select("disease", "code").distinct()


def cancer_range_rule(code: Column) -> Column:
    """Upper-case C followed by a number from 0 to 97 in the second and third characters."""
    lo, hi = rules.CANCER_RANGE
    number = F.substring(code, 2, 2)
    return (
        code.startswith(rules.CANCER_LETTER)
        & number.rlike("^[0-9]+$")
        & number.try_cast("int").between(lo, hi)
    )


def disease_flags(dx: DataFrame, code_rules: DataFrame, keys, diseases=rules.DISEASES) -> DataFrame:
    """One row per ``keys`` group of ``dx`` with a 0/1 column per disease.

    A code matches a disease when it equals one of its listed codes exactly (case-sensitive, no
    prefix matching); ``active_cancer`` also matches by its range rule. The rules are an equi-join
    lookup on the code, which Spark broadcasts while the rule table is under its broadcast size
    threshold (and shuffles otherwise), so the aggregation needs one shuffle on ``keys``.
    """
    lookup = code_rules.select(F.col("code").alias("concept_code"), F.col("disease").alias("__disease"))
    matched = dx.select(*keys, "concept_code").join(lookup, "concept_code", "left")
    aggs = []
    for disease in diseases:
        condition = F.col("__disease") == disease
        if disease == rules.CANCER_DISEASE:
            condition = condition | cancer_range_rule(F.col("concept_code"))
        aggs.append(max_flag(condition, disease))
    return matched.groupBy(*keys).agg(*aggs)


def hospitalisation_comorbidities(history_dx: DataFrame, code_rules: DataFrame, diseases=rules.DISEASES) -> DataFrame:
    """Twelve disease flags per history hospitalisation."""
    return disease_flags(history_dx, code_rules, HOSP_KEYS, diseases)


def patient_comorbidities(
    history_dx: DataFrame, code_rules: DataFrame, included: DataFrame, diseases=rules.DISEASES
) -> DataFrame:
    """Twelve disease flags per included patient, 0 without history.

    Aggregates straight from codes to patients: the maximum over hospitalisations of a maximum over
    codes is the maximum over the patient's codes.
    """
    flags = disease_flags(history_dx, code_rules, ["patient_id"], diseases)
    return fill_flags(included.select("patient_id").join(flags, "patient_id", "left"), diseases)


def history_facts(history: DataFrame, document_data: DataFrame) -> DataFrame:
    """(patient_id, concept_code) of every diagnosis fact of a history hospitalisation.

    Repeats are kept: every consumer aggregates with maxima or sets, which ignore them, so no
    separate de-duplication shuffle is needed.
    """
    facts = diagnosis_facts(document_data).where(F.col("concept_code").isNotNull())
    return facts.join(history.select(*HOSP_KEYS), HOSP_KEYS).select("patient_id", "concept_code")


def diagnosis_code_frequency(document_data: DataFrame) -> DataFrame:
    """Per diagnosis code over all hospitalisations: facts and patients.

    Facts are first counted per code and patient, which spreads a frequent code over all tasks and
    keeps the many codes with few patients exact.
    """
    facts = diagnosis_facts(document_data).where(F.col("concept_code").isNotNull())
    per_patient = facts.groupBy("concept_code", "patient_id").agg(F.count(F.lit(1)).alias("facts"))
    return per_patient.groupBy("concept_code").agg(
        F.sum("facts").cast("bigint").alias("diagnoses"), F.count("patient_id").cast("bigint").alias("patients_approx")
    )


def missed_disease_codes(patient_codes: DataFrame, code_rules: DataFrame, comorbidities: DataFrame, diseases=rules.DISEASES) -> DataFrame:
    """Codes that belong to a disease once cleaned and cut to a listed code, but do not set its flag.

    ``patient_codes`` holds distinct (patient_id, concept_code). Cleaning upper-cases a code and
    removes dots and white space. Per disease and code as written: the patients who have it, and
    those of them whose flag for the disease is 0.
    """
    cleaned = F.regexp_replace(F.upper("concept_code"), r"(?U)[.\s]", "")
    codes = patient_codes.select("concept_code").distinct().withColumn("cleaned", cleaned).where(F.length("cleaned") > 0)
    starts = F.transform(F.sequence(F.lit(1), F.length("cleaned")), lambda n: F.substring(F.col("cleaned"), F.lit(1), n))
    listed = codes.select("concept_code", F.explode(starts).alias("code")).join(code_rules, "code").select("disease", "concept_code")
    low, high = rules.CANCER_RANGE
    in_range = F.col("cleaned").rlike(f"^{rules.CANCER_LETTER}[0-9]{{2}}") & F.substring("cleaned", 2, 2).try_cast("int").between(low, high)
    cancer = codes.where(in_range).select(F.lit(rules.CANCER_DISEASE).alias("disease"), "concept_code")
    matched = code_rules.select("disease", F.col("code").alias("concept_code"))
    missed = (
        listed.unionByName(cancer)
        .distinct()
        .where((F.col("disease") != rules.CANCER_DISEASE) | ~F.coalesce(cancer_range_rule(F.col("concept_code")), F.lit(False)))
        .join(matched, ["disease", "concept_code"], "left_anti")
    )
    flagged = F.coalesce(*[F.when(F.col("disease") == d, F.col(d)) for d in diseases])
    return (
        patient_codes.join(missed, "concept_code")
        .join(comorbidities, "patient_id")
        .groupBy("disease", "concept_code")
        .agg(F.count(F.lit(1)).alias("patients"), F.count_if(flagged == 0).alias("unflagged_patients"))
    )
