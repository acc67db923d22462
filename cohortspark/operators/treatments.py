"""Drug classes from ATC codes, per drug mention and per patient."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.common import fill_flags, flag


def drug_class_columns(code_col: str = "code_atc", drug_rules=rules.DRUG_RULES) -> dict[str, Column]:
    """0/1 column per drug class; the code is null-filled and upper-cased but not trimmed."""
    code = F.upper(F.coalesce(F.col(code_col), F.lit("")))
    columns = {}
    for name, prefixes, excluded in drug_rules:
        match = reduce(lambda a, b: a | b, [code.startswith(p) for p in prefixes])
        for prefix in excluded:
            match = match & ~code.startswith(prefix)
        columns[name] = flag(match)
    return columns


def drug_record_flags(traitement: DataFrame, drug_rules=rules.DRUG_RULES) -> DataFrame:
    """One row per drug mention (exact repeats once) with its five class flags."""
    mentions = traitement.dropDuplicates(["ent_id"])
    return mentions.select("ent_id", "patient_id", "code_atc").withColumns(drug_class_columns("code_atc", drug_rules))


def drug_flags_by_patient(traitement: DataFrame, drug_rules=rules.DRUG_RULES) -> DataFrame:
    """Maximum of each class flag per patient over all mentions, whatever their dates."""
    names = [name for name, _, _ in drug_rules]
    flagged = traitement.select("patient_id", *[c.alias(n) for n, c in drug_class_columns("code_atc", drug_rules).items()])
    return flagged.groupBy("patient_id").agg(*[F.max(n).cast("tinyint").alias(n) for n in names])


def patient_treatments(traitement: DataFrame, included: DataFrame, drug_rules=rules.DRUG_RULES) -> DataFrame:
    """Five class flags per included patient, 0 when the patient has no mention."""
    names = [name for name, _, _ in drug_rules]
    joined = included.select("patient_id").join(drug_flags_by_patient(traitement, drug_rules), "patient_id", "left")
    return fill_flags(joined, names)


def omt_score(beta_blocker="beta_blocker", acei="acei", arb="arb", anti_aldosterone="anti_aldosterone") -> Column:
    """Optimal medical therapy score 0-3: beta-blocker + (ACEI or ARB) + anti-aldosterone."""
    c = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("int")
    return (c(beta_blocker) + F.greatest(c(acei), c(arb)) + c(anti_aldosterone)).cast("int")


def therapy_intervals(followup: DataFrame, drugs: DataFrame) -> DataFrame:
    """Follow-up cut at the days on which patients start a drug class, with the therapy of each part.

    ``followup`` has ``time``, ``event`` and ``hosp_admission_datetime``; ``drugs`` the dated evidence of
    each class (``leakage.drug_evidence``). A class taken by the day of admission, or without a date,
    counts from the beginning, a later one after the day it starts on, and none ever ends. ``start`` is
    null in the first part; the event belongs to the last one.
    """
    admitted = F.to_date("hosp_admission_datetime")

    def first_day(name: str) -> Column:
        day = F.when(F.col(f"{name}__undated"), 0).otherwise(F.greatest(F.datediff(f"{name}__first", admitted), F.lit(0)))
        return F.when(F.col(f"{name}__flagged"), day).alias(f"{name}__day")

    days = followup.join(drugs, "patient_id", "left").select("patient_id", "time", "event", *[first_day(name) for name in rules.DRUGS])
    changes = F.filter(F.array(*[f"{name}__day" for name in rules.DRUGS]), lambda day: (day > 0) & (day < F.col("time")))
    starts = F.concat(F.array(F.lit(None).cast("int")), F.array_sort(F.array_distinct(changes)))
    parts = days.withColumn("starts", starts).select("*", F.posexplode("starts").alias("part", "start"))
    until = F.coalesce(F.get("starts", F.col("part") + 1), F.col("time"))
    event = F.when(F.col("part") + 1 == F.size("starts"), F.col("event")).otherwise(0)
    taken = [flag(F.col(f"{name}__day") <= F.coalesce("start", F.lit(0))).alias(name) for name in rules.DRUGS]
    return (
        parts.select("patient_id", "start", until.alias("time"), event.alias("event"), *taken)
        .withColumn("omt_score", omt_score())
        .withColumn("omt_furosemide", F.col("omt_score") * F.col("furosemide"))
    )


def missed_drug_codes(traitement: DataFrame, drug_rules=rules.DRUG_RULES) -> DataFrame:
    """Drug mentions that count for no class as coded, although a cleaned code or the drug's name tells it.

    A code is cleaned by upper-casing it and removing white space. A mention without a code takes that of
    the longest known name that its own name is or starts with, in whole words; a name's code is the one
    most of its mentions carry. ``patient_unflagged`` is 1 where no mention gives the patient that class.
    """
    written = F.trim(F.regexp_replace(F.lower("ent_name"), r"(?U)\s+", " "))
    code = F.regexp_replace(F.upper("code_atc"), r"(?U)\s+", "")
    mentions = traitement.dropDuplicates(["ent_id"]).select(
        "ent_id", "patient_id", "code_atc", F.when(written != "", written).alias("name"), F.when(code != "", code).alias("clean")
    )
    coded = mentions.where(F.col("name").isNotNull() & F.col("clean").isNotNull()).groupBy("name", "clean").agg(F.count(F.lit(1)).alias("n"))
    known = coded.groupBy("name").agg(F.min_by("clean", F.struct(-F.col("n"), "clean")).alias("known")).withColumnRenamed("name", "start")

    longest = known.agg(F.max(F.size(F.split("start", " ")))).first()[0] or 0
    words = F.split("name", " ")
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(longest))), lambda n: F.array_join(F.slice(words, 1, n), " "))
    uncoded = mentions.where(F.col("clean").isNull() & F.col("name").isNotNull()).select("name").distinct()
    named = uncoded.where(F.lit(longest > 0)).select("name", F.explode(starts).alias("start")).join(known, "start")
    by_name = named.groupBy("name").agg(F.max_by("known", F.length("start")).alias("known"))

    classes = lambda column: F.array_compact(F.array(*[F.when(c == 1, F.lit(n)) for n, c in drug_class_columns(column, drug_rules).items()]))
    recovered = mentions.join(by_name, "name", "left").withColumn("recovered_code", F.coalesce("clean", "known"))
    found = recovered.withColumn("drug_class", F.get(classes("recovered_code"), F.lit(0))).where(F.col("drug_class").isNotNull() & (F.size(classes("code_atc")) == 0))
    has_class = F.coalesce(*[F.when(F.col("drug_class") == n, F.col(n)) for n, _, _ in drug_rules])
    return found.join(drug_flags_by_patient(traitement, drug_rules), "patient_id", "left").select(
        "ent_id", "patient_id", "code_atc", "recovered_code", "drug_class", flag(has_class == 0).alias("patient_unflagged")
    )


def orphan_drug_records(traitement: DataFrame, patient: DataFrame) -> DataFrame:
    """Drug mentions whose patient_id is absent from the patient table (null ids included)."""
    known = patient.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return traitement.join(known, "patient_id", "left_anti").select("ent_id", "patient_id", "code_atc", "context_id")


def patients_without_drug_records(patient: DataFrame, traitement: DataFrame) -> DataFrame:
    """Patients with no drug mention at all."""
    mentioned = traitement.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    patients = patient.select("patient_id", "centre").dropDuplicates(["patient_id"])
    return patients.join(mentioned, "patient_id", "left_anti")
