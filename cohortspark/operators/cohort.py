"""The analysis cohort: one row per included patient, built as one lazy Spark plan.

``CohortParts`` names every intermediate relation of the build (units, hospitalisations, index,
history, diagnoses, flags, scores) so that jobs can ask for any of them; each is a DataFrame
defined once and shared, which lets Spark reuse identical exchanges inside one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators import diagnoses, episodes, patients, scores, treatments, units
from cohortspark.operators.common import fill_flags
from cohortspark.operators.episodes import HOSP_COLUMNS
from cohortspark.session import checkpoint_dir

COHORT_COLUMNS = (
    HOSP_COLUMNS
    + rules.DISEASES
    + rules.DRUGS
    + ["gender", "birth_date", "death_date", "age_at_admission", "charlson_score", "hfrs_score", "omt_score", "death_flag"]
)


class CohortParts:
    """Lazily defined relations of the cohort build over a dict of input DataFrames."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    @cached_property
    def unit_flags(self) -> DataFrame:
        return units.unit_icu_flags(self.tables["unit_mapping"])

    @cached_property
    def hospitalisations(self) -> DataFrame:
        stays = units.attach_unit_flags(self.tables["stay"], self.unit_flags)
        return episodes.hospitalisations(stays)

    @cached_property
    def saved_hospitalisations(self) -> DataFrame:
        """Hospitalisations checkpointed to the shared folder.

        The index, the history and everything derived from them read this one materialised
        table, instead of each re-scanning and re-aggregating the stays.
        """
        checkpoint_dir(self.tables["stay"].sparkSession)
        return self.hospitalisations.checkpoint(eager=True)

    @cached_property
    def index(self) -> DataFrame:
        return episodes.index_hospitalisations(self.saved_hospitalisations)

    @cached_property
    def included(self) -> DataFrame:
        """Patients with an inclusion hospitalisation, that is, exactly the patients of the index."""
        inclusions = episodes.inclusion_hospitalisations(self.saved_hospitalisations)
        return inclusions.select("patient_id").distinct()

    @cached_property
    def history(self) -> DataFrame:
        return episodes.history_hospitalisations(self.saved_hospitalisations, self.included)

    @cached_property
    def history_dx(self) -> DataFrame:
        return diagnoses.history_diagnoses(self.history, self.tables["document_data"])

    @cached_property
    def history_codes(self) -> DataFrame:
        """Distinct non-null (patient_id, concept_code) of history diagnoses."""
        return self.history_dx.where(F.col("concept_code").isNotNull()).select(*scores.CODE_COLUMNS).distinct()

    @cached_property
    def code_rules(self) -> DataFrame:
        return diagnoses.disease_code_rules(self.tables["disease_codes"])

    @cached_property
    def history_facts(self) -> DataFrame:
        return diagnoses.history_facts(self.history, self.tables["document_data"])

    @cached_property
    def diagnosis_features(self) -> DataFrame:
        """Disease flags and both scores of patients with history diagnoses, in one aggregation."""
        return scores.patient_diagnosis_features(self.history_facts, self.code_rules, self.tables["score_codes"])

    @cached_property
    def score_features(self) -> DataFrame:
        return scores.patient_diagnosis_features(self.history_facts, score_codes=self.tables["score_codes"])

    @cached_property
    def comorbidities(self) -> DataFrame:
        flags = scores.patient_diagnosis_features(self.history_facts, self.code_rules)
        return fill_flags(self.included.join(flags, "patient_id", "left"), rules.DISEASES)

    @cached_property
    def drug_flags(self) -> DataFrame:
        """Drug flags of patients with mentions (absent patients have all flags 0)."""
        return treatments.drug_flags_by_patient(self.tables["traitement"])

    @cached_property
    def treatments(self) -> DataFrame:
        return fill_flags(self.included.join(self.drug_flags, "patient_id", "left"), rules.DRUGS)

    @cached_property
    def vital_status(self) -> DataFrame:
        return patients.patient_vital_status(self.tables["patient"])

    @cached_property
    def ages(self) -> DataFrame:
        return patients.age_at_index(self.index, self.tables["patient"])

    @cached_property
    def score_codes_input(self) -> DataFrame:
        return self.history_codes.join(self.ages.select("patient_id", "age_at_admission"), "patient_id", "left")

    @cached_property
    def charlson(self) -> DataFrame:
        return scores.charlson_index(self.score_features, self.included, self.ages)

    @cached_property
    def frailty(self) -> DataFrame:
        return scores.frailty_score(self.score_features, self.included)

    @cached_property
    def therapy(self) -> DataFrame:
        return scores.therapy_scores(self.treatments, self.comorbidities)

    @cached_property
    def cohort(self) -> DataFrame:
        return build_cohort_from_parts(self)


def build_cohort_from_parts(parts: CohortParts) -> DataFrame:
    """Index rows joined, on patient_id only, to per-patient aggregates of every feature.

    Every right side is already reduced to one row per patient and hash-partitioned by
    patient_id, so the joins add no shuffle of their own; age comes from the joined birth date.
    """
    features = parts.diagnosis_features.select(
        "patient_id", *rules.DISEASES, F.col("charlson_1987").alias("charlson_score"), "hfrs_score"
    )
    joined = (
        parts.index.join(features, "patient_id", "left")
        .join(parts.drug_flags, "patient_id", "left")
        .join(parts.vital_status, "patient_id", "left")
    )
    filled = fill_flags(joined, rules.DISEASES + rules.DRUGS)
    return filled.select(
        *HOSP_COLUMNS,
        *rules.DISEASES,
        *rules.DRUGS,
        "gender",
        "birth_date",
        "death_date",
        patients.age_at().alias("age_at_admission"),
        F.coalesce(F.col("charlson_score"), F.lit(0)).cast("int").alias("charlson_score"),
        F.coalesce(F.col("hfrs_score"), F.lit(0.0)).cast("double").alias("hfrs_score"),
        treatments.omt_score().alias("omt_score"),
        F.coalesce(F.col("death_flag"), F.lit(0)).cast("tinyint").alias("death_flag"),
    )


def build_cohort(tables: dict[str, DataFrame]) -> DataFrame:
    """The 32-column analysis cohort from the five inputs and both rule tables."""
    return CohortParts(tables).cohort
