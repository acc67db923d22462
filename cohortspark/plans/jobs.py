"""One job per report or check: each takes a session and the folder of input tables.

Jobs that start from the cohort read its saved version (``store.saved_cohort``), building it first
when this session has not saved it yet. Every job reads whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators import (
    bootstrap,
    competing_risks,
    cox,
    describe,
    diagnoses,
    diagnosis_scan,
    episodes,
    followup as fu,
    inference,
    labs,
    leakage,
    matching,
    patients,
    prediction,
    quality,
    readmission,
    resampling,
    scores,
    survival,
    treatments,
    units,
    weighting,
)
from cohortspark.plans import store, studies
from cohortspark.sources import tables as sources

COX_TERMS = ["omt_score", "furosemide", "omt_furosemide"]
TRAITS = ["icu_stay_flag", "age_at_admission", "male", "charlson_score", "hfrs_score"]
#: Matched patients differ in score by this share of its deviation at most.
MATCHING_DEVIATIONS = 0.2
#: Steps per unit of score when single pairs matter: rounding then stays below a millionth.
FINE_STEPS = 4_000_000
#: Covariates that intensive-care and other patients are made to share.
BALANCED_TERMS = ["age_at_admission", "gender_code", "charlson_score", "hfrs_score", "cv_history"]


# Units, stays and hospitalisations


def unit_icu_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Adult intensive-care classification of every (centre, unit_code)."""
    return units.unit_icu_flags(store.load_table(spark, folder, "unit_mapping"))


def stay_icu_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit stay with the intensive-care flag of its unit at its centre."""
    t = store.load_tables(spark, folder, ["stay", "unit_mapping"])
    return units.stay_icu_flags(t["stay"], units.unit_icu_flags(t["unit_mapping"]))


def hospitalisations(spark: SparkSession, folder: str) -> DataFrame:
    """Stays rolled up to hospitalisations with dates, inclusion flag and ICU exposure."""
    return store.cohort_parts(spark, folder).hospitalisations


def index_hospitalisations(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's earliest inclusion hospitalisation."""
    return store.cohort_parts(spark, folder).index


def included_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients with an inclusion hospitalisation."""
    return episodes.included_patient_ids(store.load_table(spark, folder, "stay"))


def history_hospitalisations(spark: SparkSession, folder: str) -> DataFrame:
    """Non-inclusion hospitalisations of included patients."""
    return store.cohort_parts(spark, folder).history


def history_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct diagnosis codes of each history hospitalisation."""
    return store.cohort_parts(spark, folder).history_dx


def icu_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous intensive-care episodes of every hospitalisation, with their hours."""
    t = store.load_tables(spark, folder, ["stay", "unit_mapping"])
    return episodes.icu_episodes(units.attach_unit_flags(t["stay"].distinct(), units.unit_icu_flags(t["unit_mapping"])))


def index_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """First numeric result of every lab test of the index hospitalisation."""
    parts = store.cohort_parts(spark, folder)
    return labs.first_lab_results(parts.index, parts.tables["document_data"])


def last_lab_before_admission(spark: SparkSession, folder: str) -> DataFrame:
    """The patient's last known result of every lab test from before each hospitalisation."""
    parts = store.cohort_parts(spark, folder)
    return labs.last_results_before_admission(parts.saved_hospitalisations, parts.tables["document_data"])


# Rules, features and scores


def disease_code_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The comorbidity dictionary as distinct (disease, code) rules."""
    return diagnoses.disease_code_rules(store.load_table(spark, folder, "disease_codes"))


def hospitalisation_comorbidities(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve disease flags per history hospitalisation."""
    parts = store.cohort_parts(spark, folder)
    return diagnoses.hospitalisation_comorbidities(parts.history_dx, parts.code_rules)


def missed_disease_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis codes that exact matching misses, with the patients left unflagged."""
    parts = store.cohort_parts(spark, folder)
    return diagnoses.missed_disease_codes(parts.history_codes, parts.code_rules, parts.comorbidities)


def patient_comorbidities(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve disease flags per included patient."""
    return store.cohort_parts(spark, folder).comorbidities


def drug_record_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Five drug-class flags per drug mention."""
    return treatments.drug_record_flags(store.load_table(spark, folder, "traitement"))


def missed_drug_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Drug mentions that count for no class because of their code, with the patients affected."""
    return treatments.missed_drug_codes(store.load_table(spark, folder, "traitement"))


def patient_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Five drug-class flags per included patient."""
    t = store.load_tables(spark, folder, ["stay", "traitement"])
    return treatments.patient_treatments(t["traitement"], episodes.included_patient_ids(t["stay"]))


def patient_vital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated death date and death flag per patient."""
    return patients.patient_vital_status(store.load_table(spark, folder, "patient"))


def age_at_index(spark: SparkSession, folder: str) -> DataFrame:
    """Age at the index admission per included patient."""
    t = store.load_tables(spark, folder, ["stay", "patient"])
    stays = t["stay"].withColumn("icu_stay", F.lit(None))  # the index does not depend on units
    return patients.age_at_index(episodes.index_hospitalisations(episodes.hospitalisations(stays)), t["patient"])


def score_input_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct history codes per included patient, with age."""
    return store.cohort_parts(spark, folder).score_codes_input


def charlson_index(spark: SparkSession, folder: str) -> DataFrame:
    """Charlson index per included patient: 1987 and 2011 weights and age-adjusted."""
    return store.cohort_parts(spark, folder).charlson.drop("age_at_admission")


def frailty_score(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital Frailty Risk Score per included patient."""
    return store.cohort_parts(spark, folder).frailty


def charlson_age_points(spark: SparkSession, folder: str) -> DataFrame:
    """Charlson points added by age, per age found among included patients."""
    return scores.charlson_age_contribution(store.cohort_parts(spark, folder).charlson)


def therapy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Therapy score, cardiovascular history and any-comorbidity flags per included patient."""
    return store.cohort_parts(spark, folder).therapy


# Cohort and descriptive reports


def build_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analysis cohort, save it as a new Parquet version and return the saved table."""
    return spark.read.parquet(store.write_cohort(spark, folder))


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, type and null count of every required input column."""
    return sources.input_validation(spark, folder)


def baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline characteristics overall and by intensive-care exposure."""
    return describe.baseline_table(store.saved_cohort(spark, folder))


def baseline_table_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Short baseline table of the binary variables."""
    return describe.baseline_table_binary(store.saved_cohort(spark, folder))


def medication_by_comorbidity(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-drug use per cardiovascular disease."""
    return describe.medication_by_comorbidity(store.saved_cohort(spark, folder))


def treatment_prevalence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Disease by drug prevalence matrix."""
    return describe.treatment_prevalence_matrix(store.saved_cohort(spark, folder))


def subpopulation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients with cardiovascular history and with any comorbidity."""
    return describe.subpopulation_share(store.saved_cohort(spark, folder))


def omt_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Therapy score distribution within each comorbidity subpopulation."""
    return describe.omt_score_distribution(store.saved_cohort(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bin histograms of the Charlson and frailty scores."""
    return describe.score_histogram(store.saved_cohort(spark, folder))


def describe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of age and both scores."""
    return describe.describe_columns(store.saved_cohort(spark, folder))


def approx_baseline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of age and scores per intensive-care stratum."""
    return describe.approx_quantiles(store.saved_cohort(spark, folder))


def cohort_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per value of the main grouping columns, nulls included."""
    cohort = fu.with_study_groups(store.saved_cohort(spark, folder))
    return describe.value_counts(cohort, ["centre", "gender", "icu_stay_flag", "omt_score", "death_flag", "cv_history"])


def cohort_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in every cohort column."""
    return describe.null_counts(store.saved_cohort(spark, folder))


# Data-quality checks


def key_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row, distinct-key, null-key and distinct-row counts of each input key."""
    return quality.key_distinct_counts(store.load_tables(spark, folder, sources.CLINICAL_INPUTS))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept at each step of the cohort build, from unit stays to usable one-year follow-up."""
    parts = store.cohort_parts(spark, folder)
    cohort = store.saved_cohort(spark, folder)
    steps = [
        ("unit_stays", parts.tables["stay"].select("stay_id").distinct()),
        ("hospitalisations", parts.hospitalisations),
        ("inclusion_hospitalisations", parts.hospitalisations.where(F.col("inclusion_flag") == 1)),
        ("included_patients", parts.index),
        ("history_hospitalisations", parts.history),
        ("cohort_patients", cohort),
        ("calendar_followup_kept", fu.followup(cohort, None, "calendar", carry=[])),
    ]
    return quality.step_counts(steps)


def orphan_drug_records(spark: SparkSession, folder: str) -> DataFrame:
    """Drug mentions of unknown patients."""
    t = store.load_tables(spark, folder, ["traitement", "patient"])
    return treatments.orphan_drug_records(t["traitement"], t["patient"])


def patients_without_drug_records(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with no drug mention."""
    t = store.load_tables(spark, folder, ["patient", "traitement"])
    return treatments.patients_without_drug_records(t["patient"], t["traitement"])


def unmapped_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays whose unit code has no mapping at their centre."""
    t = store.load_tables(spark, folder, ["stay", "unit_mapping"])
    return units.unmapped_stays(t["stay"], t["unit_mapping"])


def approx_patients_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis count and approximate distinct patients per code."""
    return diagnoses.diagnosis_code_frequency(store.load_table(spark, folder, "document_data"))


def followup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, negative and zero follow-up times under each rule."""
    return fu.followup_audit(store.saved_cohort(spark, folder), store.load_table(spark, folder, "patient"))


def followup_invalid_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients behind missing, negative and zero follow-up times, with the dates that cause them."""
    parts = store.cohort_parts(spark, folder)
    return fu.invalid_followups(parts.index, parts.tables["patient"])


# Follow-up and survival


def _followup(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    patient = store.load_table(spark, folder, "patient") if rule != "calendar" else None
    return fu.followup(store.saved_cohort(spark, folder), patient, rule)


def _index_followup(parts, carry: list[str]) -> DataFrame:
    """Calendar follow-up of index patients, for jobs that need nothing else of the cohort."""
    deaths = parts.vital_status.select("patient_id", "death_date")
    rows = parts.index.join(deaths, "patient_id", "left").withColumn("cv_history", F.lit(None))
    return fu.followup(rows, None, "calendar", carry=carry)


def followup_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Time to death or last contact, no horizon."""
    return _followup(spark, folder, "unbounded")


def followup_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """One-year follow-up censored at last contact."""
    return _followup(spark, folder, "last_seen")


def followup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One-year follow-up on calendar dates."""
    return _followup(spark, folder, "calendar")


def event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths, censorings and risk set per ICU group and day."""
    return survival.event_table(_followup(spark, folder, "calendar"), "icu_stay_flag").select(
        "icu_stay_flag", "time", "deaths", "censored", "at_risk"
    )


def kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curves by cardiovascular history."""
    rows = _followup(spark, folder, "calendar").where(F.col("cv_history").isNotNull())
    return survival.kaplan_meier(rows, "cv_history")


def kaplan_meier_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Overall Kaplan-Meier curve with risk counts and a 95% band."""
    return survival.kaplan_meier_ci(_followup(spark, folder, "calendar"))


def risk_table(spark: SparkSession, folder: str) -> DataFrame:
    """At risk, censored and dead per ICU group at the plot ticks."""
    return survival.risk_table(_followup(spark, folder, "calendar"), "icu_stay_flag", rules.RISK_TICKS, group_values=[0, 1])


def risk_table_by_omt(spark: SparkSession, folder: str) -> DataFrame:
    """At risk, censored and dead per therapy score at the therapy-plot ticks."""
    return survival.risk_table(_followup(spark, folder, "calendar"), "omt_score", rules.RISK_TICKS_OMT)


def life_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly life table over the first year."""
    return survival.life_table(_followup(spark, folder, "calendar"))


def icu_one_year_survival(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival of ICU and other patients."""
    rows = _followup(spark, folder, "calendar").where(F.col("icu_stay_flag").isNotNull())
    return survival.survival_at_end(rows, "icu_stay_flag")


def survival_by_cv_and_omt(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival per cell of cardiovascular history by therapy score."""
    rows = _followup(spark, folder, "calendar").where(F.col("cv_history").isNotNull() & F.col("omt_score").isNotNull())
    return survival.survival_at_end(rows, ["cv_history", "omt_score"])


def survival_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival per centre of the index hospitalisation."""
    rows = fu.followup(store.saved_cohort(spark, folder), None, "calendar", carry=["centre"])
    return survival.survival_at_end(rows.where(F.col("centre").isNotNull()), "centre")


def outcome_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths and censored within one year by ICU exposure, with totals."""
    return describe.outcome_table(_followup(spark, folder, "calendar"), "icu_stay_flag")


def outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """ICU exposure by one-year outcome, with margins."""
    return describe.outcome_crosstab(_followup(spark, folder, "calendar"), "icu_stay_flag")


def logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank tests by ICU exposure and by cardiovascular history."""
    return inference.logrank_test(spark, _followup(spark, folder, "calendar"), ["icu_stay_flag", "cv_history"])


def multigroup_logrank(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test across therapy-score groups."""
    return inference.logrank(spark, _followup(spark, folder, "calendar"), "omt_score").select("groups", "statistic", "dof", "p_value")


def logrank_by_cv_stratum(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank across therapy scores within each cardiovascular-history stratum, and stratified."""
    rows = _followup(spark, folder, "calendar")
    return inference.stratified_logrank(spark, rows, "omt_score", "cv_history")


def diagnosis_survival_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test of one-year survival for every diagnosis category from before the index."""
    parts = store.cohort_parts(spark, folder)
    past = episodes.before_index(parts.history, parts.index)
    return diagnosis_scan.diagnosis_survival_scan(_index_followup(parts, []), diagnoses.history_facts(past, parts.tables["document_data"]))


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square tests of one-year death against ICU exposure and cardiovascular history."""
    return inference.chi_square_test(_followup(spark, folder, "calendar"), ["icu_stay_flag", "cv_history"])


def chi_square_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Observed and expected patients per cell of the chi-square tests."""
    return inference.chi_square_expected(_followup(spark, folder, "calendar"), ["icu_stay_flag", "cv_history"])


def survival_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival by intensive-care exposure with bootstrap intervals."""
    return bootstrap.survival_intervals(_followup(spark, folder, "calendar"), "icu_stay_flag")


def history_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose disease and drug flags rest only on records from the index admission onwards."""
    parts = store.cohort_parts(spark, folder)
    diseases = leakage.disease_evidence(parts.history, parts.tables["document_data"], parts.code_rules)
    return leakage.leakage_audit(parts.index, diseases, leakage.drug_evidence(parts.tables["traitement"]))


# Cox models


def _cox_rows(spark: SparkSession, folder: str, cv_only: bool) -> DataFrame:
    cohort = store.saved_cohort(spark, folder).withColumns(
        {
            "omt_furosemide": (F.col("omt_score") * F.col("furosemide")).cast("int"),
            "gender_code": F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0).cast("int"),
        }
    )
    carried = ["cv_history", "omt_score", "furosemide", "omt_furosemide", "gender_code", "age_at_admission", "charlson_score", "hfrs_score"]
    rows = fu.followup(cohort, None, "calendar", carry=carried)
    if cv_only:
        rows = rows.where(F.col("cv_history") == 1)
    return rows.na.drop(subset=["time", "event", "omt_score", "furosemide"]).select(
        "patient_id", "time", "event", "omt_score", "furosemide", "omt_furosemide",
        "gender_code", "age_at_admission", "charlson_score", "hfrs_score",
    )


def cox_input(spark: SparkSession, folder: str) -> DataFrame:
    """Cox model input of patients with cardiovascular history, complete cases."""
    return _cox_rows(spark, folder, cv_only=True)


def cox_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Cox model of one-year death on therapy score, furosemide and their product, whole cohort."""
    return cox.cox_summary(spark, cox.cox_fit(_cox_rows(spark, folder, cv_only=False), COX_TERMS))


def cox_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Model-level statistics of the Cox fit among patients with cardiovascular history."""
    return cox.cox_model_fit(spark, cox.cox_fit(_cox_rows(spark, folder, cv_only=True), COX_TERMS))


def cox_schoenfeld_check(spark: SparkSession, folder: str) -> DataFrame:
    """Test of proportional hazards for every term of the Cox study."""
    return cox.proportional_hazards_test(spark, cox.cox_fit(_cox_rows(spark, folder, cv_only=True), COX_TERMS))


def cox_readmission_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard of death in the year after discharge once a patient was readmitted, given intensive care."""
    parts = store.cohort_parts(spark, folder)
    rows = readmission.readmission_intervals(parts.index, parts.saved_hospitalisations, parts.vital_status)
    return cox.cox_summary(spark, cox.cox_fit(rows, ["readmitted", "icu_stay_flag"], start="start"))


def study_cox_therapy_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """The Cox study among patients with cardiovascular history, each drug counting from the day it starts."""
    rows = fu.followup(store.saved_cohort(spark, folder), None, "calendar", carry=["cv_history", "hosp_admission_datetime"])
    drugs = leakage.drug_evidence(store.load_table(spark, folder, "traitement"))
    fit = cox.cox_fit(treatments.therapy_intervals(rows.where(F.col("cv_history") == 1), drugs), COX_TERMS, start="start")
    report = studies.StudyReport("study_cox_therapy_in_time", cox.cox_summary(spark, fit))
    return _study(spark, folder, report)


def study_cox_omt_furosemide(spark: SparkSession, folder: str) -> DataFrame:
    """Cox study among patients with cardiovascular history; model statistics are saved alongside."""
    fit = cox.cox_fit(_cox_rows(spark, folder, cv_only=True), COX_TERMS)
    report = studies.StudyReport("study_cox_omt_furosemide", cox.cox_summary(spark, fit))
    report.outputs["cox_model_fit"] = cox.cox_model_fit(spark, fit)
    report.save(spark, folder)
    return report.curves


# Survival studies


def _study(spark: SparkSession, folder: str, report: studies.StudyReport) -> DataFrame:
    report.save(spark, folder)
    return report.curves


def study_cv_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Survival by cardiovascular history to death or last contact, no horizon."""
    report = studies.cv_curve_study(spark, store.saved_cohort(spark, folder), store.load_table(spark, folder, "patient"), "unbounded")
    return _study(spark, folder, report)


def study_cv_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival by cardiovascular history, censored at last contact."""
    report = studies.cv_curve_study(spark, store.saved_cohort(spark, folder), store.load_table(spark, folder, "patient"), "last_seen")
    return _study(spark, folder, report)


def study_cv_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival by cardiovascular history on calendar dates."""
    report = studies.cv_curve_study(spark, store.saved_cohort(spark, folder), None, "calendar")
    return _study(spark, folder, report)


def study_icu(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival by intensive-care exposure, with life table, outcomes and tests."""
    return _study(spark, folder, studies.icu_study(spark, _followup(spark, folder, "calendar")))


def _comparable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up of the patients whose balanced covariates are all known."""
    cohort = store.saved_cohort(spark, folder).withColumn("gender_code", F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0))
    rows = fu.followup(fu.with_study_groups(cohort), None, "calendar", carry=["icu_stay_flag", *BALANCED_TERMS])
    return rows.na.drop(subset=["icu_stay_flag", *BALANCED_TERMS])


def study_icu_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival of intensive-care and other patients, weighted to the same covariates; the table
    of covariate differences before and after weighting is saved alongside."""
    rows = _comparable_rows(spark, folder)
    weighted = weighting.with_weights(rows, "icu_stay_flag", weighting.logistic_fit(rows, "icu_stay_flag", BALANCED_TERMS))
    report = studies.StudyReport("study_icu_weighted", weighting.weighted_survival(weighted, "icu_stay_flag"))
    report.outputs["balance"] = weighting.balance_table(spark, weighted, "icu_stay_flag", BALANCED_TERMS)
    return _study(spark, folder, report)


def icu_survival_difference_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted one-year survival of intensive-care patients less that of others, with an interval that
    includes the uncertainty of the weights."""
    rows = _comparable_rows(spark, folder)
    fit = weighting.logistic_fit(rows, "icu_stay_flag", BALANCED_TERMS)
    own = weighting.weighted_survival(weighting.with_weights(rows, "icu_stay_flag", fit), "icu_stay_flag")
    survival_365 = F.col("weighted_survival_365")
    difference = own.agg(F.sum(F.when(F.col("icu_stay_flag") == 1, survival_365).otherwise(-survival_365))).first()[0]
    return resampling.weighted_difference(rows, "icu_stay_flag", fit).select(F.lit(difference).alias("difference"), "*")


def _matched(spark: SparkSession, folder: str, steps: int) -> tuple[DataFrame, DataFrame]:
    """Comparable patients with their score, the log-odds of intensive care, and ``weight`` 1 if matched,
    else 0; and the pairs."""
    rows = _comparable_rows(spark, folder)
    scored = rows.withColumn("score", weighting.logistic_fit(rows, "icu_stay_flag", BALANCED_TERMS).log_odds())
    widest = MATCHING_DEVIATIONS * (scored.agg(F.stddev("score")).first()[0] or 0.0)
    pairs = matching.matched_pairs(scored, "icu_stay_flag", "score", widest, steps=steps).checkpoint()
    chosen = pairs.select(F.explode(F.array("patient_id", "control")).alias("patient_id"), F.lit(1.0).alias("weight"))
    return scored.join(chosen, "patient_id", "left").na.fill(0.0, ["weight"]), pairs


def _matched_survival(rows: DataFrame) -> DataFrame:
    survived = weighting.weighted_survival(rows.where("weight = 1"), "icu_stay_flag")
    return survived.select("icu_stay_flag", "patients", "deaths", F.col("crude_survival_365").alias("survival_365"))


def study_icu_matched(spark: SparkSession, folder: str) -> DataFrame:
    """One-year survival of intensive-care patients and of as many others like them.

    Each intensive-care patient gets the nearest other one by the log-odds of intensive care, within a
    fifth of their deviation. Pairs and covariate differences before and after matching are saved alongside.
    """
    rows, pairs = _matched(spark, folder, matching.SCORE_STEPS)
    report = studies.StudyReport("study_icu_matched", _matched_survival(rows))
    report.outputs["pairs"] = pairs
    report.outputs["balance"] = weighting.balance_table(spark, rows, "icu_stay_flag", BALANCED_TERMS)
    return _study(spark, folder, report)


def icu_matched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs behind such a comparison, for chart review: scores and one-year outcome of both patients.

    Survival of both groups and covariate differences before and after matching are saved alongside.
    """
    rows, pairs = _matched(spark, folder, FINE_STEPS)
    side = lambda name: rows.select(*[F.col(c).alias(f"{name}_{label}") for c, label in (("patient_id", "patient_id"), ("score", "score"), ("time", "time"), ("event", "death"))])
    both = pairs.select(F.col("patient_id").alias("icu_patient_id"), F.col("control").alias("other_patient_id"))
    both = both.join(side("icu"), "icu_patient_id").join(side("other"), "other_patient_id")
    result = both.select(
        "icu_patient_id", "other_patient_id", "icu_score", "other_score", F.abs(F.col("icu_score") - F.col("other_score")).alias("difference"),
        "icu_time", "icu_death", "other_time", "other_death",
    )
    report = studies.StudyReport("icu_matched_pairs", result)
    report.outputs["survival"] = _matched_survival(rows)
    report.outputs["balance"] = weighting.balance_table(spark, rows, "icu_stay_flag", BALANCED_TERMS)
    return _study(spark, folder, report)


def study_icu_by_cv(spark: SparkSession, folder: str) -> DataFrame:
    """ICU patients by cardiovascular history."""
    return _study(spark, folder, studies.icu_by_cv_study(spark, _followup(spark, folder, "calendar"), icu=1))


def study_non_icu_by_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Non-ICU patients by cardiovascular history."""
    return _study(spark, folder, studies.icu_by_cv_study(spark, _followup(spark, folder, "calendar"), icu=0))


def study_omt(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cohort by therapy score."""
    return _study(spark, folder, studies.omt_study(spark, _followup(spark, folder, "calendar"), "study_omt"))


def study_cv_by_omt(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with cardiovascular history by therapy score."""
    report = studies.omt_study(spark, _followup(spark, folder, "calendar"), "study_cv_by_omt", F.col("cv_history") == 1)
    return _study(spark, folder, report)


def study_icu_cv_by_omt(spark: SparkSession, folder: str) -> DataFrame:
    """ICU patients with cardiovascular history by therapy score."""
    population = (F.col("icu_stay_flag") == 1) & (F.col("cv_history") == 1)
    report = studies.omt_study(spark, _followup(spark, folder, "calendar"), "study_icu_cv_by_omt", population)
    return _study(spark, folder, report)


def study_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Incidence of readmission within a year of discharge, death competing, by intensive-care exposure."""
    parts = store.cohort_parts(spark, folder)
    rows = readmission.readmission_followup(parts.index, parts.saved_hospitalisations, parts.vital_status)
    return readmission.cumulative_incidence(rows)


def _earlier_traits(parts) -> DataFrame:
    """Age, sex and both scores of index patients whose age and sex are known. The scores use only
    hospitalisations from before the index: later ones tell what happened since."""
    past = diagnoses.history_facts(episodes.before_index(parts.history, parts.index), parts.tables["document_data"])
    found = scores.patient_diagnosis_features(past, score_codes=parts.tables["score_codes"])
    people = parts.ages.join(parts.vital_status.select("patient_id", "gender"), "patient_id").join(found, "patient_id", "left")
    return people.select(
        "patient_id",
        "age_at_admission",
        F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0).alias("male"),
        F.coalesce("charlson_1987", F.lit(0)).alias("charlson_score"),
        F.coalesce("hfrs_score", F.lit(0.0)).alias("hfrs_score"),
    ).na.drop(subset=["age_at_admission", "male"])


def death_prediction_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    """How well age, sex, intensive care and past illness predict one-year death at each centre, by a
    model of the patients of all other centres."""
    parts = store.cohort_parts(spark, folder)
    rows = _index_followup(parts, ["centre", "icu_stay_flag"]).join(_earlier_traits(parts), "patient_id")
    return _study(spark, folder, studies.StudyReport("death_prediction_by_centre", prediction.tested_elsewhere(rows, "centre", "event", TRAITS)))


def study_readmission_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Traits that raise the chance of readmission within a year of discharge, death competing."""
    parts = store.cohort_parts(spark, folder)
    rows = readmission.readmission_followup(parts.index, parts.saved_hospitalisations, parts.vital_status)
    rows = readmission.censored_at_last_contact(rows, parts.index, parts.tables["patient"])
    event = F.when(F.col("event") == "readmission", 1).when(F.col("event") == "death", 2).otherwise(0)
    model = rows.withColumn("event", event).join(_earlier_traits(parts), "patient_id")
    report = studies.StudyReport("study_readmission_factors", cox.cox_summary(spark, competing_risks.incidence_fit(model, TRAITS)))
    return _study(spark, folder, report)


# Streaming


def streaming_patient_comorbidities(spark: SparkSession, folder: str) -> DataFrame:
    """Comorbidity flags maintained by a stream over the coded facts of ``folder``."""
    from cohortspark.streaming.comorbidities import run_comorbidity_stream

    return run_comorbidity_stream(spark, folder)
