"""Edge cases of units, hospitalisations, codes, drugs, scores, follow-up and formatting.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.formatting import count_and_percent, one_decimal, percent_half_even
from cohortspark.operators import describe, diagnoses, episodes, followup as fu, scores, treatments, units
from cohortspark.operators.cohort import CohortParts
from cohortspark.sources.tables import INPUT_SCHEMAS
from tests.fixture_tables import fixture_tables

NBSP = " "


def unit_flags(spark, rows):
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["unit_mapping"])
    return {(r.centre, r.unit_code): r.icu_unit for r in units.unit_icu_flags(df).collect()}


def test_icu_vocabulary(spark):
    rows = [
        ("a", "1", "RÉA", None),
        ("a", "2", "USIC", "Cardiologie"),
        ("a", "3", f"Soins {NBSP} intensifs", None),
        ("a", "4", "\tSurveillance\ncontinue ", "Médecine"),
        ("a", "5", "Unité neuro-vasculaire", "USINV"),
        ("a", "6", "Réadaptation", "SSR"),
        ("a", "7", "Réanimation pédiatrique", "Réanimation"),
        ("a", "8", None, None),
        ("a", "9", "Réanimation", "Néonatologie"),
        ("a", "10", "Area 51", "Rea_x"),
        ("a", "11", "Soins critiques", "Enfants"),
    ]
    flags = unit_flags(spark, rows)
    assert [flags[("a", str(i))] for i in range(1, 12)] == [1, 1, 1, 1, 1, 0, 0, 0, 0, 1, 0]


def test_unit_normalisation(spark):
    df = spark.createDataFrame([("a", "1", f"  RÉA{NBSP}\t Chirurgicale\n", None)], INPUT_SCHEMAS["unit_mapping"])
    row = units.unit_icu_flags(df).first()
    assert (row.unit_name_norm, row.unit_group_norm) == ("rea chirurgicale", "")


def test_unit_codes_join_within_centre(spark):
    mapping = spark.createDataFrame([("a", "105", "Réanimation", None), ("b", "105", "Rééducation", "SSR")], INPUT_SCHEMAS["unit_mapping"])
    stay_rows = [
        ("P1", "a", 1, None, None, 1, "105", None, None, 1),
        ("P2", "b", 1, None, None, 2, "105", None, None, 1),
        ("P3", "a", 2, None, None, 3, "105 ", None, None, 1),
        ("P4", "a", 3, None, None, 4, None, None, None, 1),
        ("P4", "a", 3, None, None, 4, None, None, None, 1),
    ]
    stay = spark.createDataFrame(stay_rows, INPUT_SCHEMAS["stay"])
    flags = {r.stay_id: r.icu_stay for r in units.stay_icu_flags(stay, units.unit_icu_flags(mapping)).collect()}
    assert flags == {1: 1, 2: 0, 3: 0, 4: 0}
    unmapped = {(r.centre, r.unit_code): (r.stays, r.patients) for r in units.unmapped_stays(stay, mapping).collect()}
    assert unmapped == {("a", "105 "): (1, 1), ("a", None): (1, 1)}


def test_hospitalisation_roles(spark):
    t = dt.datetime
    rows = [
        ("P1", "a", 1, t(2020, 1, 1), t(2020, 1, 2), 1, "u", None, None, 0),
        ("P1", "a", 1, t(2020, 1, 1), t(2020, 1, 3), 2, "u", None, None, 1),
        ("P1", "a", 2, t(2021, 1, 1), t(2021, 1, 2), 3, "u", None, None, 0),
        ("P2", "a", 9, t(2020, 5, 1), None, 4, "u", None, None, 1),
        ("P2", "b", 3, t(2020, 5, 1), None, 5, "u", None, None, 1),
        ("P2", "a", 4, t(2020, 5, 1), None, 6, "u", None, None, 1),
        ("P3", "a", 5, None, None, 7, "u", None, None, 1),
        ("P3", "a", 6, t(2019, 1, 1), None, 8, "u", None, None, 1),
        ("P4", "a", 7, t(2019, 1, 1), None, 9, "u", None, None, 0),
        ("P5", "a", 8, t(2019, 1, 1), None, 10, "u", None, None, None),
        ("P6", "b", 2, t(2019, 1, 1), None, 11, "u", None, None, 1),
        ("P6", "a", 2, t(2019, 1, 1), None, 12, "u", None, None, 1),
    ]
    stay = spark.createDataFrame(rows, INPUT_SCHEMAS["stay"])
    mapping = spark.createDataFrame([], INPUT_SCHEMAS["unit_mapping"])
    parts = CohortParts({"stay": stay, "unit_mapping": mapping})
    index = {r.patient_id: (r.hosp_id, r.centre) for r in parts.index.collect()}
    assert index == {"P1": (1, "a"), "P2": (3, "b"), "P3": (5, "a"), "P6": (2, "a")}
    history = sorted((r.patient_id, r.hosp_id) for r in parts.history.collect())
    assert history == [("P1", 2)]
    standalone = {r.patient_id: r.hosp_id for r in episodes.index_hospitalisations(parts.hospitalisations).collect()}
    assert standalone == {p: h for p, (h, _) in index.items()}
    assert sorted(r.patient_id for r in episodes.included_patient_ids(stay).collect()) == ["P1", "P2", "P3", "P6"]


def test_code_matching(spark):
    rules = spark.createDataFrame([("ischemic_heart_disease", "I21"), ("atrial_fibrillation", "I48")], "disease STRING, code STRING")
    codes = ["I210", "i21", "I21 ", "I48.0", "C98", "CX1", "C", None, "C00", "C97", "C1", "I21"]
    dx = spark.createDataFrame([(f"P{i}", c) for i, c in enumerate(codes)], "patient_id STRING, concept_code STRING")
    flags = {r.patient_id: (r.ischemic_heart_disease, r.atrial_fibrillation, r.active_cancer) for r in diagnoses.disease_flags(dx, rules, ["patient_id"]).collect()}
    expected = [(0, 0, 0)] * 8 + [(0, 0, 1), (0, 0, 1), (0, 0, 1), (1, 0, 0)]
    assert [flags[f"P{i}"] for i in range(len(codes))] == expected


def test_terminology_spellings(spark):
    spellings = ["CIM-10", "cim10", "CIM10", "Cim10", "Cim-10", "CIM-10 ", None, "LOINC"]
    rows = [("P1", "a", 1, None, i, s, "I21", None, None, None, None, None) for i, s in enumerate(spellings)]
    facts = diagnoses.diagnosis_facts(spark.createDataFrame(rows, INPUT_SCHEMAS["document_data"]))
    assert facts.count() == 4


def test_drug_classes(spark):
    codes = ["c07ab07", "C09DA01", None, " C07AB07", "C09DX04", "C09AA05", "C03CA01", "C03DA01", "C09BA02"]
    rows = [(f"E{i}", None, None, "P1", None, None, c, None, None, None, None, None) for i, c in enumerate(codes)]
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["traitement"])
    flags = {r.ent_id: (r.beta_blocker, r.acei, r.arb, r.anti_aldosterone, r.furosemide) for r in treatments.drug_record_flags(df).collect()}
    assert [flags[f"E{i}"] for i in range(len(codes))] == [
        (1, 0, 0, 0, 0), (0, 0, 1, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0),
        (0, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 1, 0), (0, 1, 0, 0, 0),
    ]


def test_acei_with_arb_gives_one_point(spark):
    df = spark.createDataFrame([(1, 1, 1, 1), (0, 1, 0, 0), (None, None, 1, None)], "beta_blocker INT, acei INT, arb INT, anti_aldosterone INT")
    assert [r[0] for r in df.select(treatments.omt_score()).collect()] == [3, 1, 1]


def test_registry_death_date_wins(spark):
    rows = [("P1", "a", "F", None, dt.date(2020, 1, 1), dt.date(2020, 1, 5), None), ("P2", "a", "x", None, None, None, None)]
    vital = {r.patient_id: r for r in __import__("cohortspark.operators.patients", fromlist=["x"]).patient_vital_status(
        spark.createDataFrame(rows, INPUT_SCHEMAS["patient"])).collect()}
    assert (vital["P1"].death_date, vital["P1"].death_flag) == (dt.date(2020, 1, 5), 1)
    assert (vital["P2"].death_date, vital["P2"].death_flag, vital["P2"].gender) == (None, 0, "x")


@pytest.mark.parametrize(
    "codes, charlson, hfrs",
    [(["E119", "E112"], 2, 0.0), (["C349", "C780"], 6, 0.0), (["N183", "N184"], 2, 1.4), (["I693", "I690", "F001"], 1, 10.8)],
)
def test_score_rules(spark, codes, charlson, hfrs):
    tables = fixture_tables(spark)
    dx = spark.createDataFrame([("P1", c) for c in codes], "patient_id STRING, concept_code STRING")
    rules = diagnoses.disease_code_rules(tables["disease_codes"])
    row = scores.patient_diagnosis_features(dx, rules, tables["score_codes"]).first()
    assert row.charlson_1987 == charlson
    assert row.hfrs_score == pytest.approx(hfrs)


def test_followup_rule_table(spark):
    t, d = dt.datetime, dt.date
    admitted = t(2018, 7, 4, 11, 15)
    cases = {
        "same_day": (d(2018, 7, 4), d(2018, 7, 4)),
        "day_365": (d(2019, 7, 4), d(2019, 7, 4)),
        "before": (d(2018, 6, 1), d(2018, 6, 1)),
        "alive_unseen": (None, None),
    }
    cohort = spark.createDataFrame(
        [(pid, admitted, death, 0, 0) for pid, (death, _) in cases.items()],
        "patient_id STRING, hosp_admission_datetime TIMESTAMP_NTZ, death_date DATE, icu_stay_flag TINYINT, omt_score INT",
    ).withColumn("cv_history", F.lit(0).cast("tinyint"))
    patient = spark.createDataFrame(
        [(pid, "a", None, None, None, None, seen) for pid, (_, seen) in cases.items()], INPUT_SCHEMAS["patient"]
    )

    def result(rule):
        return {r.patient_id: (r.time, r.event) for r in fu.followup(cohort, patient, rule).collect()}

    assert result("unbounded") == {"same_day": (0, 1), "day_365": (364, 1)}
    assert result("last_seen") == {"same_day": (0, 0), "day_365": (364, 1), "alive_unseen": (365, 0)}
    assert result("calendar") == {"same_day": (0, 1), "day_365": (365, 0), "alive_unseen": (365, 0)}
    audit = {r.rule: (r.rows_before, r.missing_time, r.negative_time, r.zero_time, r.rows_after) for r in fu.followup_audit(cohort, patient).collect()}
    assert audit == {"unbounded": (4, 1, 1, 1, 2), "last_seen": (4, 0, 1, 1, 3), "calendar": (4, 0, 1, 1, 3)}


def test_quartiles_and_percent_format(spark):
    cohort = spark.createDataFrame([(0, float(v), 1 if v == 1 else 0) for v in (1, 2, 3, 4)], "icu_stay_flag TINYINT, x DOUBLE, b TINYINT")
    q = {r.stratum: r for r in describe.quantile_cells(cohort, ["x"]).collect()}
    assert (q["whole"].median, q["whole"].q1, q["whole"].q3) == (2.5, 2.0, 3.0)
    assert "icu" not in q
    table = {r.variable: r for r in describe.baseline_table(cohort, ["x"], ["b"]).collect()}
    assert table["x"].whole == "2.5 [2.0-3.0]" and table["x"].icu is None
    assert (table["b"].whole, table["b"].icu, table["Patients"].icu) == ("1 (25.0%)", "0 (0.0%)", "0")
    one_in_16 = spark.range(1).select(count_and_percent(F.lit(1), F.lit(16)).alias("t")).first().t
    assert one_in_16 == "1 (6.2%)"


def test_one_decimal_matches_python(spark):
    values = [0.05, 0.15, 0.25, 0.35, 6.25, 2.675, 1.45, 100.0, 12.345, 99.95]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v DOUBLE").select(one_decimal("v").alias("t")).collect()]
    assert got == ["%.1f" % v for v in values]


def test_percent_half_even_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 800), (3, 800), (1, 3), (2, 3), (0, 0), (203, 20000)], "n LONG, d LONG")
    got = [r.p for r in df.select(percent_half_even("n", "d", 2).alias("p")).collect()]
    assert got == [12.5, 0.12, 0.38, 33.33, 66.67, 0.0, 1.02]


def test_constant_histogram_column(spark):
    cohort = spark.createDataFrame([(2, 1.0), (2, 1.0)], "charlson_score INT, hfrs_score DOUBLE")
    rows = describe.score_histogram(cohort).where("variable = 'charlson_score'").orderBy("bin").collect()
    assert len(rows) == 20
    assert (rows[0].bin_start, rows[-1].bin_end) == (1.5, 2.5)
    assert sum(r.patients for r in rows) == 2 and rows[10].patients == 2


def test_histogram_maximum_in_last_bin(spark):
    cohort = spark.createDataFrame([(v, 0.0) for v in range(0, 21)], "charlson_score INT, hfrs_score DOUBLE")
    rows = describe.score_histogram(cohort).where("variable = 'charlson_score'").orderBy("bin").collect()
    assert [r.patients for r in rows] == [1] * 19 + [2]


def test_empty_cohort_reports(spark):
    tables = fixture_tables(spark)
    empty = CohortParts(tables).cohort.limit(0)
    assert describe.score_histogram(empty).count() == 0
    meds = describe.medication_by_comorbidity(empty).collect()
    assert len(meds) == 6 and all(r.patients == 0 and r.omt_min is None for r in meds)
    share = describe.subpopulation_share(empty).collect()
    assert [(r.cohort_size, r.pct) for r in share] == [(0, 0.0), (0, 0.0)]


def test_numeric_unit_codes_are_conformed(spark, tmp_path):
    from cohortspark.sources.tables import MissingColumnsError, check_required_columns, read_input

    tables = fixture_tables(spark)
    folder = str(tmp_path)
    for name, df in tables.items():
        if name == "unit_mapping":
            df = df.withColumn("unit_code", df["unit_code"].cast("int"))
        df.write.parquet(f"{folder}/{name}.parquet")
    check_required_columns(spark, folder)
    units_df = read_input(spark, folder, "unit_mapping")
    assert dict(units_df.dtypes)["unit_code"] == "string"
    assert CohortParts({n: read_input(spark, folder, n) for n in tables}).index.where("icu_stay_flag = 1").count() == 2
    spark.createDataFrame([("x",)], "patient_id STRING").write.parquet(f"{folder}/broken/traitement.parquet")
    for name in ("patient", "stay", "unit_mapping", "document_data"):
        tables[name].write.parquet(f"{folder}/broken/{name}.parquet")
    with pytest.raises(MissingColumnsError, match="traitement.code_atc is missing"):
        check_required_columns(spark, f"{folder}/broken")


def test_terminology_recode(spark):
    rows = [("P1", "a", 1, None, i, s, "I21", None, None, None, None, None) for i, s in enumerate(["CIM-10", "CIM10", "LOINC", None])]
    df = diagnoses.recode_terminology(spark.createDataFrame(rows, INPUT_SCHEMAS["document_data"]))
    assert [r.terminology_code for r in df.orderBy("document_data_id").collect()] == ["cim10", "CIM10", "LOINC", None]
    assert diagnoses.diagnosis_facts(df).count() == 2


def test_code_dictionary_json_with_repeated_and_empty_codes(spark, tmp_path):
    from cohortspark.sources.tables import read_code_dictionary_json

    path = tmp_path / "codes.json"
    path.write_text(
        '{"stroke_history": {"Z867": "a", "I61": "b", "I61": "b"},\n "active_cancer": {"": "range rule"},\n "diabetes": {"E10": "x"}}',
        encoding="utf-8",
    )
    rules = diagnoses.disease_code_rules(read_code_dictionary_json(spark, str(path)))
    assert sorted((r.disease, r.code) for r in rules.collect()) == [("diabetes", "E10"), ("stroke_history", "I61"), ("stroke_history", "Z867")]


def test_command_line_lists_and_runs_jobs(spark, tables_small, tmp_path, capsys):
    from cohortspark.__main__ import available_jobs, main

    assert {"build_cohort", "study_icu", "cox_regression", "streaming_patient_comorbidities"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "baseline_table" in capsys.readouterr().out
    out = str(tmp_path / "units")
    assert main(["unit_icu_flags", tables_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 54


def test_saved_cohort_is_reused_until_forgotten(spark, tmp_path):
    from cohortspark.plans import store

    tables = fixture_tables(spark)
    folder = str(tmp_path)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    first = store.saved_cohort(spark, folder)
    assert first.count() == 8
    assert store.cohort_parts(spark, folder) is store.cohort_parts(spark, folder)
    assert store.saved_cohort(spark, folder).inputFiles() == first.inputFiles()
    parts = store.cohort_parts(spark, folder)
    store.forget(spark, folder)
    assert store.cohort_parts(spark, folder) is not parts
    assert store.saved_cohort(spark, folder).count() == 8


def test_build_cohort_sees_changed_inputs(spark, tmp_path):
    from cohortspark.plans import jobs

    tables = fixture_tables(spark)
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.build_cohort(spark, str(tmp_path)).count() == 8
    tables["stay"].where("centre = 'lille'").write.mode("overwrite").parquet(f"{tmp_path}/stay.parquet")
    assert jobs.build_cohort(spark, str(tmp_path)).count() == 5


def test_hospitalisations_need_only_their_own_tables(spark, tmp_path):
    from cohortspark.plans import jobs

    tables = fixture_tables(spark)
    for name in ("stay", "unit_mapping"):
        tables[name].write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.hospitalisations(spark, str(tmp_path)).count() == 16


def test_patients_per_code_are_within_five_percent(spark, tables_medium):
    from cohortspark.plans import jobs, store

    facts = diagnoses.diagnosis_facts(store.load_table(spark, tables_medium, "document_data"))
    exact = {r[0]: r[1] for r in facts.groupBy("concept_code").agg(F.count_distinct("patient_id")).collect() if r[0] is not None}
    found = {r.concept_code: r.patients_approx for r in jobs.approx_patients_per_code(spark, tables_medium).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[c] - n) <= 0.05 * n for c, n in exact.items())


def test_separated_cox_data_raise(spark):
    """Everyone with x = 1 dies before anyone else: the coefficient has no finite maximum."""
    from cohortspark.operators.cox import ConvergenceError, cox_fit

    rows = spark.createDataFrame([(t, 1, 1 if t <= 5 else 0) for t in range(1, 11)], "time INT, event INT, x INT")
    with pytest.raises(ConvergenceError):
        cox_fit(rows, ["x"])
