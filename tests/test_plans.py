"""Physical plans: no Python UDFs, filters and column pruning reach the scans, stays read once."""

from __future__ import annotations

import pytest

from cohortspark.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["hospitalisations", "patient_comorbidities", "charlson_index", "study_icu", "baseline_table", "logrank_test"])
def test_no_python_udfs(spark, tables_small, name):
    text = plan_text(getattr(jobs, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_diagnosis_filter_is_pushed_to_the_scan(spark, tables_small):
    text = plan_text(jobs.history_diagnoses(spark, tables_small))
    scans = [line for line in text.splitlines() if "document_data" in line and "FileScan" in line]
    assert scans
    for scan in scans:
        assert "PushedFilters: [In(terminology_code" in scan or "PushedFilters: [IsNotNull(terminology_code), In(terminology_code" in scan
        schema = scan.split("ReadSchema: ")[1]
        assert "concept_name" not in schema and "numeric_value" not in schema


def test_cohort_plan_reads_hospitalisations_from_their_checkpoint(spark, tables_small):
    from cohortspark.plans import store

    text = plan_text(store.cohort_parts(spark, tables_small).cohort)
    assert sum(1 for line in text.splitlines() if "FileScan" in line and "stay.parquet" in line) == 0
