"""The comorbidity stream: restart from the checkpoint, late-coded facts, repeats, final state."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from cohortspark.plans import store
from cohortspark.streaming.comorbidities import run_comorbidity_stream
from tests.fixture_tables import fixture_tables

REPOSITORY = Path(__file__).resolve().parents[1]


def write_inputs(tables, folder, facts):
    for name, df in tables.items():
        if name != "document_data":
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    facts.write.parquet(os.path.join(folder, "document_data.parquet"))


def flags(df):
    return {r.patient_id: tuple(r[1:]) for r in df.collect()}


def test_stream_restarts_and_counts_late_facts_once(spark):
    tables = fixture_tables(spark)
    folder = tempfile.mkdtemp(prefix="cohortspark-stream-")
    facts = tables["document_data"]
    early = facts.where("patient_id <> 'd'")
    late = facts.where("patient_id = 'd'")
    write_inputs(tables, folder, early)

    first = flags(run_comorbidity_stream(spark, folder))
    assert first["d"] == (0,) * 12
    assert first["a"][:2] == (0, 1)

    late.write.mode("append").parquet(os.path.join(folder, "document_data.parquet"))
    late.write.mode("append").parquet(os.path.join(folder, "document_data.parquet"))
    second = flags(run_comorbidity_stream(spark, folder))
    expected = flags(store.cohort_parts(spark, folder).comorbidities)
    assert second == expected
    assert second["d"][0] == 1 and second["d"][2] == 1
    for pid, row in first.items():
        assert all(b >= a for a, b in zip(row, second[pid]))

    third = flags(run_comorbidity_stream(spark, folder))
    assert third == second


_ONE_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from cohortspark.streaming.comorbidities import run_comorbidity_stream
folder, shared = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", shared).getOrCreate()
)
print("ROWS", sorted(map(tuple, run_comorbidity_stream(spark, folder).collect())))
"""


def test_a_second_application_goes_on_where_the_first_stopped(tmp_path):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    results, batches = [], []
    for _ in range(2):
        ran = subprocess.run([sys.executable, "-c", _ONE_APPLICATION, folder, str(tmp_path)], capture_output=True, text=True, check=True, cwd=REPOSITORY)
        results.append(ran.stdout[ran.stdout.index("ROWS") :])
        batches.append(len(list(tmp_path.glob("cohortspark/streaming_comorbidities/*/checkpoint/commits/[0-9]*"))))
    assert results[0] == results[1] and "(" in results[0]
    assert batches[0] == batches[1] > 0
