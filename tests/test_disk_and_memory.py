"""What is shuffled, and what stays on disk, when texts are long."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortspark.llm.tables import saved
from cohortspark.operators.quality import key_counts

from .compare import shuffle_bytes


def test_saved_tables_leave_no_shuffle_files(spark):
    before = shuffle_bytes(spark)
    table = saved(spark.range(200_000).groupBy(F.xxhash64("id").alias("key")).count())
    assert table.count() == 200_000
    assert shuffle_bytes(spark) - before < 100_000


def test_distinct_rows_are_counted_without_shuffling_texts(spark):
    pick = random.Random(3)
    rows = [(i, pick.randbytes(10_000).hex(), None, ["a"]) for i in range(200)]
    rows += [rows[0], (0, rows[0][1], "", ["a"]), (0, None, "x", ["a, b"]), (0, "x", None, ["a, b"]), (0, "x", None, ["a", "b"]), (0, "x", None, ["a", None]), (0, "x", None, [None, "a"])]
    table = spark.createDataFrame(rows, "id INT, text STRING, note STRING, list ARRAY<STRING>")
    before = shuffle_bytes(spark)
    counts = key_counts(table, "table", ["id"]).first()
    assert (counts["rows"], counts["distinct_keys"], counts["distinct_rows"]) == (207, 200, 206)
    assert shuffle_bytes(spark) - before < 500_000


def test_equal_numbers_and_times_make_equal_rows(spark):
    zeros = spark.sql("SELECT * FROM VALUES (0D, TIMESTAMP_NTZ '2020-01-01 00:00:00.000001'), (-0D, TIMESTAMP_NTZ '2020-01-01 00:00:00.000001'), (0D, TIMESTAMP_NTZ '2020-01-01 00:00:00.000002') AS t(x, at)")
    assert key_counts(zeros, "table", ["x"]).first()["distinct_rows"] == 2
