"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import decimal
import math
import os

import duckdb


def duckdb_result(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return [dict(zip(names, row)) for row in cursor.fetchall()]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return int(value)
    return value


def _rows(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    columns = df.columns
    return columns, _rows([r.asDict() for r in df.collect()], columns)


def reference_rows(folder: str, sql: str, columns):
    records = duckdb_result(folder, sql)
    if records:
        missing = [c for c in columns if c not in records[0]]
        assert not missing, f"reference SQL lacks columns {missing}"
    return _rows(records, columns)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    columns, got = spark_rows(spark_df)
    want = reference_rows(folder, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n  spark     {g}\n  reference {w}"


def shuffle_bytes(spark) -> int:
    """Bytes of shuffle files that a local session has on disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return sum(file.length() for file in files if file.getName().startswith("shuffle_"))
