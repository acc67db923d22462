"""Data-quality checks on the inputs: key uniqueness, nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The keys checked by default: (table, key columns).
CHECKED_KEYS = [
    ("patient", ["patient_id"]),
    ("stay", ["stay_id"]),
    ("stay", ["patient_id", "hosp_id", "centre"]),
    ("document_data", ["document_data_id"]),
    ("traitement", ["ent_id"]),
    ("unit_mapping", ["centre", "unit_code"]),
]


def _as_text(df: DataFrame, column: str) -> Column:
    """A column as text that differs whenever the values do; null stays null."""
    value, kind = F.col(f"`{column}`"), df.schema[column].dataType
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return F.to_json(value, {"ignoreNullFields": "false", "timestampFormat": f"{micros}XXX", "timestampNTZFormat": micros})
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)  # 0.0 and -0.0 are equal
    if isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)  # an hour that the clock repeats has the same text twice
    return F.hex(value) if isinstance(kind, T.BinaryType) else value.cast("string")


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 digest of a whole row, so that rows are told apart without keeping their texts in memory."""
    texts = [_as_text(df, c) for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256))


def key_counts(df: DataFrame, table_name: str, keys) -> DataFrame:
    """Rows, distinct fully non-null keys, rows with a null key part, and distinct whole rows."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(*[F.col(k) for k in keys]).cast("bigint").alias("distinct_keys"),
        F.count_if(any_null).cast("bigint").alias("null_keys"),
        F.count_distinct(_row_digest(df)).cast("bigint").alias("distinct_rows"),
    )


def key_distinct_counts(tables: dict[str, DataFrame], checked=CHECKED_KEYS) -> DataFrame:
    """One row of ``key_counts`` per checked key."""
    parts = [key_counts(tables[name], name, keys) for name, keys in checked]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def step_counts(steps) -> DataFrame:
    """One row per (ordinal, step, rows) from ``(name, DataFrame)`` steps, each counted by one aggregate."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(i).cast("int").alias("ordinal"), F.lit(name).alias("step"), "rows"
        )
        for i, (name, df) in enumerate(steps, start=1)
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
