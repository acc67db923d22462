"""Declared schemas of the clinical inputs, required-column checks, readers and writers.

Inputs are Parquet tables named ``<folder>/<table>.parquet``. Each is read with its declared schema,
so a type drift in a new delivery fails loudly instead of silently changing results, and the
required columns are checked against the file footer before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT_SCHEMAS: dict[str, str] = {
    "patient": (
        "patient_id STRING, centre STRING, gender STRING, birth_date DATE, "
        "internal_death_date DATE, external_death_date DATE, last_seen_date DATE"
    ),
    "stay": (
        "patient_id STRING, centre STRING, hosp_id BIGINT, "
        "hosp_admission_datetime TIMESTAMP_NTZ, hosp_discharge_datetime TIMESTAMP_NTZ, "
        "stay_id BIGINT, unit_code STRING, unit_admission_datetime TIMESTAMP_NTZ, "
        "unit_discharge_datetime TIMESTAMP_NTZ, inclusion_flag BIGINT"
    ),
    "unit_mapping": "centre STRING, unit_code STRING, unit_name STRING, unit_group STRING",
    "document_data": (
        "patient_id STRING, centre STRING, hosp_id BIGINT, stay_id BIGINT, document_data_id BIGINT, "
        "terminology_code STRING, concept_code STRING, concept_name STRING, datetime TIMESTAMP_NTZ, "
        "numeric_value DOUBLE, text_value STRING, unit STRING"
    ),
    "traitement": (
        "ent_id STRING, context_id STRING, text_id STRING, patient_id STRING, context_type STRING, "
        "ent_name STRING, code_atc STRING, code_ucd STRING, dose ARRAY<STRING>, "
        "frequency_duration ARRAY<STRING>, ent_start BIGINT, ent_end BIGINT"
    ),
    "disease_codes": "disease STRING, code STRING, label STRING",
    "score_codes": (
        "score STRING, condition STRING, code_prefix STRING, weight DOUBLE, "
        "weight_2011 DOUBLE, overrides STRING"
    ),
}

# Columns each job needs from the five clinical inputs.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "patient": [
        "patient_id",
        "gender",
        "birth_date",
        "internal_death_date",
        "external_death_date",
        "last_seen_date",
    ],
    "stay": [
        "patient_id",
        "hosp_id",
        "centre",
        "unit_code",
        "hosp_admission_datetime",
        "hosp_discharge_datetime",
        "inclusion_flag",
    ],
    "unit_mapping": ["centre", "unit_code", "unit_name", "unit_group"],
    "document_data": ["patient_id", "hosp_id", "centre", "terminology_code", "concept_code"],
    "traitement": ["patient_id", "code_atc"],
}

CLINICAL_INPUTS = ["patient", "stay", "unit_mapping", "document_data", "traitement"]


class MissingColumnsError(ValueError):
    """A required input column is absent or has a type the jobs cannot use."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _declared(name: str) -> T.StructType:
    return T.StructType.fromDDL(INPUT_SCHEMAS[name])


def file_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The schema stored in the table's Parquet footers (no data is read)."""
    return spark.read.parquet(table_path(folder, name)).schema


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def usable_type(stored: T.DataType, declared: T.DataType) -> bool:
    """True when a stored column can be cast to its declared type without losing its meaning."""
    if stored == declared:
        return True
    if isinstance(declared, T.StringType):
        return isinstance(stored, _NUMERIC + (T.StringType,))
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _NUMERIC)
    if isinstance(declared, _TEMPORAL):
        return isinstance(stored, _TEMPORAL)
    return False


def check_required_columns(spark: SparkSession, folder: str, tables=None, stored: dict | None = None) -> None:
    """Raise MissingColumnsError when a required column is missing or has an unusable type.

    ``stored`` may hold footer schemas already read, by table name.
    """
    problems = []
    for name in CLINICAL_INPUTS if tables is None else tables:
        schema = (stored or {}).get(name) or file_schema(spark, folder, name)
        found = {f.name: f.dataType for f in schema}
        declared = {f.name: f.dataType for f in _declared(name)}
        for column in REQUIRED_COLUMNS.get(name, []):
            if column not in found:
                problems.append(f"{name}.{column} is missing")
            elif not usable_type(found[column], declared[column]):
                problems.append(
                    f"{name}.{column} is {found[column].simpleString()}, "
                    f"expected {declared[column].simpleString()}"
                )
    if problems:
        raise MissingColumnsError("; ".join(problems))


def read_input(spark: SparkSession, folder: str, name: str, stored_schema: T.StructType | None = None) -> DataFrame:
    """Read one input with its declared schema; columns absent from the files read as null.

    When a delivery stores a column with another type (a unit code written as a number, say),
    the column is cast to its declared type, so join keys agree on both sides.
    """
    path = table_path(folder, name)
    declared = _declared(name)
    stored = {f.name: f.dataType for f in (stored_schema or file_schema(spark, folder, name))}
    if all(stored.get(f.name, f.dataType) == f.dataType for f in declared):
        return spark.read.schema(declared).parquet(path)
    return conform_columns(spark.read.parquet(path), declared)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast each column to its declared type, absent ones as null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
    )


def read_inputs(spark: SparkSession, folder: str, names=None, check: bool = True) -> dict[str, DataFrame]:
    """Read several inputs, checking the clinical ones' required columns first."""
    names = list(names or INPUT_SCHEMAS)
    stored = {name: file_schema(spark, folder, name) for name in names}
    if check:
        check_required_columns(spark, folder, [n for n in names if n in REQUIRED_COLUMNS], stored)
    return {name: read_input(spark, folder, name, stored[name]) for name in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet at ``path``; pass ``mode="overwrite"`` to replace a table there."""
    df.write.mode(mode).parquet(path)


def read_code_dictionary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a comorbidity dictionary stored as JSON ``{disease: {code: label}}``.

    Returns ``(disease, code, label)`` rows like the ``disease_codes`` table. The file is parsed to
    nested maps rather than structs because disease and code names are data, and a map keeps
    repeated keys, which are removed later by ``disease_code_rules``.
    """
    nested = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", nested).alias("d"))
    by_disease = parsed.select(F.explode("d").alias("disease", "codes"))
    return by_disease.select("disease", F.explode("codes").alias("code", "label"))


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per required column: presence, stored type, null count and table row count.

    Each table is scanned once: a single aggregate counts its rows and the nulls of all its
    present required columns together.
    """
    parts = []
    for name in CLINICAL_INPUTS:
        stored = {f.name: f.dataType.simpleString() for f in file_schema(spark, folder, name)}
        df = spark.read.parquet(table_path(folder, name))
        required = REQUIRED_COLUMNS[name]
        present = [c for c in required if c in stored]
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(present)
        ]
        counts = df.agg(*aggs)
        entries = []
        for column in required:
            if column in stored:
                i = present.index(column)
                entries.append(
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(True).alias("present"),
                        F.lit(stored[column]).alias("spark_type"),
                        F.col(f"n_{i}").cast("bigint").alias("null_rows"),
                    )
                )
            else:
                entries.append(
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(False).alias("present"),
                        F.lit(None).cast("string").alias("spark_type"),
                        F.lit(None).cast("bigint").alias("null_rows"),
                    )
                )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.inline(F.array(*entries)),
                F.col("__rows").cast("bigint").alias("rows"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
