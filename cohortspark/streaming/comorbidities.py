"""Comorbidity flags kept current while coded facts arrive, late-coded diagnoses included.

Coded facts are read as a file stream; hospitalisations, units and the disease dictionary are
static. Each micro-batch keeps the diagnoses of history hospitalisations of included patients and
folds them into a stateful per-patient maximum of every disease flag. Flags only move from 0 to 1,
and a maximum ignores repeated facts, so re-running a batch after a failure changes nothing.

Progress (source offsets and aggregation state) lives in a checkpoint under the cluster's shared
checkpoint folder, so a stopped stream restarts where it left off. Every micro-batch adds the flags of
the patients it touched to the table; readers take the maximum per patient.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators import diagnoses, episodes, units
from cohortspark.operators.common import fill_flags
from cohortspark.operators.episodes import HOSP_KEYS
from cohortspark.session import work_path
from cohortspark.sources.tables import INPUT_SCHEMAS, read_input, table_path


def static_history(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """History hospitalisation keys and included patients, written once so batches only read them."""
    stay = read_input(spark, folder, "stay")
    unit_flags = units.unit_icu_flags(read_input(spark, folder, "unit_mapping"))
    hosps = episodes.hospitalisations(units.attach_unit_flags(stay, unit_flags))
    included = episodes.index_hospitalisations(hosps).select("patient_id")
    history = episodes.history_hospitalisations(hosps, included).select(*HOSP_KEYS)
    history.write.mode("overwrite").parquet(f"{out}/history")
    included.write.mode("overwrite").parquet(f"{out}/included")
    return spark.read.parquet(f"{out}/history"), spark.read.parquet(f"{out}/included")


def comorbidity_stream(
    spark: SparkSession,
    facts_path: str,
    history: DataFrame,
    code_rules: DataFrame,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Streaming per-patient disease flags from a file stream of coded facts."""
    reader = spark.readStream.schema(INPUT_SCHEMAS["document_data"]).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _stream_location(spark, facts_path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    facts = reader.parquet(folder)
    dx = diagnoses.diagnosis_facts(facts).join(history, HOSP_KEYS)
    return diagnoses.disease_flags(dx, code_rules, ["patient_id"])


def run_comorbidity_stream(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process every available fact of ``folder`` and return one row of flags per included patient.

    The stream stops once the facts present at start are processed (``availableNow``); calling
    again resumes from the checkpoint and only reads new files.
    """
    base = work_path(spark, "streaming_comorbidities", folder)
    table = table or f"{base}/flags"
    checkpoint = checkpoint or f"{base}/checkpoint"
    history, included = static_history(spark, folder, f"{base}/static/{spark.sparkContext.applicationId}")
    code_rules = diagnoses.disease_code_rules(read_input(spark, folder, "disease_codes"))
    flags = comorbidity_stream(spark, table_path(folder, "document_data"), history, code_rules)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    query = (
        flags.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = included.join(current_flags(spark, table), "patient_id", "left")
    return fill_flags(result, rules.DISEASES).select("patient_id", *rules.DISEASES)


def current_flags(spark: SparkSession, table: str) -> DataFrame:
    """One row of flags per patient in the table that the stream adds to; none before the first batch.

    A batch that was written twice after a failure changes no maximum.
    """
    columns = ", ".join(["patient_id STRING", *[f"{disease} TINYINT" for disease in rules.DISEASES]])
    try:
        rows = spark.read.schema(columns).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], columns)
    return rows.groupBy("patient_id").agg(*[F.max(disease).alias(disease) for disease in rules.DISEASES])


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a table stored as one file is read as its folder, filtered by name."""
    files = spark.read.parquet(path).inputFiles()
    stripped = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(stripped.split("/")[-1]) and files[0].rstrip("/").endswith(stripped):
        parent, _, name = stripped.rpartition("/")
        return parent or "/", name
    return path, None

