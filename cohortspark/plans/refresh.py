"""A saved cohort kept up to date as deliveries of hospital data arrive."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.cohort import COHORT_COLUMNS, CohortParts
from cohortspark.session import checkpoint_dir

#: Tables whose rows only ever add to earlier ones.
GROWING = ["stay", "document_data", "traitement"]
#: Decimals to which frailty scores are compared.
SCORE_DECIMALS = 6


def same_patient_row(columns=COHORT_COLUMNS):
    """Whether the columns of ``now`` and ``before`` are equal, null like null."""
    rounded = lambda side, c: F.round(f"{side}.{c}", SCORE_DECIMALS) if c == "hfrs_score" else F.col(f"{side}.{c}")
    return reduce(lambda a, b: a & b, [rounded("now", c).eqNullSafe(rounded("before", c)) for c in columns])


class KeptCohort:
    """The cohort of all deliveries so far, saved in a folder of its own.

    ``tables`` holds the first delivery with the three rule tables. These stay as they are: other rules
    change any patient and call for a new cohort.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self._spark, self._tables = spark, dict(tables)
        self._folder = f"{checkpoint_dir(spark)}/cohortspark/kept/{uuid.uuid4().hex}"
        self._save(CohortParts(self._tables).cohort)

    def _save(self, cohort: DataFrame) -> None:
        cohort.select(COHORT_COLUMNS).write.mode("overwrite").parquet(f"{self._folder}/cohort")

    def cohort(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/cohort")

    def _touched(self, delivered: dict[str, DataFrame]) -> DataFrame:
        """Patients with delivered stays, facts or drugs, or whose own row is new or altered."""
        altered = delivered["patient"].subtract(self._tables["patient"].select(delivered["patient"].columns))
        found = [rows.select("patient_id") for rows in (altered, *[delivered[name] for name in GROWING])]
        return reduce(DataFrame.union, found).distinct().checkpoint()

    def refresh(self, delivered: dict[str, DataFrame]) -> DataFrame:
        """Save the cohort with the delivered rows in place of the last one; only patients that they
        touch are worked out again.

        Returns the new cohort with ``change``: ``new`` for patients who were not in it, ``changed`` if
        any column differs, else ``same``. Delivered rows of ``patient`` replace earlier ones of the same
        patient, all others are added. Rows that come again change nothing.
        """
        touched = self._touched(delivered)
        kept = self._tables["patient"].join(delivered["patient"].select("patient_id").distinct(), "patient_id", "left_anti")
        tables = {**self._tables, "patient": kept.unionByName(delivered["patient"])}
        tables |= {name: self._tables[name].unionByName(delivered[name]) for name in GROWING}
        of_touched = {name: tables[name].join(touched, "patient_id", "left_semi") for name in ("patient", *GROWING)}

        saved = self.cohort()
        now = CohortParts({**tables, **of_touched}).cohort
        known = F.col("before.patient_id").isNotNull()
        change = F.when(~known, "new").when(same_patient_row(), "same").otherwise("changed")
        compared = now.alias("now").join(saved.alias("before"), F.col("now.patient_id") == F.col("before.patient_id"), "left")
        result = compared.select(*[F.col(f"now.{c}") for c in COHORT_COLUMNS], change.alias("change")).unionByName(
            saved.join(touched, "patient_id", "left_anti").withColumn("change", F.lit("same"))
        )
        changes = f"{self._folder}/changes-{uuid.uuid4().hex}"
        result.write.parquet(changes)
        refreshed = self._spark.read.parquet(changes)
        self._save(refreshed)
        self._tables = tables
        return refreshed
