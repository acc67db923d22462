"""Input loading and the saved cohort.

Reports and survival studies all start from the cohort. It is built once per session and input
folder, written as Parquet under the cluster's shared checkpoint folder, and read back by every
later job: the write cuts the long lineage of the build, and a lost executor only costs the re-read
of a file, not a rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.cohort import CohortParts
from cohortspark.session import source_key, work_path
from cohortspark.sources.tables import CLINICAL_INPUTS, INPUT_SCHEMAS, read_input, read_inputs

_saved: dict[tuple[str, str], str] = {}
_parts: dict[tuple[str, str], CohortParts] = {}


def load_tables(spark: SparkSession, folder: str, names=None, check: bool = True) -> dict[str, DataFrame]:
    """Read inputs with declared schemas, checking required columns of the clinical ones."""
    return read_inputs(spark, folder, names or list(INPUT_SCHEMAS), check=check)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, source_key(folder)


class _Inputs(dict):
    """Input tables by name, each read and checked when first asked for."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._source = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = load_tables(*self._source, [name])[name]
        return self[name]


def cohort_parts(spark: SparkSession, folder: str) -> CohortParts:
    """All intermediate relations of the cohort build over the inputs at ``folder``.

    One set per session and folder, so that jobs run one after another share the checkpointed
    hospitalisations and every relation defined from them. Inputs are treated as fixed for the
    session; ``write_cohort`` and ``forget`` drop the set.
    """
    key = _key(spark, folder)
    if key not in _parts:
        _parts[key] = CohortParts(_Inputs(spark, folder))
    return _parts[key]


def forget(spark: SparkSession, folder: str) -> None:
    """Drop this session's relations and saved cohort for ``folder`` (after its inputs changed)."""
    key = _key(spark, folder)
    _parts.pop(key, None)
    _saved.pop(key, None)


def write_cohort(spark: SparkSession, folder: str) -> str:
    """Build the cohort from ``folder`` and write it as Parquet, replacing this session's earlier
    version; returns its path.

    Required columns are checked before any work. The table lives in a folder of this
    application under the shared work folder, so a rebuild only ever replaces what this session
    wrote itself.
    """
    forget(spark, folder)
    load_tables(spark, folder)
    cohort = cohort_parts(spark, folder).cohort
    out = f"{work_path(spark, 'cohort', folder)}/{spark.sparkContext.applicationId}"
    cohort.write.mode("overwrite").parquet(out)
    _saved[_key(spark, folder)] = out
    return out


def saved_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort of ``folder``: read from its saved version, building and saving it first if needed."""
    path = _saved.get(_key(spark, folder))
    if path is None:
        path = write_cohort(spark, folder)
    return spark.read.parquet(path)


__all__ = ["CLINICAL_INPUTS", "cohort_parts", "forget", "load_table", "load_tables", "saved_cohort", "write_cohort"]
