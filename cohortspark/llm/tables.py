"""Reading corpus tables and saving intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import checkpoint_dir

#: Whether Spark deletes the shuffle files of a query once it has ended, and not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared checkpoint folder, and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation, and gives the
    planner the true size of what follows. A join with a saved table has a shuffle of its own on
    both sides, which lets adaptive execution split the partition of a frequent key. The files stay
    until that folder is cleaned; shuffled data goes as soon as they are written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
