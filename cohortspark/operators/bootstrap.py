"""Bootstrap intervals of survival, all replicates in one pass.

In a resample of a large cohort every patient occurs a number of times that follows a Poisson
distribution of mean one. That number is read off a hash of the patient and the replicate, so results
depend neither on partitioning nor on reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Times that a patient occurs at most; the chance of more is below 1e-12.
_MOST = 14


def poisson_count(key: Column, replicate: Column) -> Column:
    """How often the row with ``key`` occurs in a replicate."""
    share = F.pmod(F.xxhash64(key, replicate), F.lit(1 << 52)) / float(1 << 52)
    limits, total = [], 0.0
    for n in range(_MOST):
        total += math.exp(-1) / math.factorial(n)
        limits.append(total)
    return sum((F.when(share >= limit, 1).otherwise(0) for limit in limits), F.lit(0))


def survival_intervals(followup: DataFrame, group: str, replicates: int = 200, level: float = 0.95, id_col: str = "patient_id") -> DataFrame:
    """Per group: patients, survival at the end of follow-up, and the interval that holds ``level`` of the
    replicates. Replicate 0 is the cohort itself."""
    numbers = F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate")
    rows = followup.where(F.col(group).isNotNull()).select(group, id_col, "time", "event", numbers)
    times = F.when(F.col("replicate") == 0, 1).otherwise(poisson_count(F.col(id_col), F.col("replicate")))
    days = rows.withColumn("n", times).where("n > 0").groupBy(group, "replicate", "time").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("event") == 1, F.col("n")).otherwise(0)).alias("deaths")
    )
    later = Window.partitionBy(group, "replicate").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = days.withColumn("at_risk", F.sum("n").over(later)).groupBy(group, "replicate").agg(
        F.sum("n").alias("patients"), F.product(1 - F.col("deaths") / F.col("at_risk")).alias("survival")
    )
    own, drawn = F.col("replicate") == 0, F.when(F.col("replicate") > 0, F.col("survival"))
    edge = (1 - level) / 2
    return ends.groupBy(group).agg(
        F.max(F.when(own, F.col("patients"))).alias("patients"),
        F.max(F.when(own, F.col("survival"))).alias("survival"),
        F.percentile(drawn, F.lit(edge)).alias("lower"),
        F.percentile(drawn, F.lit(1 - edge)).alias("upper"),
    )
