"""Log-rank tests of every diagnosis category at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.stats import chi2_sf


def code_category(code: Column) -> Column:
    """Letter and two digits that a diagnosis code starts with, once cleaned; null for other codes."""
    start = F.substring(F.regexp_replace(F.upper(code), r"(?U)[.\s]", ""), 1, 3)
    return F.when(start.rlike("^[A-Z][0-9]{2}$"), start)


def diagnosis_survival_scan(followup: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per category of ``diagnoses``, whether patients who have it die sooner or later than the others.

    Expected deaths and the first part of their variance are sums over patients of what has built up by
    the end of their follow-up. The second part depends on how many patients with the category are at
    risk, which only changes at the times of its own patients. So each category needs one row per time.
    P-values are adjusted for the number of categories (Benjamini-Hochberg).
    """
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = followup.groupBy("time").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event") == 1).alias("d")).withColumn("n", F.sum("rows").over(later))
    d, n = F.col("d"), F.col("n")
    spread = F.when(n > 1, d * (n - d) / (n - 1) / n).otherwise(F.lit(0.0))
    built_up = times.select(
        "time", F.sum(d / n).over(so_far).alias("hazard"), F.sum(spread).over(so_far).alias("single"), F.sum(spread / n).over(so_far).alias("paired")
    )
    everybody = followup.agg(F.count(F.lit(1)).alias("everybody"))

    having = diagnoses.select("patient_id", code_category(F.col("concept_code")).alias("category")).where(F.col("category").isNotNull()).distinct()
    counts = followup.join(having, "patient_id").groupBy("category", "time").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event") == 1).alias("deaths"))
    own = Window.partitionBy("category").orderBy("time")
    left = F.sum("rows").over(own.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = counts.join(built_up, "time").withColumn("left", left).withColumn("step", F.col("paired") - F.lag("paired", 1, 0.0).over(own))
    sums = steps.groupBy("category").agg(
        F.sum("rows").alias("patients"),
        F.sum("deaths").alias("deaths"),
        F.sum(F.col("rows") * F.col("hazard")).alias("expected_deaths"),
        F.sum(F.col("rows") * F.col("single")).alias("single"),
        F.sum(F.col("left") * F.col("left") * F.col("step")).alias("pairs"),
    )
    variance, excess = F.col("single") - F.col("pairs"), F.col("deaths") - F.col("expected_deaths")
    # With nobody to compare with, rounding leaves a trace of variance.
    differs = (F.col("patients") < F.col("everybody")) & (variance > 1e-12 * F.col("single"))
    tested = sums.join(everybody).withColumn("statistic", F.when(differs, excess * excess / variance).otherwise(0.0))
    tested = tested.withColumn("p_value", chi2_sf(F.col("statistic"), F.lit(1)))

    by_p = Window.orderBy("p_value")  # a few thousand categories at most
    up_to = by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    raised = tested.withColumn("raised", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / F.count(F.lit(1)).over(up_to))
    adjusted = F.least(F.min("raised").over(by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing)), F.lit(1.0))
    return raised.select("category", "patients", "deaths", "expected_deaths", "statistic", "p_value", adjusted.alias("adjusted_p_value"))
