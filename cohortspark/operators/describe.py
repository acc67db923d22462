"""Descriptive reports over the cohort: baseline tables, prevalence summaries and distributions.

Each report is one or two aggregates over the cohort: conditional counts compute every cell of a
table in a single pass, and ``inline`` turns the wide result row into report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.functions.formatting import count_and_percent, one_decimal, percent_half_even
from cohortspark.operators.common import any_of, count_where

STRATUM_NAMES = ["whole", "non_icu", "icu"]


def strata() -> list[tuple[str, Column]]:
    """The three strata: all rows, ICU flag 0 and ICU flag 1 (a null flag is only in ``whole``)."""
    return [
        ("whole", F.lit(True)),
        ("non_icu", F.col("icu_stay_flag") == 0),
        ("icu", F.col("icu_stay_flag") == 1),
    ]


def _in(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def _binary_cells(cohort: DataFrame, binary_cols) -> DataFrame:
    """Long rows (ordinal, variable, stratum, text) for the patient count and the binary variables."""
    aggs = []
    for s, pred in strata():
        aggs.append(F.count_if(_in(pred)).alias(f"rows_{s}"))
        for c in binary_cols:
            aggs.append(F.count_if(_in(pred) & (F.col(c) == 1)).alias(f"{c}__{s}"))
    wide = cohort.agg(*aggs)
    structs = []
    for s, _ in strata():
        structs.append(
            F.struct(
                F.lit(1).alias("ordinal"),
                F.lit("Patients").alias("variable"),
                F.lit(s).alias("stratum"),
                F.col(f"rows_{s}").cast("string").alias("text"),
            )
        )
    return wide, structs


def quantile_cells(cohort: DataFrame, continuous_cols) -> DataFrame:
    """Per (stratum, variable): n, median (interpolated) and Q1, Q3 by the nearest-rank rule.

    Values are first counted per distinct value, so the rank windows run over distinct values of
    one (stratum, variable) at a time. Q1 and Q3 are the sorted values at zero-based index
    floor((n - 1) q + 0.5).
    """
    long = cohort.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stratum"), F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
                    for s, pred in strata()
                    for c in continuous_cols
                ]
            )
        ).alias("r"),
        *[_in(pred).alias(f"__in_{s}") for s, pred in strata()],
    )
    in_stratum = F.lit(False)
    for s, _ in strata():
        in_stratum = F.when(F.col("r.stratum") == s, F.col(f"__in_{s}")).otherwise(in_stratum)
    values = long.where(in_stratum & F.col("r.value").isNotNull()).select("r.*")
    counts = values.groupBy("stratum", "variable", "value").agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.partitionBy("stratum", "variable").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("stratum", "variable")
    ranked = counts.withColumns({"__hi": F.sum("c").over(ordered) - 1, "__n": F.sum("c").over(whole)})
    ranked = ranked.withColumn("__lo", F.col("__hi") - F.col("c") + 1)
    n1 = F.col("__n") - 1

    def at(index: Column) -> Column:
        return F.max(F.when((F.col("__lo") <= index) & (index <= F.col("__hi")), F.col("value")))

    return ranked.groupBy("stratum", "variable").agg(
        F.first("__n").alias("n"),
        ((at(F.floor(n1 / 2)) + at(F.ceil(n1 / 2))) / 2).alias("median"),
        at(F.floor(n1 * 0.25 + 0.5)).alias("q1"),
        at(F.floor(n1 * 0.75 + 0.5)).alias("q3"),
    )


def baseline_table(
    cohort: DataFrame,
    continuous_cols=rules.BASELINE_CONTINUOUS,
    binary_cols=rules.CV_DISEASES + rules.BASELINE_DRUGS,
) -> DataFrame:
    """Rows Patients, continuous ``median [Q1-Q3]``, binary ``n (p%)``; columns whole, non_icu, icu.

    A null ICU flag counts only in ``whole``; empty strata give '0', null and '0 (0.0%)'.
    """
    wide, structs = _binary_cells(cohort, binary_cols)
    first_binary = 2 + len(continuous_cols)
    for i, c in enumerate(binary_cols):
        for s, _ in strata():
            structs.append(
                F.struct(
                    F.lit(first_binary + i).alias("ordinal"),
                    F.lit(c).alias("variable"),
                    F.lit(s).alias("stratum"),
                    count_and_percent(F.col(f"{c}__{s}"), F.col(f"rows_{s}")).alias("text"),
                )
            )
    for i, c in enumerate(continuous_cols):  # keeps the row of a variable without any value
        names = (F.lit(2 + i).alias("ordinal"), F.lit(c).alias("variable"), F.lit(STRATUM_NAMES[0]).alias("stratum"))
        structs.append(F.struct(*names, F.lit(None).cast("string").alias("text")))
    cells = wide.select(F.inline(F.array(*structs)))
    if continuous_cols:
        q = quantile_cells(cohort, continuous_cols)
        order = F.create_map(*[x for i, c in enumerate(continuous_cols) for x in (F.lit(c), F.lit(2 + i))])
        text = F.concat(one_decimal("median"), F.lit(" ["), one_decimal("q1"), F.lit("-"), one_decimal("q3"), F.lit("]"))
        cells = cells.unionByName(
            q.select(order[F.col("variable")].alias("ordinal"), "variable", "stratum", text.alias("text"))
        )
    table = cells.groupBy("ordinal", "variable").pivot("stratum", STRATUM_NAMES).agg(F.first("text", ignorenulls=True))
    return table.select(F.col("ordinal").cast("int").alias("ordinal"), "variable", *STRATUM_NAMES)


def baseline_table_binary(cohort: DataFrame, binary_cols=rules.CV_DISEASES + rules.BASELINE_DRUGS) -> DataFrame:
    """The baseline table without its continuous rows."""
    return baseline_table(cohort, continuous_cols=[], binary_cols=binary_cols)


def medication_by_comorbidity(
    cohort: DataFrame, diseases=rules.CV_DISEASES, drugs=rules.DRUGS, omt_col: str = "omt_score"
) -> DataFrame:
    """Per disease: patients, % of cohort, % of them on each drug, min and max therapy score."""
    aggs = [F.count(F.lit(1)).alias("__cohort")]
    for d in diseases:
        has = F.col(d) == 1
        aggs.append(F.count_if(has).alias(f"{d}__n"))
        aggs += [F.count_if(has & (F.col(m) == 1)).alias(f"{d}__{m}") for m in drugs]
        aggs.append(F.min(F.when(has, F.col(omt_col))).alias(f"{d}__min"))
        aggs.append(F.max(F.when(has, F.col(omt_col))).alias(f"{d}__max"))
    wide = cohort.agg(*aggs)

    def pct(n: Column, total: Column) -> Column:
        return F.coalesce(F.try_divide(n.cast("double") * 100.0, total.cast("double")), F.lit(0.0))

    structs = [
        F.struct(
            F.lit(d).alias("disease"),
            F.col(f"{d}__n").cast("bigint").alias("patients"),
            pct(F.col(f"{d}__n"), F.col("__cohort")).alias("pct_of_cohort"),
            *[pct(F.col(f"{d}__{m}"), F.col(f"{d}__n")).alias(f"pct_{m}") for m in drugs],
            F.col(f"{d}__min").cast("int").alias("omt_min"),
            F.col(f"{d}__max").cast("int").alias("omt_max"),
        )
        for d in diseases
    ]
    return wide.select(F.inline(F.array(*structs)))


def treatment_prevalence_matrix(cohort: DataFrame, diseases=rules.DISEASES, drugs=rules.DRUGS) -> DataFrame:
    """Disease by drug: patients with the disease and the % of them taking the drug (0 if none)."""
    aggs = []
    for d in diseases:
        aggs.append(F.count_if(F.col(d) == 1).alias(f"{d}__n"))
        aggs += [F.count_if((F.col(d) == 1) & (F.col(m) == 1)).alias(f"{d}__{m}") for m in drugs]
    wide = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(d).alias("disease"),
            F.lit(m).alias("drug"),
            F.col(f"{d}__n").cast("bigint").alias("patients"),
            F.coalesce(F.try_divide(F.col(f"{d}__{m}").cast("double") * 100.0, F.col(f"{d}__n").cast("double")), F.lit(0.0)).alias("pct"),
        )
        for d in diseases
        for m in drugs
    ]
    return wide.select(F.inline(F.array(*structs)))


FLAG_SETS = [("cv", rules.CV_DISEASES), ("all", rules.DISEASES)]


def subpopulation_share(cohort: DataFrame, flag_sets=FLAG_SETS) -> DataFrame:
    """Per flag set: cohort size, patients with any listed flag, and their % (2 decimals, half even)."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(any_of(cols) == 1).alias(f"{name}__p") for name, cols in flag_sets]
    wide = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("flag_set"),
            F.col("__n").cast("bigint").alias("cohort_size"),
            F.col(f"{name}__p").cast("bigint").alias("patients"),
            percent_half_even(F.col(f"{name}__p"), F.col("__n"), 2).alias("pct"),
        )
        for name, _ in flag_sets
    ]
    return wide.select(F.inline(F.array(*structs)))


def omt_score_distribution(cohort: DataFrame, flag_sets=FLAG_SETS, grid=rules.OMT_GRID, omt_col: str = "omt_score") -> DataFrame:
    """Per flag set and score of the grid: patients in the subpopulation with that score and %."""
    aggs = []
    for name, cols in flag_sets:
        member = any_of(cols) == 1
        aggs.append(F.count_if(member).alias(f"{name}__n"))
        aggs += [F.count_if(member & (F.col(omt_col) == g)).alias(f"{name}__{g}") for g in grid]
    wide = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("flag_set"),
            F.lit(g).cast("int").alias("omt_score"),
            F.col(f"{name}__{g}").cast("bigint").alias("patients"),
            F.coalesce(F.try_divide(F.col(f"{name}__{g}").cast("double") * 100.0, F.col(f"{name}__n").cast("double")), F.lit(0.0)).alias("pct"),
        )
        for name, _ in flag_sets
        for g in grid
    ]
    return wide.select(F.inline(F.array(*structs)))


def score_histogram(cohort: DataFrame, columns=("charlson_score", "hfrs_score"), bins: int = rules.HISTOGRAM_BINS) -> DataFrame:
    """Counts in equal-width bins from min to max of each column; the last bin includes the max.

    A constant column spans value +/- 0.5. The range is a scalar subquery, and each value's bin is
    checked against the same edge expressions that are reported, so edges and counts agree.
    """
    parts = []
    for c in columns:
        values = cohort.select(F.col(c).cast("double").alias("x")).where(F.col("x").isNotNull())
        lo_raw = values.select(F.min("x")).scalar()
        hi_raw = values.select(F.max("x")).scalar()
        same = lo_raw == hi_raw
        lo = F.when(same, lo_raw - 0.5).otherwise(lo_raw)
        hi = F.when(same, hi_raw + 0.5).otherwise(hi_raw)
        width = (hi - lo) / F.lit(float(bins))
        start = lambda b: lo + (b - 1) * width
        end = lambda b: F.when(b == bins, hi).otherwise(lo + b * width)
        x = F.col("x")
        guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
        fixed = F.when(x < start(guess), guess - 1).when((x >= end(guess)) & (guess < bins), guess + 1).otherwise(guess)
        counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("patients"))
        grid = values.select(F.min("x").alias("__lo")).where(F.col("__lo").isNotNull()).select(
            F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
        )
        b = F.col("bin")
        part = grid.join(counts, "bin", "left").select(
            F.lit(c).alias("variable"),
            b.cast("int").alias("bin"),
            start(b).cast("double").alias("bin_start"),
            end(b).cast("double").alias("bin_end"),
            F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients"),
        )
        parts.append(part)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def describe_columns(cohort: DataFrame, columns=rules.BASELINE_CONTINUOUS) -> DataFrame:
    """Count, mean, sample std, min, linear-interpolated quartiles and max of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("variable"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*structs)))


def approx_quantiles(cohort: DataFrame, columns=rules.BASELINE_CONTINUOUS, accuracy: int = 10000) -> DataFrame:
    """Per stratum and column: exact non-null count and approximate Q1, median, Q3.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so its
    memory does not grow with the cohort; the rank error is about 1 / accuracy.
    """
    aggs = []
    for s, pred in strata():
        for c in columns:
            x = F.when(_in(pred), F.col(c).cast("double"))
            aggs += [F.count(x).alias(f"{s}__{c}__n"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{s}__{c}__q")]
    wide = cohort.agg(*aggs)
    structs = [
        F.struct(
            F.lit(s).alias("stratum"),
            F.lit(c).alias("variable"),
            F.col(f"{s}__{c}__n").cast("bigint").alias("n"),
            F.col(f"{s}__{c}__q")[0].cast("double").alias("q1"),
            F.col(f"{s}__{c}__q")[1].cast("double").alias("median"),
            F.col(f"{s}__{c}__q")[2].cast("double").alias("q3"),
        )
        for s, _ in strata()
        for c in columns
    ]
    return wide.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Rows per value of each column, nulls included, values as text (no case folding)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("r")
    ).select("r.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("patients"))


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """Nulls per column and the row count, in one aggregate."""
    columns = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_rows"), F.col("__rows").cast("bigint").alias("rows"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))


def outcome_table(followup: DataFrame, group: str = "icu_stay_flag", weight: str | None = None) -> DataFrame:
    """Events, censored, total and death % per group value (null as 'null') plus a 'total' row."""
    label = F.coalesce(F.col(group).cast("string"), F.lit("null"))
    per_group = followup.groupBy(label.alias("group_value")).agg(
        count_where(F.col("event") == 1, weight).alias("events"), count_where(F.col("event") == 0, weight).alias("censored")
    )
    total = per_group.agg(
        F.lit("total").alias("group_value"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("censored"), F.lit(0)).alias("censored"),
    )
    both = per_group.unionByName(total)
    t = F.col("events") + F.col("censored")
    return both.select(
        "group_value",
        F.col("events").cast("bigint").alias("events"),
        F.col("censored").cast("bigint").alias("censored"),
        t.cast("bigint").alias("total"),
        F.try_divide(F.col("events").cast("double") * 100.0, t.cast("double")).alias("death_pct"),
    )


def outcome_crosstab(
    followup: DataFrame, group: str = "icu_stay_flag", group_values=("0", "1"), group_name: str = "icu_group", weight: str | None = None
) -> DataFrame:
    """Group by outcome counts with 'All' margins, every cell present."""
    g = F.col(group).cast("string")
    outcomes = [("censored", F.col("event") == 0), ("death", F.col("event") == 1), ("All", F.lit(True))]
    groups = [(v, g == v) for v in group_values] + [("All", F.lit(True))]
    structs = [
        F.struct(F.lit(gv).alias(group_name), F.lit(ov).alias("outcome"), count_where(_in(gp & op), weight).cast("bigint").alias("count"))
        for gv, gp in groups
        for ov, op in outcomes
    ]
    return followup.agg(F.array(*structs).alias("__c")).select(F.inline("__c"))
