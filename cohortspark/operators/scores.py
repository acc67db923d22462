"""Risk scores from history diagnoses: Charlson comorbidity index and Hospital Frailty Risk Score.

Both read the score rules from the ``score_codes`` table: a Charlson condition is present when a
code starts with one of its prefixes (a condition counts once, and a more severe condition cancels
the one it overrides); HFRS adds the points of each distinct three-character code once. Points are
summed as integer tenths so the total does not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import rules
from cohortspark.operators.common import any_of, max_flag

CODE_COLUMNS = ["patient_id", "concept_code"]


def score_input_codes(history_dx: DataFrame, ages: DataFrame) -> DataFrame:
    """Distinct non-null (patient_id, concept_code) of history diagnoses, with age at index."""
    codes = history_dx.where(F.col("concept_code").isNotNull()).select(*CODE_COLUMNS).distinct()
    return codes.join(ages.select("patient_id", "age_at_admission"), "patient_id", "left")


def charlson_age_points(age: Column) -> Column:
    """Charlson points for age: 1 for 50-59, 2 for 60-69, 3 for 70-79, 4 from 80; 0 otherwise."""
    expr = F.lit(0)
    for lowest, points in reversed(rules.CHARLSON_AGE_POINTS):
        expr = F.when(age >= lowest, points).otherwise(expr)
    return F.when(age.isNull(), 0).otherwise(expr).cast("int")


def charlson_index(features: DataFrame, included: DataFrame, ages: DataFrame) -> DataFrame:
    """Charlson 1987, 2011 and age-adjusted scores per included patient (0 without conditions).

    ``features`` is the output of ``patient_diagnosis_features``.
    """
    joined = (
        included.select("patient_id")
        .join(features.select("patient_id", "charlson_1987", "charlson_2011"), "patient_id", "left")
        .join(ages.select("patient_id", "age_at_admission"), "patient_id", "left")
    )
    c1987 = F.coalesce(F.col("charlson_1987"), F.lit(0))
    return joined.select(
        "patient_id",
        c1987.cast("int").alias("charlson_1987"),
        F.coalesce(F.col("charlson_2011"), F.lit(0)).cast("int").alias("charlson_2011"),
        (c1987 + charlson_age_points(F.col("age_at_admission"))).cast("int").alias("charlson_age_adjusted"),
        "age_at_admission",
    )


def charlson_age_contribution(index_scores: DataFrame) -> DataFrame:
    """Points that age adds to Charlson, per distinct non-null age, with the number of patients."""
    return (
        index_scores.where(F.col("age_at_admission").isNotNull())
        .groupBy("age_at_admission")
        .agg(
            F.max(F.col("charlson_age_adjusted") - F.col("charlson_1987")).cast("int").alias("age_added"),
            F.count(F.lit(1)).cast("bigint").alias("patients"),
        )
    )


@dataclass(frozen=True)
class ScoreRules:
    """Score rules read from the rule table: what each stands for, and the prefixes that set it.

    Rules are numbered; a patient's rules are the bits set in a few whole numbers.
    """

    conditions: dict[str, tuple[float, float, str | None]]
    points: list[tuple[str, int]]
    prefixes: dict[str, set[int]]

    @property
    def words(self) -> range:
        return range(-(-(len(self.conditions) + len(self.points)) // _WORD_BITS))

    def holds(self, rule: int) -> Column:
        return F.shiftright(f"__rules{rule // _WORD_BITS}", rule % _WORD_BITS).bitwiseAND(F.lit(1)) == 1


#: Rules per whole number.
_WORD_BITS = 62


def read_score_rules(score_codes: DataFrame) -> ScoreRules:
    """The rules of both scores; the table holds a few hundred rows whatever the size of the cohort.

    A condition has the largest weights that its rows give.
    """
    rows = [r for r in score_codes.select("score", "condition", "code_prefix", "weight", "weight_2011", "overrides").distinct().collect() if r["code_prefix"]]
    conditions: dict[str, tuple[float, float, str | None]] = {}
    for r in rows:
        if r["score"] == "charlson" and r["condition"] is not None:
            w1987, w2011, overrides = conditions.get(r["condition"], (0.0, 0.0, None))
            conditions[r["condition"]] = max(w1987, r["weight"] or 0.0), max(w2011, r["weight_2011"] or 0.0), max(overrides or "", r["overrides"] or "") or None
    conditions = dict(sorted(conditions.items()))
    points = sorted({(r["code_prefix"], int((r["weight"] or 0.0) * 10 + 0.5)) for r in rows if r["score"] == "hfrs"})
    prefixes: dict[str, set[int]] = {}
    numbers = {condition: i for i, condition in enumerate(conditions)}
    for r in rows:
        if r["score"] == "charlson" and r["condition"] is not None:
            prefixes.setdefault(r["code_prefix"], set()).add(numbers[r["condition"]])
    for i, (prefix, _) in enumerate(points, len(conditions)):
        prefixes.setdefault(prefix, set()).add(i)
    return ScoreRules(conditions, points, prefixes)


def _with_score_rules(codes: DataFrame, found: ScoreRules) -> DataFrame:
    """``codes`` with the rules that each code sets: one lookup per length of prefix."""
    words = {k: [] for k in found.words}
    for length in sorted({len(prefix) for prefix in found.prefixes}):
        rows = []
        for prefix, numbers in found.prefixes.items():
            if len(prefix) == length:
                rows.append((prefix, *[sum(1 << n % _WORD_BITS for n in numbers if n // _WORD_BITS == k) for k in words]))
        names = [f"__{length}_{k}" for k in words]
        lookup = codes.sparkSession.createDataFrame(rows, ", ".join(["__prefix STRING", *[f"{n} BIGINT" for n in names]]))
        codes = codes.join(F.broadcast(lookup), F.substring("concept_code", 1, length) == F.col("__prefix"), "left").drop("__prefix")
        for k, name in zip(words, names):
            words[k].append(F.coalesce(name, F.lit(0)))
    return codes.withColumns({f"__rules{k}": reduce(Column.bitwiseOR, parts, F.lit(0).cast("bigint")) for k, parts in words.items()})


def _score_columns(found: ScoreRules) -> list[Column]:
    """Charlson 1987 and 2011 and HFRS from a patient's rules."""

    def total(parts: list[tuple[Column, float]]) -> Column:
        values = F.array(F.lit(0.0), *[F.when(counts, F.lit(float(value))).otherwise(F.lit(0.0)) for counts, value in parts])
        return F.aggregate(values, F.lit(0.0), lambda sum, value: sum + value)

    names = list(found.conditions)
    counting = []
    for i, name in enumerate(names):
        cancelling = [found.holds(j) for j, other in enumerate(names) if found.conditions[other][2] == name]
        counting.append(reduce(lambda counts, cancelled: counts & ~cancelled, cancelling, found.holds(i)))
    scores = [F.round(total([(c, found.conditions[n][year]) for c, n in zip(counting, names)])).cast("int") for year in (0, 1)]
    tenths = total([(found.holds(i), value) for i, (_, value) in enumerate(found.points, len(names))])
    return [scores[0].alias("charlson_1987"), scores[1].alias("charlson_2011"), (tenths / F.lit(10.0)).alias("hfrs_score")]


def patient_diagnosis_features(codes: DataFrame, code_rules: DataFrame | None = None, score_codes: DataFrame | None = None, diseases=rules.DISEASES) -> DataFrame:
    """Disease flags, Charlson 1987 and 2011 and HFRS per patient, from one pass over the codes.

    ``codes`` holds (patient_id, concept_code) rows, repeats allowed. Each code is looked up in the
    small rule tables, and maxima per patient do the rest. Without ``code_rules`` there are no
    disease flags, without ``score_codes`` no scores.
    """
    from cohortspark.operators.diagnoses import cancer_range_rule

    aggregates, columns = [], []
    if code_rules is not None:
        lookup = code_rules.groupBy(F.col("code").alias("__code")).agg(*[max_flag(F.col("disease") == d, f"__{d}") for d in diseases])
        codes = codes.join(lookup, F.col("concept_code") == F.col("__code"), "left").drop("__code")
        for disease in diseases:
            found = F.col(f"__{disease}") == 1
            aggregates.append(max_flag(found | cancer_range_rule(F.col("concept_code")) if disease == rules.CANCER_DISEASE else found, disease))
        columns += diseases
    if score_codes is not None:
        score_rules = read_score_rules(score_codes)
        codes = _with_score_rules(codes, score_rules)
        aggregates += [F.bit_or(f"__rules{k}").alias(f"__rules{k}") for k in score_rules.words]
        columns += _score_columns(score_rules)
    return codes.groupBy("patient_id").agg(*aggregates).select("patient_id", *columns)


def frailty_score(features: DataFrame, included: DataFrame) -> DataFrame:
    """HFRS per included patient, 0 when no code matches."""
    joined = included.select("patient_id").join(features.select("patient_id", "hfrs_score"), "patient_id", "left")
    return joined.select("patient_id", F.coalesce(F.col("hfrs_score"), F.lit(0.0)).cast("double").alias("hfrs_score"))


def therapy_scores(treatments: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """OMT score, cardiovascular history and any-comorbidity flags per included patient."""
    from cohortspark.operators.treatments import omt_score

    joined = treatments.join(comorbidities, "patient_id", "left")
    return joined.select(
        "patient_id",
        omt_score().alias("omt_score"),
        any_of(rules.CV_DISEASES).alias("cv_history"),
        any_of(rules.DISEASES).alias("any_comorbidity"),
    )
