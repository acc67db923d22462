"""Pairs of patients from two groups with nearly the same score, each patient used once.

Scores are rounded to a grid, so a table of patients per score stays small however large the cohort.
Pairs are chosen on that table, the nearest first; patients then find their partner by their number
within their score.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Grid of scores: steps per unit.
SCORE_STEPS = 10_000


def pair_scores(counts: dict[int, tuple[int, int]], widest: int) -> list[tuple[int, int, int, int, int]]:
    """Which patients to pair, from the patients of both groups at each score.

    Returns (score in group 1, score in group 0, pairs, patients used before at either score). The
    nearest scores come first; of equally near ones, the lower score in group 1, then in group 0. No
    pair is further apart than ``widest``.
    """
    scores = sorted(counts)
    left = {s: list(counts[s]) for s in scores}
    before, after = dict(zip(scores[1:], scores)), dict(zip(scores, scores[1:]))
    pairs = []

    def take(one: int, other: int) -> None:
        (_, ones), (others, _) = left[one], left[other]
        number = min(ones, others)
        if number:
            pairs.append((one, other, number, counts[one][1] - ones, counts[other][0] - others))
            left[one][1] -= number
            left[other][0] -= number

    near: list[tuple[int, int, int]] = []

    def offer(low: int | None, high: int | None) -> None:
        if low is not None and high is not None and high - low <= widest:
            for one, other in ((low, high), (high, low)):
                if left[one][1] and left[other][0]:
                    heapq.heappush(near, (high - low, one, other))

    for score in scores:
        take(score, score)
    for score in scores:
        if not any(left[score]):
            low, high = before.get(score), after.get(score)
            if low is not None:
                after[low] = high
            if high is not None:
                before[high] = low
    for score in scores:
        if any(left[score]):
            offer(score, after.get(score))
    while near:
        _, one, other = heapq.heappop(near)
        take(one, other)
        for score in (one, other):
            if not any(left[score]):
                low, high = before.pop(score, None), after.pop(score, None)
                if low is not None and after.get(low) == score:
                    after[low] = high
                if high is not None and before.get(high) == score:
                    before[high] = low
                offer(low, high)
    return pairs


def matched_pairs(
    rows: DataFrame, group: str, score: str, widest: float, id_col: str = "patient_id", steps: int = SCORE_STEPS
) -> DataFrame:
    """``pair``, the ``id_col`` of the patient in group 1 and ``control``, that in group 0, and their
    scores' ``difference``.

    Patients are paired without replacement, the nearest scores first, within ``widest``. Within a
    score the smallest ids come first. Scores are rounded to ``steps`` per unit; the table of patients
    per score, which the Spark driver pairs, has at most one row per step and combination of covariates.
    Rows without a group or a score are left out; ids are expected once.
    """
    spark = rows.sparkSession
    placed = rows.where(F.col(group).isNotNull() & F.col(score).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(group).cast("int").alias("group"), F.round(F.col(score) * steps).cast("bigint").alias("score")
    )
    table = placed.groupBy("score").agg(F.count_if(F.col("group") == 0).alias("others"), F.count_if(F.col("group") == 1).alias("ones")).collect()
    pairs = pair_scores({r["score"]: (r["others"], r["ones"]) for r in table}, int(widest * steps))
    schema = "block BIGINT, one BIGINT, other BIGINT, pairs BIGINT, ones_before BIGINT, others_before BIGINT"
    chosen = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], schema)
    numbered = placed.withColumn("number", F.row_number().over(Window.partitionBy("group", "score").orderBy("id")) - 1)

    def side(value: int, at: str, used: str, name: str) -> DataFrame:
        place = F.col("number") - F.col(used)
        found = numbered.where(F.col("group") == value).join(chosen, F.col("score") == F.col(at))
        return found.where((place >= 0) & (place < F.col("pairs"))).select("block", place.alias("place"), F.col("id").alias(name), F.col("score").alias(f"{name}_score"))

    both = side(1, "one", "ones_before", "case").join(side(0, "other", "others_before", "control"), ["block", "place"])
    return both.select(F.col("case").alias(id_col), "control", ((F.col("case_score") - F.col("control_score")) / steps).alias("difference"))
