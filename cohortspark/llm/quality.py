"""Text quality on an ordered scale of grades: ordinal regression on hashed text.

One weight per hashed feature gives a text its score; ordered thresholds cut the score into grades
(the cumulative-link, or proportional-odds, model). The probability of reaching a grade and the
expected grade both follow from the score, so one model serves ranking and selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.words import ALPHANUMERIC, NON_SPACE, split_words, text_blocks, window_hashes, window_starts

FEATURE_BITS = 18
#: Labelled documents that the fit uses at most, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 20_000

_SHARES = 10


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a block, each once: words in lower case, runs of other signs, and
    how much of the text repeats itself."""
    kept = []
    for is_part in (ALPHANUMERIC, NON_SPACE & ~ALPHANUMERIC):
        words = split_words(texts, is_part)
        kept.append((words.texts(), words.hashes(fold_case=True) >> np.uint64(64 - FEATURE_BITS)))
    words = split_words(texts, NON_SPACE)
    pairs = window_starts(words, 2)
    of = words.texts()[pairs]
    total = np.bincount(of, minlength=len(texts))
    hashes = window_hashes(words.hashes(), 2)[pairs]
    order = np.lexsort((hashes, of))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (of[order][1:] != of[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    distinct = np.bincount(of[order][new], minlength=len(texts))
    share = (_SHARES * distinct) // np.maximum(total, 1)
    kept.append((np.arange(len(texts)), share.astype(np.uint64)))
    keys = np.unique(np.concatenate([(t.astype(np.uint64) << np.uint64(32)) | f for t, f in kept]))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` per feature and increasing ``thresholds`` between the grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Probability, per text and grade above 0, of that grade or a better one."""
        score = np.bincount(texts, self.weights[features], minlength=n)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit_ordinal(texts: np.ndarray, features: np.ndarray, grades: np.ndarray, best_grade: int = 2, penalty: float = 1e-4, steps: int = 120) -> OrdinalModel:
    """Maximum penalised likelihood by gradient steps of adaptive size (Adam).

    Grades run from 0 to ``best_grade``. One that no text has starts as if half a text had it, which
    keeps its thresholds finite; the gaps between thresholds stay positive by fitting their logarithms.
    """
    n, cuts = len(grades), best_grade
    counts = np.maximum(np.bincount(grades, minlength=cuts + 1), 0.5)
    tail = 1.0 - np.cumsum(counts)[:-1] / counts.sum()
    start = -np.log(tail / (1.0 - tail))
    params = np.concatenate((np.zeros(1 << FEATURE_BITS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    size = 1 << FEATURE_BITS
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(params[size + 1 :])
        thresholds = params[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(texts, params[:size][features], minlength=n)
        reach = np.column_stack((np.ones(n), _sigmoid(score[:, None] - thresholds[None, :]), np.zeros(n)))
        slope = reach * (1.0 - reach)
        chance = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-12)
        upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_cut = np.zeros((n, cuts + 2))
        by_cut[rows, grades] += upper
        by_cut[rows, grades + 1] -= lower
        on_cuts = by_cut[:, 1:-1].sum(axis=0) / n
        gradient = np.concatenate(
            (
                -np.bincount(features, (upper - lower)[texts], minlength=size) / n + penalty * params[:size],
                [on_cuts.sum()],
                [on_cuts[k + 1 :].sum() * gap for k, gap in enumerate(gaps)],
            )
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(params[size + 1 :])
    return OrdinalModel(params[:size].astype(np.float32), params[size] + np.concatenate(([0.0], np.cumsum(gaps))))


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_documents: int = MAX_TRAINING_DOCUMENTS, best_grade: int = 2) -> OrdinalModel:
    """Fit the model on rated documents. ``ratings`` holds ``id_col`` and a ``grade`` from 0 to ``best_grade``.

    At most ``max_documents`` ratings are used, those with the smallest hash of their id; only their
    features come to the driver. Ratings that are null or have no document are ignored; of several
    for one document, the lowest counts. Without any rated document nothing speaks against a text,
    and the model gives every text the best grade.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("grade").cast("int").alias("grade"))
    sample = rated.orderBy(F.xxhash64(id_col), id_col).limit(max_documents)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                texts, features = _features(block.column("text"))
                offsets = np.searchsorted(texts, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("grade"), pa.ListArray.from_arrays(offsets, pa.array(features))], names=["grade", "features"]
                )

    rows = (
        docs.select(id_col, F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(sample), id_col)
        .select("grade", "text")
        .mapInArrow(vectors, "grade int, features array<int>")
        .toArrow()
        .combine_chunks()
    )
    if rows.num_rows == 0:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.full(best_grade, -np.inf))
    lists = pa.chunked_array(rows.column("features")).combine_chunks()
    texts = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
    return fit_ordinal(texts, lists.flatten().to_numpy(), rows.column("grade").to_numpy(), best_grade)


def grade_documents(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", accept_grade: int = 2, min_probability: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``probability`` of ``accept_grade`` or better, and
    ``accepted`` where that is at least ``min_probability``.

    All other columns stay; earlier ones of these three names are replaced. Documents whose text is
    null or has no words carry no sign of their quality and are accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    added = ("expected_grade", "probability", "accepted")
    rest = [f for f in docs.schema.fields if f.name not in added]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinal = OrdinalModel(*shared.value)
        for batch in batches:
            for block in text_blocks(batch, text_col):
                texts = block.column(text_col)
                reach = ordinal.at_least(*_features(texts), len(texts))
                chance = reach[:, accept_grade - 1]
                empty = split_words(texts, NON_SPACE).counts == 0
                columns = [reach.sum(axis=1), chance, empty | (chance >= min_probability)]
                yield pa.RecordBatch.from_arrays([*block.columns, *map(pa.array, columns)], names=[*block.schema.names, *added])

    return docs.select([f"`{f.name}`" for f in rest]).mapInArrow(grade, f"{kinds}, expected_grade double, probability double, accepted boolean")
