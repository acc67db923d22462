"""Removal of long passages that occurred before, anywhere in the corpus.

Every run of ``span_words`` words is an edge of the corpus's de Bruijn graph. Edges that follow each
other and have the same rarest-looking n-gram (the one with the smallest hash) form a path, known by
that n-gram, its anchor. Where an anchor always stands on the same path, the path does not branch and
is compared as one row. Only where paths branch are their edges compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved
from cohortspark.llm.words import NON_SPACE, Words, join_words, run_hashes, split_words, text_blocks, window_hashes, window_starts

_SECOND_HASH = 0x5851F42D4C957F2D


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _edges(words: Words, hashes: np.ndarray, span: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every edge, the place of its anchor, and all n-gram hashes."""
    grams = window_hashes(hashes, anchor)
    value, place, width = grams, np.arange(len(grams)), 1
    while width < span - anchor + 1:
        shift = min(width, span - anchor + 1 - width)
        right = value[shift:] < value[: len(value) - shift]
        value = np.where(right, value[shift:], value[: len(value) - shift])
        place = np.where(right, place[shift:], place[: len(place) - shift])
        width += shift
    starts = window_starts(words, span)
    return starts, place[starts], grams


def _paths(texts: DataFrame, kind: str, span: int, anchor: int) -> DataFrame:
    """``anchor``, ``path`` and ``id`` of every path of every document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes()
                starts, anchors, grams = _edges(words, hashes, span, anchor)
                if not len(starts):
                    continue
                new = np.flatnonzero(np.diff(anchors, prepend=-1))
                first, last, at = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchors[new]
                path = run_hashes(hashes, first, last + span) + (at - first).astype(np.uint64)
                owner = np.searchsorted(words.first, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(grams[at])), pa.array(_signed(path)), block.column("id").take(pa.array(owner))], names=["anchor", "path", "id"]
                )

    return texts.mapInArrow(emit, f"anchor bigint, path bigint, id {kind}")


def _branching_edges(marked: DataFrame, kind: str, span: int, anchor: int) -> DataFrame:
    """Two hashes and ``id`` of every edge on a path that branches."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes()
                starts, anchors, grams = _edges(words, hashes, span, anchor)
                owner = np.searchsorted(words.first, starts, side="right") - 1
                chosen = _listed(_signed(grams[anchors]), owner, block.column("branching"))
                starts, owner = starts[chosen], owner[chosen]
                one, two = (_signed(run_hashes(hashes, starts, starts + span, seed)) for seed in (0, _SECOND_HASH))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), block.column("id").take(pa.array(owner))], names=["edge", "check", "id"])

    return marked.mapInArrow(emit, f"edge bigint, check bigint, id {kind}")


def _listed(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text; a null list is empty."""
    found = np.zeros(len(values), dtype=bool)
    cuts = np.searchsorted(owner, np.arange(len(lists) + 1))
    for i, wanted in enumerate(lists):
        if wanted.is_valid and len(wanted) and cuts[i] < cuts[i + 1]:
            found[cuts[i] : cuts[i + 1]] = np.isin(values[cuts[i] : cuts[i + 1]], wanted.values.to_numpy())
    return found


def _seen_before(owner: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether an edge stood earlier in the same text."""
    order = np.lexsort((edges, owner))
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (edges[order][1:] == edges[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return again


def _remove(marked: DataFrame, kind: str, span: int, anchor: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes()
                starts, anchors, grams = _edges(words, hashes, span, anchor)
                owner = np.searchsorted(words.first, starts, side="right") - 1
                edges = run_hashes(hashes, starts, starts + span)
                repeated = _seen_before(owner, edges)
                repeated |= _listed(_signed(grams[anchors]), owner, block.column("repeated"))
                repeated |= _listed(_signed(edges), owner, block.column("edges"))
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                change[starts[repeated]] += 1
                change[starts[repeated] + span] -= 1
                kept = np.cumsum(change[:-1]) == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"),
                        pa.array(words.counts, pa.int64()),
                        pa.array(words.counts - np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first]), pa.int64()),
                        pa.array(join_words(words, kept), pa.string()),
                    ],
                    names=["id", "n_words", "n_removed", "text"],
                )

    return marked.mapInArrow(emit, f"id {kind}, n_words bigint, n_removed bigint, text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_words: int = 20, anchor_words: int = 6) -> DataFrame:
    """Every document without the passages that occurred before.

    A run of ``span_words`` words is removed when the same run also starts earlier: in a document
    with a smaller id, or before it in the same one. Returns ``id_col``, ``n_words``, ``n_removed``
    and ``text``, the words left with one space between them. A null text has no words. Ids are
    expected once; in rows without an id only repeats within their own text are removed.
    """
    if not 1 <= anchor_words <= span_words:
        raise ValueError("an anchor must fit into the span")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    paths = _paths(texts, kind, span_words, anchor_words)
    several = saved(
        paths.groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where(F.col("first") < F.col("last"))
        .select("anchor", "first", (F.col("low") != F.col("high")).alias("branches"))
    )
    marks = saved(
        paths.select("anchor", "id")
        .join(several, "anchor")
        .where(F.col("branches") | (F.col("id") > F.col("first")))
        .groupBy("id")
        .agg(F.collect_set(F.when(F.col("branches"), F.col("anchor"))).alias("branching"), F.collect_set(F.when(~F.col("branches"), F.col("anchor"))).alias("repeated"))
    )
    branching = marks.where(F.size("branching") > 0).select("id", "branching")
    edges = saved(_branching_edges(texts.join(branching, "id"), kind, span_words, anchor_words))
    first = saved(
        edges.groupBy("edge", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    )
    late = edges.join(first, ["edge", "check"]).where(F.col("id") > F.col("first")).groupBy("id").agg(F.collect_set("edge").alias("edges"))
    removed = saved(marks.select("id", "repeated").join(late, "id", "left"))
    return _remove(texts.join(removed, "id", "left"), kind, span_words, anchor_words).withColumnRenamed("id", id_col)
