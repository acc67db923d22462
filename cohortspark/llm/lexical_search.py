"""Documents that match a set of queries best, by the words they share.

Document counts of all query words come first, from one pass over the corpus. A second pass searches
documents in batches. Within a batch every query word has an impact list: the documents that hold it,
those it speaks most for first. A query reads its lists from the top and looks every document it meets
up in all of them. The best position of a list is the last one before which every document has been
met. What stands there bounds the score of all others, so a query stops as soon as the bound is below
the score of the last document it would return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.words import ALPHANUMERIC, split_words, text_blocks

#: Queries that one pass over the documents answers; more take further passes.
QUERIES_PER_PASS = 5_000
#: Entries that every list is read to at first, and by how much further each time after.
_FIRST_DEPTH, _DEEPER = 16, 4


@dataclass(frozen=True)
class Queries:
    """Distinct word hashes in order; per query the places of its words there and how often each occurs."""

    words: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def _read_queries(texts: pa.Array) -> Queries:
    words = split_words(texts, ALPHANUMERIC)
    hashes = words.hashes(fold_case=True)
    distinct, place = np.unique(hashes, return_inverse=True)
    found = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
    return Queries(distinct, [places for places, _ in found], [repeats for _, repeats in found])


def _occurrences(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; and (word, text, times) of the wanted words, by word and text."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = words.hashes(fold_case=True)
    place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    hit = np.flatnonzero(wanted[place] == hashes)
    pairs, times = np.unique(place[hit] * len(texts) + words.texts()[hit], return_counts=True)
    return words.counts, pairs // len(texts), pairs % len(texts), times


def _corpus_counts(texts: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in all, and documents per wanted word."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 2, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                sizes, word, _, _ = _occurrences(block.column("text"), shared.value)
                totals[:-2] += np.bincount(word, minlength=len(totals) - 2)
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals[places])], names=["place", "total"])

    totals = np.zeros(len(wanted) + 2, dtype=np.int64)
    for row in texts.mapInArrow(count, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class ImpactLists:
    """Per query word, the documents of a batch that hold it, by falling impact."""

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_words: int, n_docs: int):
        self.n_docs = n_docs
        by_key = np.lexsort((docs, words))
        self._keys, self._values = words[by_key] * n_docs + docs[by_key], impacts[by_key]
        by_impact = np.lexsort((-impacts, words))
        self._docs, self._impacts = docs[by_impact], impacts[by_impact]
        self._first = np.searchsorted(words[by_impact], np.arange(n_words + 1))

    def _look_up(self, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Impact of each word (rows) in each document (columns)."""
        keys = words[:, None] * self.n_docs + docs[None, :]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._values[at], 0)

    def best(self, words: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``least`` or more and can be among the ``top`` ones, and their scores.

        Equal scores at the end of the list are all returned.
        """
        held = self._first[words + 1] > self._first[words]
        words, weights = words[held], weights[held]
        scores = np.zeros(self.n_docs, dtype=np.int64)
        if not len(words):
            return np.empty(0, np.int64), scores[:0]
        sizes = self._first[words + 1] - self._first[words]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        entries = np.arange(ends[-1]) + np.repeat(self._first[words] - begins, sizes)
        depth_of, docs = np.arange(ends[-1]) - np.repeat(begins, sizes), self._docs[entries]
        seen = np.zeros(self.n_docs, dtype=bool)
        depth = _FIRST_DEPTH
        while True:
            met = np.zeros(self.n_docs, dtype=bool)
            met[docs[depth_of < depth]] = True
            fresh = np.flatnonzero(met & ~seen)
            scores[fresh] = weights @ self._look_up(words, fresh)
            seen[fresh] = True
            unseen = np.append(np.flatnonzero(~seen[docs]), len(docs))
            following = unseen[np.searchsorted(unseen, begins)]  # the entry after the best position
            open_lists = following < ends
            bound = int(weights[open_lists] @ self._impacts[entries[following[open_lists]]])
            found = scores[seen]
            last = max(least, int(np.partition(found, -top)[-top]) if len(found) >= top else 0)
            if not open_lists.any() or bound < last:
                chosen = np.flatnonzero(seen & (scores >= max(last, 1)))
                return chosen, scores[chosen]
            depth *= _DEEPER


def _search(texts: DataFrame, kind: str, queries: Queries, top: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of each task's best documents."""
    filled, total, holding = _corpus_counts(texts, queries.words)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((queries, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        best: list[list] = [[] for _ in queries.places]
        id_type = None
        for batch in batches:
            found, seen = [], 0
            for block in text_blocks(batch, "text"):
                sizes, word, doc, times = _occurrences(block.column("text"), queries.words)
                length = 100 - 75 + 75 * sizes * filled // max(total, 1)
                found.append((word, doc + seen, 1_000_000_000 * times // (1000 * times + 8 * length[doc])))
                seen += len(sizes)
            if not seen:
                continue
            lists = ImpactLists(*(np.concatenate(part) for part in zip(*found)), len(queries.words), seen)
            ids = batch.column("id")
            id_type = ids.type
            for best_of, places, repeats in zip(best, queries.places, queries.repeats):
                docs, scores = lists.best(places, weight[places] * repeats, top, best_of[-1][0] if len(best_of) == top else 0)
                if len(docs):
                    best_of += zip(scores.tolist(), ids.take(pa.array(docs)).to_pylist())
                    best_of.sort(key=lambda entry: (-entry[0], entry[1] is not None, entry[1]))
                    del best_of[top:]
        rows = [(i, name, score) for i, best_of in enumerate(best) for score, name in best_of]
        if rows:
            query, name, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(name, id_type), pa.array(score, pa.int64())], names=["query", "id", "score"])

    return texts.mapInArrow(search, f"query int, id {kind}, score bigint")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 10,
    queries_per_pass: int = QUERIES_PER_PASS,
) -> DataFrame:
    """``item_col``, ``rank`` from 1, ``id_col`` and ``score`` of the ``top`` best documents of every item.

    Words are runs of letters and digits, with A-Z in lower case. A word counts more the fewer
    documents hold it, and more with its occurrences in a document, less in a long one. All is
    integer arithmetic, so results do not depend on how documents are spread. Equal scores are ranked
    by id, null first. Documents without a word in common are never returned; null texts have no
    words. Repeated documents all count. An item that is repeated exactly is one query; of different
    texts under one id, each is ranked on its own.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
    passes = max(1, -(-asked.count() // queries_per_pass))
    item_type = items.schema[item_col].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` {kind}, score bigint")
    order = [F.desc("score"), F.asc_nulls_first("id")]
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow().combine_chunks()
        queries = _read_queries(part.column("text").combine_chunks()) if part.num_rows else None
        if queries is None or not len(queries.words):
            continue
        names = docs.sparkSession.createDataFrame(part.select(["item"]).append_column("query", pa.array(range(part.num_rows), pa.int32())))
        found = _search(texts, kind, queries, top)
        for group in (["query", F.pmod(F.xxhash64("id"), F.lit(64))], ["query"]):  # a query has some rows from every task
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
        found = found.join(F.broadcast(names), "query")
        ranked = ranked.unionByName(found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return ranked
