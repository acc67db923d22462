"""Groups of near-duplicate documents: a Jaccard join on word n-grams with adaptive prefixes.

All n-grams have one global order, rare ones first. Two documents whose sets are similar enough
share at least ``l`` n-grams among the first few of each; how few depends on ``l``. A longer prefix
costs more rows and asks for more shared n-grams, so it lets fewer wrong pairs through. Every
document picks the ``l`` that promises the least work.

Groups of copies would give a pair for any two members. Instead, documents that share an n-gram are
compared with one of them at a time; of the pairs that are still in different groups after that, only
those are listed whose digests differ little enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.components import components
from cohortspark.llm.tables import saved
from cohortspark.llm.words import NON_SPACE, Words, run_hashes, split_words, text_blocks, window_hashes

#: Counters for the frequency of words, shared by hash; their number bounds what is broadcast. An
#: n-gram is at most as frequent as its rarest word.
COUNTER_BITS = 18
MOST_MATCHES = 4
#: Comparing two documents costs about as much as reading this many prefix rows.
_COMPARISON_COST = 8.0
#: Rounds of comparing documents with one other per n-gram, before all pairs left are tested.
_LEADER_ROUNDS = 2
_DIGEST_WORDS = 8
_DIGEST = [f"digest_{i}" for i in range(_DIGEST_WORDS)]


def _sets(words: Words, hashes: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct n-gram hashes of each text, and the word where each starts first.

    A shorter text is one n-gram, an empty one none.
    """
    grams = window_hashes(hashes, size)
    whole = run_hashes(hashes, words.first[:-1], words.first[1:])
    for i, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if end - first >= size:
            found, places = np.unique(grams[first : end - size + 1], return_index=True)
            yield found, places + first
        else:
            one = slice(i, i + 1 if end > first else i)
            yield whole[one], words.first[:-1][one]


def _signed(values: list | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _counter(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _summaries(texts: DataFrame, kind: str, size: int) -> DataFrame:
    """Per document the size and two checksums of its set; per partition the word counters."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        names, id_type = ["id", "n_shingles", "sum_a", "sum_b", "counter", "count"], None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes(fold_case=True)
                counts += np.bincount(_counter(hashes), minlength=len(counts))
                sets = [grams for grams, _ in _sets(words, hashes, size)]
                every = np.concatenate(sets)
                lengths = np.array([len(s) for s in sets])
                ends = np.cumsum(lengths)
                sums = []
                for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((every ^ (every >> np.uint64(29))) * np.uint64(factor) ^ every, dtype=np.uint64)))
                    sums.append(_signed(total[ends] - total[ends - lengths]))
                nothing = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(lengths), *sums, nothing, nothing], names=names)
        if id_type is not None:
            used = np.flatnonzero(counts)
            nothing = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(used), id_type), nothing, nothing, nothing, pa.array(used), pa.array(counts[used])], names=names)

    return texts.mapInArrow(summarise, f"id {kind}, n_shingles bigint, sum_a bigint, sum_b bigint, counter bigint, count bigint")


def _prefixes(texts: DataFrame, kind: str, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """The prefix of every document: ``gram``, ``id`` and the shared n-grams it ``needs``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def prefix(grams: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, int]:
        order = np.lexsort((grams, weight))
        common = -(-percent * len(grams) // 100)  # any match shares this many, rounded up
        most = min(MOST_MATCHES, common)
        reads = np.cumsum(weight[order])[len(grams) - common :][:most].astype(float)
        needs = 1 + int(np.argmin(reads * (1.0 + _COMPARISON_COST / np.arange(1, most + 1))))
        return grams[order[: len(grams) - common + needs]], needs

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes(fold_case=True)
                rarest = shared.value[_counter(hashes)]
                for _ in range(size - 1):
                    rarest = np.minimum(rarest, np.append(rarest[1:], rarest[-1:]))
                found = [prefix(grams, rarest[at]) if len(grams) else (grams, 0) for grams, at in _sets(words, hashes, size)]
                lengths = np.array([len(grams) for grams, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(np.concatenate([grams for grams, _ in found])),
                        block.column("id").take(pa.array(np.repeat(np.arange(len(found)), lengths))),
                        pa.array(np.repeat([needs for _, needs in found], lengths), pa.int32()),
                    ],
                    names=["gram", "id", "needs"],
                )

    return texts.mapInArrow(emit, f"gram bigint, id {kind}, needs int")


def _full_sets(texts: DataFrame, kind: str, size: int) -> DataFrame:
    """``grams`` of every document, and ``digest_0`` and on: which hash bins hold an odd number of
    them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                sets = [grams for grams, _ in _sets(words, words.hashes(fold_case=True), size)]
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                bins = np.array([np.bincount((s % np.uint64(64 * _DIGEST_WORDS)).astype(np.int64), minlength=64 * _DIGEST_WORDS) & 1 for s in sets])
                digests = np.packbits(bins.astype(bool), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.ListArray.from_arrays(offsets, _signed(np.concatenate(sets))), *map(pa.array, digests.T.copy())],
                    names=["id", "grams", *_DIGEST],
                )

    return texts.mapInArrow(emit, f"id {kind}, grams array<bigint>, " + ", ".join(f"{d} bigint" for d in _DIGEST))


def _linked(pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets are similar enough.

    Sizes and shared prefix n-grams are compared first; only pairs that pass read the full sets.
    """

    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    near = saved(
        pairs.join(side(members, "a", "n_shingles", "needs", "prefix"), "a")
        .join(side(members, "b", "n_shingles", "needs", "prefix"), "b")
        .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("needs_a", "needs_b"))
        .select("a", "b")
    )
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    compared = near.join(side(sets, "a", "grams"), "a").join(near.join(side(sets, "b", "grams"), "b"), ["a", "b"])
    return compared.where(100 * both >= percent * (F.size("grams_a") + F.size("grams_b") - both)).select("a", "b")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _may_be_similar(percent: int) -> Column:
    """A test of sizes and digests that no similar pair fails.

    Every bin that differs holds an n-gram of only one of the two documents.
    """
    differing = sum(F.bit_count(F.col(d).bitwiseXOR(F.col(f"other_{d}"))) for d in _DIGEST)
    both = F.col("n_shingles") + F.col("other_n_shingles")
    close = 100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles")
    return close & (differing * (100 + percent) <= both * (100 - percent))


def _link_groups(places: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents, though not one for every similar pair.

    ``places`` holds (gram, id, weight) for n-grams that several documents have in their prefix. In
    the first rounds every document meets one other per n-gram, which joins most groups of copies.
    Then all pairs still in different groups are tested; the join lists only those that pass.
    """
    links = None
    open_places = places.withColumn("component", F.col("id"))
    for turn in range(_LEADER_ROUNDS):
        rank = F.struct(F.col("weight") if turn == 0 else F.lit(0), F.xxhash64("id", F.lit(turn)))
        leaders = open_places.groupBy("gram").agg(F.max_by(F.struct("id", "component"), rank).alias("leader"))
        pairs = (
            open_places.join(leaders, "gram")
            .where(F.col("component") != F.col("leader.component"))
            .select(*_ordered(F.col("id"), F.col("leader.id")))
            .distinct()
        )
        found = saved(_linked(pairs, members, sets, percent))
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        labelled = places.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")
        split = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") < F.col("high"))
        open_places = saved(labelled.join(split.select("gram"), "gram", "left_semi"))
    digests = members.select("id", "n_shingles").join(sets.drop("grams"), "id")
    one = saved(open_places.drop("weight").join(digests, "id"))
    other = one.select("gram", *[F.col(c).alias(f"other_{c}") for c in one.columns if c != "gram"])
    apart = one.join(other, (one["gram"] == other["gram"]) & (F.col("component") < F.col("other_component")) & _may_be_similar(percent))
    return links.unionByName(_linked(apart.select(*_ordered(F.col("id"), F.col("other_id"))).distinct(), members, sets, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``shingle_words``-word n-grams, in lower case,
    overlap by ``percent`` of their union or more; ``component_id`` is the smallest id reached over
    links. A text with fewer words is one n-gram. Texts that are null or without words are linked
    with nothing. Ids are expected once; rows without an id stay alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    summaries = saved(_summaries(texts, kind, shingle_words))
    frequency = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for row in summaries.where(F.col("counter").isNotNull()).groupBy("counter").agg(F.sum("count").alias("count")).collect():
        frequency[row["counter"]] = row["count"]

    measured = summaries.where(F.col("n_shingles").isNotNull()).select("id", "n_shingles", "sum_a", "sum_b")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = measured.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    documents = saved(measured.join(classes, same, "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first")))

    prefixes = _prefixes(texts, kind, shingle_words, percent, frequency)
    several = saved(prefixes.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high")).where(F.col("low") < F.col("high")))
    firsts = documents.where(F.col("id") == F.col("first")).select("id", "n_shingles")
    repeated = saved(prefixes.join(several.select("gram"), "gram", "left_semi").join(firsts, "id"))
    shared = repeated.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high")).where(F.col("low") < F.col("high"))
    kept = repeated.join(shared.select("gram"), "gram", "left_semi")
    members = saved(kept.groupBy("id").agg(F.first("n_shingles").alias("n_shingles"), F.first("needs").alias("needs"), F.collect_set("gram").alias("prefix")))
    places = members.select("id", F.size("prefix").alias("weight"), F.explode("prefix").alias("gram"))
    sets = saved(_full_sets(texts.join(members.select("id"), "id", "left_semi"), kind, shingle_words))

    groups = components(_link_groups(places, members, sets, percent))
    return documents.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
