"""Mixing text sources to target weights with balanced sampling (the cube method).

Every document gets the same expected number of copies as its source. Whole copies are certain; the
fraction left is an inclusion probability. The cube method then moves the probabilities of a few
documents at a time to 0 or 1 along directions that change neither the expected number of words nor
the number of documents, so the sample meets both totals instead of meeting them on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved
from cohortspark.llm.words import NON_SPACE, split_words, text_blocks

#: Documents that one task balances together.
GROUP_DOCUMENTS = 5_000
#: Documents of each source that the flight phase leaves to the landing phase, besides its own rest.
LANDING_DOCUMENTS = 12
_DONE = 1e-9


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id_col``, ``source`` and ``size``, the words of each whole text (0 for null)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                counts = pa.array(split_words(block.column("text"), NON_SPACE).counts, pa.int64())
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("source"), counts], names=[id_col, "source", "size"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(count, f"`{id_col}` {kind}, source string, size bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, max_repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words to take from each source.

    Sources in the order of their names, null last, weigh ``weights``, repeating, and share
    ``volume`` times all words. No source gives more than ``max_repeats`` times its size; what it
    cannot give is shared among the others by weight. Works on one row per source.
    """
    if not 0 <= volume <= max_repeats:
        raise ValueError("the volume must lie between 0 and max_repeats")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(volume)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / sharing)
    level = F.max(F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(F.col("weight") * level, F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def _balance(chance: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The flight phase: probabilities moved to 0 or 1 until two documents at most are undecided.

    Three documents leave one direction in which neither their words nor their number changes.
    """
    chance = chance.copy()
    uniform = draw.random(len(chance) + 1)
    active: list[int] = []
    steps = 0
    for new in range(len(chance)):
        active.append(new)
        while len(active) == 3:
            a, b, c = (float(size[i]) for i in active)
            direction = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
            moves = [(i, u) for i, u in zip(active, direction) if u]
            up = min((1 - chance[i]) / u if u > 0 else chance[i] / -u for i, u in moves)
            down = min(chance[i] / u if u > 0 else (1 - chance[i]) / -u for i, u in moves)
            step = up if uniform[steps] * (up + down) < down else -down
            steps += 1
            for i, u in moves:
                moved = chance[i] + step * u
                chance[i] = 0.0 if moved < _DONE else 1.0 if moved > 1 - _DONE else moved
            active = [i for i in active if 0.0 < chance[i] < 1.0]
    return chance


def _land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The landing phase: of all ways to settle a few documents, the one closest to the expected
    words, and then to the expected number of documents."""
    ways = (np.arange(1 << len(chance))[:, None] >> np.arange(len(chance))) & 1
    words, documents = np.abs(ways @ size - chance @ size), np.abs(ways.sum(axis=1) - chance.sum())
    return ways[np.lexsort((documents, words))[0]].astype(float)


def balanced_sample(units: DataFrame, id_col: str, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Draw documents with probability ``chance``, balancing words and documents of each source.

    ``units`` holds ``id_col``, ``source``, ``size`` and ``chance``; the result adds ``drawn`` (0 or
    1). Sources are cut into groups of about ``group_documents`` by a hash of the id. What a group
    cannot settle, two documents at most, goes on to the next pass, until one group is left per
    source; there a small landing problem settles the rest.
    The draw depends on the rows alone, so it can be repeated. Repeated ids are documents of their
    own.
    """
    undecided, decided, seed = units, None, 0
    while True:
        counts = undecided.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count(F.lit(1)) / group_documents).alias("groups"))
        grouped = (
            undecided.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("part", F.pmod(F.xxhash64(id_col, F.lit(seed)), "groups"))
            .withColumn(id_col, F.col(id_col).cast("string"))  # pandas turns whole numbers with nulls into floats
            .drop("of")
        )

        def settle(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values([id_col, "size"], kind="stable", ignore_index=True)
            draw = np.random.default_rng([seed, int(frame["part"][0]), len(frame), int(frame["size"].sum())])
            order = draw.permutation(len(frame))
            chance, size = frame["chance"].to_numpy()[order], frame["size"].to_numpy()[order]
            last = frame["groups"][0] == 1
            flying = max(len(frame) - LANDING_DOCUMENTS, 0) if last else len(frame)
            chance = np.concatenate((_balance(chance[:flying], size[:flying], draw), chance[flying:]))
            if last:
                open_ = (chance > 0.0) & (chance < 1.0)
                chance[open_] = _land(chance[open_], size[open_])
            chance = chance[np.argsort(order)]
            return frame.drop(columns=["groups", "part"]).assign(chance=chance)

        passed = saved(grouped.groupBy("source", "part").applyInPandas(settle, grouped.drop("groups", "part").schema))
        settled = F.col("chance").isin(0.0, 1.0)
        done = passed.where(settled).withColumn("drawn", F.col("chance").cast("int")).drop("chance")
        decided = done if decided is None else decided.unionByName(done)
        undecided = passed.where(~settled)
        if undecided.isEmpty():
            return decided.withColumn(id_col, F.col(id_col).cast(units.schema[id_col].dataType))
        seed += 1


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    volume: float = 1.0,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often to take each document so that the sources meet their target weights.

    One row per document: ``id_col``, ``source``, ``size``, ``source_size``, ``target`` (both of the
    source), ``copies`` and ``taken``, the words taken with repeats. Documents without words count 0.
    A source without words is left as it is: one copy of each document. Without documents the
    result is empty.
    """
    sizes = saved(document_sizes(docs, id_col, source_col, text_col))
    targets = source_targets(sizes, weights, volume, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = saved(
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(*sizes.columns, "source_size", "target", share.alias("copies_expected"))
        .withColumn("copies", F.floor(F.col("copies_expected") + _DONE))
        .withColumn("chance", F.greatest(F.col("copies_expected") - F.col("copies"), F.lit(0.0)))
        .drop("copies_expected")
    )
    certain = planned.where(F.col("chance") <= _DONE).drop("chance")
    drawn = balanced_sample(planned.where(F.col("chance") > _DONE), id_col)
    result = certain.withColumn("drawn", F.lit(0)).unionByName(drawn)
    return result.select(
        id_col,
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.col("drawn")).alias("copies"),
        ((F.col("copies") + F.col("drawn")) * F.col("size")).alias("taken"),
    )
