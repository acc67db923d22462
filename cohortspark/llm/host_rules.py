"""Quality rules judged per document and per host.

A document is measured on its own text first. Rule failures are then counted by host, each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to them, and hosts
that mostly fail take their remaining documents with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.words import (
    NON_SPACE,
    Words,
    byte_class,
    split_words,
    text_blocks,
    window_hashes,
    window_starts,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CONTINUATION = byte_class((0x80, 0xBF))
_NEWLINE = ord("\n")
_WINDOW = 5


def _repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (text, hash): whether it occurs more than once, and whether it did so before."""
    order = np.lexsort((hashes, texts))
    same = (texts[order][1:] == texts[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = same
    several = again.copy()
    several[order[:-1]] |= same
    return several, again


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(words.data == _NEWLINE)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.minimum(
        np.append(breaks, len(words.data))[np.searchsorted(breaks, starts)],
        words.offsets[np.searchsorted(words.offsets, starts, side="right")],
    )
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    texts = np.searchsorted(words.offsets, starts, side="right") - 1
    _, again = _repeated(texts, words.range_hashes(starts, ends))
    return np.bincount(texts[again], minlength=len(words.offsets) - 1)


def _repeated_words(words: Words) -> np.ndarray:
    """Words per text inside word windows that the text holds twice or more."""
    starts = window_starts(words, _WINDOW)
    texts = words.texts()
    several, _ = _repeated(texts[starts], window_hashes(words.hashes(), _WINDOW)[starts])
    covered = np.zeros(len(texts) + 1, dtype=np.int64)
    np.add.at(covered, starts[several], 1)
    np.add.at(covered, starts[several] + _WINDOW, -1)
    return np.bincount(texts[np.cumsum(covered[:-1]) > 0], minlength=len(words.offsets) - 1)


def measure_texts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id_col``, ``host`` and the measures of each whole text; a null text has no words.

    ``word_chars`` are characters inside words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines equal to an earlier line, ``n_repeat_words`` words inside five-word
    windows that occur twice or more.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                columns = (
                    words.counts,
                    words.per_text(NON_SPACE[words.data] & ~_CONTINUATION[words.data]),
                    words.per_text(_SYMBOLS[words.data]),
                    _repeated_lines(words),
                    _repeated_words(words),
                )
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                    names=[id_col, "host", *MEASURES],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES)
    return source.mapInArrow(measure, schema)


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str, max_failure_rate: float) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and whether the host passes.

    The beta prior matches mean and variance of the hosts' own rates, less the variance that chance
    gives the rates of hosts with few documents. When nothing is left of it, hosts fail alike; the prior
    then outweighs any host, and all get the common rate.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(failed_col).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("chance"))
    spread = F.col("mean") * (1 - F.col("mean"))
    alike = F.try_divide(F.try_divide("variance", spread) - F.col("chance"), 1 - F.col("chance"))  # share of the spread that lies between hosts
    weight = F.when(alike > 0, F.greatest(1 / alike - 1, F.lit(0.0)))
    shrunk = F.coalesce((F.col("failures") + weight * F.col("mean")) / (F.col("documents") + weight), F.col("mean"))
    return hosts.join(F.broadcast(prior)).select(
        "host", "documents", "failures", shrunk.alias("failure_rate"), (shrunk <= max_failure_rate).alias("host_passes")
    )


def apply_host_rules(measured: DataFrame, failed: F.Column, max_failure_rate: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, the host's ``failure_rate`` and ``kept`` to measured documents.

    ``failed`` is the rule on the measures of one document. A document is kept when it passes the
    rule and its host's shrunk failure rate is at most ``max_failure_rate``. Documents without a
    host are judged on their own text alone. An empty table gives an empty table.
    """
    judged = measured.withColumn("base_failed", F.coalesce(failed, F.lit(False)))
    hosts = host_verdicts(judged, "host", "base_failed", max_failure_rate)
    return judged.join(hosts.select("host", "failure_rate", "host_passes"), "host", "left").select(
        *judged.columns,
        "failure_rate",
        (~F.col("base_failed") & F.coalesce("host_passes", F.lit(True))).alias("kept"),
    )
