"""Passages that repeat one phrase over and over, found exactly in every text.

A run is a stretch of words with a period that no neighbouring word extends. Every run contains a
Lyndon root: a phrase of the length of its period that is smaller than all its rotations, in one of two
word orders, and that is the longest Lyndon phrase starting at its place. So there are two candidates
per word. Each is extended to both sides by common extensions of two suffixes, which are lowest common
ancestors in suffix trees of the text and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.words import NON_SPACE, Words, join_words, split_words, text_blocks, window_hashes, window_starts


@dataclass(slots=True)
class SuffixTree:
    """Nodes by number, 0 the root. A leaf has no children; its ``link`` is the start of its suffix."""

    children: list[dict[int, int] | None]
    begin: list[int]
    end: list[int]
    link: list[int]


def suffix_tree(words: list[int]) -> SuffixTree:
    """Ukkonen's tree of ``words``, in one pass from left to right. The last word must occur once."""
    children, begin, end, link = [{}], [0], [0], [0]
    node = edge = length = waiting = 0
    size = len(words)
    for at, word in enumerate(words):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            branch = children[node]
            child = branch.get(words[edge])
            if child is None:
                branch[words[edge]] = len(begin)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = begin[child]
                span = end[child] - first
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if words[first + length] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(begin)
                branch[words[edge]] = split
                begin[child] = first + length
                children.append({words[first + length]: child, word: split + 1})
                begin.append(first)
                end.append(first + length)
                link.append(0)
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            children.append(None)
            begin.append(at)
            end.append(size)
            link.append(at - waiting + 1)
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return SuffixTree(children, begin, end, link)


class CommonExtensions:
    """How many words two suffixes share, in constant time, from an Euler tour of their suffix tree.

    The lowest common ancestor of two leaves is the shallowest node that the tour passes between them.
    Of the tour, only that node is kept for every two leaves that follow each other.
    """

    def __init__(self, words: list[int]):
        tree = suffix_tree(words)
        children, begin, end, link = tree.children, tree.begin, tree.end, tree.link
        suffixes, between = [], []
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, lowest = waiting.pop()
            branch = children[node]
            if branch is None:
                suffixes.append(link[node])
                between.append(lowest)
                continue
            depth += end[node] - begin[node]
            order = sorted(branch, reverse=True)
            waiting += [(branch[word], depth, depth) for word in order[:-1]]
            waiting.append((branch[order[-1]], depth, lowest))
        self.rank = np.empty(len(words), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(words))
        self._lowest = [np.array(between, dtype=np.int32)]
        width = 1
        while 2 * width <= len(words):
            self._lowest.append(np.minimum(self._lowest[-1][:-width], self._lowest[-1][width:]))
            width *= 2

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the different suffixes at ``a`` and ``b`` start with in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for n in np.unique(level):
            some = np.flatnonzero(level == n)
            found[some] = np.minimum(self._lowest[n][low[some]], self._lowest[n][high[some] + 1 - (1 << n)])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For every suffix, the next one that is smaller: where its longest Lyndon phrase ends."""
    found = [0] * len(rank)
    for at in range(len(rank) - 1, -1, -1):
        after = at + 1
        while after < len(rank) and rank[after] > rank[at]:
            after = found[after]
        found[at] = after
    return found


def runs_of(words: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """(start, length, period) of every run of at least ``min_words`` words and ``min_periods`` periods."""
    size = len(words)
    codes = np.unique(words, return_inverse=True)[1] + 1
    ahead, back = CommonExtensions([*codes.tolist(), 0]), CommonExtensions([*codes[::-1].tolist(), 0])
    rank = ahead.rank[:-1]
    ends = np.array([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    starts = np.tile(np.arange(size), 2)
    period = ends.reshape(-1) - starts
    short = period * min_periods <= size
    starts, period = starts[short], period[short]
    first = starts - back.shared(size - starts, size - starts - period)
    length = starts + period + ahead.shared(starts, starts + period) - first
    found = np.column_stack((first, length, period))[length >= np.maximum(min_words, min_periods * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)  # the smallest period of a stretch comes first
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(words: Words, hashes: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of stretches outside which no text has a run.

    A run repeats all its words but for the last period, so it is covered by phrases that come again
    soon after: within the length of the stretch divided by ``min_periods``.
    """
    size = min_words - min_words // min_periods
    starts = window_starts(words, size)
    texts = words.texts()[starts]
    phrases = window_hashes(hashes, size)[starts]
    order = np.lexsort((phrases, texts))
    again = np.flatnonzero((phrases[order][1:] == phrases[order][:-1]) & (texts[order][1:] == texts[order][:-1]))
    first, second = starts[order[again]], starts[order[again + 1]]
    by_place = np.argsort(first)
    first, second = first[by_place], second[by_place]
    while len(first):
        ends = np.maximum.accumulate(second + size)
        new = np.append(True, first[1:] >= ends[:-1])
        begin, end = first[new], ends[np.append(np.flatnonzero(new)[1:], len(first)) - 1]
        length = (end - begin)[np.cumsum(new) - 1]
        possible = (length >= min_words) & ((second - first) * min_periods <= length)
        if possible.all():
            return begin, end
        first, second = first[possible], second[possible]
    return first, second


def _surplus(runs: np.ndarray, size: int) -> np.ndarray:
    """Whether each word stands in a run after its first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """``docs`` with ``runs``, a list of (start, length, period), and ``collapsed``, the text without them.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of words with
    the smallest period ``period`` that no neighbouring word extends, of at least ``min_words`` words
    and ``min_periods`` periods; runs may overlap and are listed by start, then period. ``collapsed``
    keeps the first period of every run, with one space between words. A null text has no words, no
    runs and an empty ``collapsed``. All rows and other columns stay; earlier ones of these two names
    are replaced.
    """
    if min_periods < 2 or min_words < min_periods:
        raise ValueError("a run has at least two periods and a word in each")
    added = ("runs", "collapsed")
    rest = [f for f in docs.schema.fields if f.name not in added]
    names = ["text", *[f"column_{i}" for i in range(len(rest))]]
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(block.column("text"), NON_SPACE)
                hashes = words.hashes()
                found = [np.empty((0, 3), dtype=np.int64)]
                for begin, end in zip(*_stretches(words, hashes, min_words, min_periods)):
                    found.append(runs_of(hashes[begin:end], min_words, min_periods) + (begin, 0, 0))
                runs = np.concatenate(found)
                kept = ~_surplus(runs, len(hashes))
                offsets = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
                runs[:, 0] -= np.repeat(words.first[:-1], np.diff(offsets))
                parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(run_type.value_type))
                columns = [*block.columns[1:], pa.ListArray.from_arrays(pa.array(offsets), parts), pa.array(join_words(words, kept), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in rest], *added])

    source = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), *[F.col(f"`{f.name}`").alias(n) for f, n in zip(rest, names[1:])])
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    return source.mapInArrow(collapse, ", ".join([*kinds, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"]))
