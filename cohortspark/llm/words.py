"""Words, word hashes and word-window hashes of a column of texts, computed on whole Arrow buffers.

Texts are handled as UTF-8 bytes: every separator is ASCII, so no byte of a longer character can be
taken for one. A hash is a polynomial over bytes (or word hashes) modulo 2**64; differences of
running sums give the hash of any range, which makes a window as cheap as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Work arrays take about 80 bytes per byte of text, so this bounds a Python worker's memory.
BLOCK_BYTES = 1 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    order = np.arange(256, dtype=np.uint64)
    if fold_case:
        order[ord("A") : ord("Z") + 1] += np.uint64(32)
    return _mix((order + np.uint64(1)) * _BYTE_BASE)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; tables of ordinary blocks are kept for the next block."""
    table = _power_tables.get(int(base), np.empty(0, np.uint64))
    if len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2)), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) < 4 * BLOCK_BYTES:
            _power_tables[int(base)] = table
    return table[:n]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in ``ranges`` (both ends included)."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def text_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``block_bytes`` of text; a longer text gets a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // block_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of a block of texts. ``first[i]`` to ``first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Hash of the bytes from each start to its end, the length included."""
        powers = _powers(_BYTE_BASE, len(self.data))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values(fold_case)[self.data] * powers, dtype=np.uint64)))
        back = _powers(_inverse(_BYTE_BASE), len(self.data) + 1)
        return _mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends, fold_case)


def split_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """The maximal runs of ``is_word`` bytes of every text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    some = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][some]] = inside[offsets[:-1][some]]
    stops[offsets[1:][some] - 1] = inside[offsets[1:][some] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the run of words from each start to its end; ``seed`` picks another hash function."""
    values = _mix(hashes + np.uint64(seed)) if seed else hashes
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_WORD_BASE, len(hashes)), dtype=np.uint64)))
    back = _powers(_inverse(_WORD_BASE), len(hashes) + 1)
    return _mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; callers drop runs that cross texts."""
    starts = np.arange(max(len(hashes) - size + 1, 0))
    return run_hashes(hashes, starts, starts + size, seed)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions of the words that start a window of ``size`` words within their text."""
    starts = np.arange(max(len(words.starts) - size + 1, 0))
    last = np.repeat(words.first[1:], words.counts)[: len(starts)]
    return starts[starts + size <= last]


def join_words(words: Words, kept: np.ndarray) -> list[str]:
    """Kept words of each text with one space between them."""
    texts = []
    for first, end in zip(words.first[:-1], words.first[1:]):
        places = np.arange(first, end)[kept[first:end]]
        if not len(places):
            texts.append("")
            continue
        low = words.starts[first]
        data = words.data[low : words.ends[end - 1] + 1].copy()
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[words.starts[places] - low] += 1
        inside[words.ends[places] - low] -= 1
        chosen = np.cumsum(inside[:-1]) > 0
        gaps = words.ends[places[:-1]] - low
        data[gaps], chosen[gaps[gaps < len(data)]] = 0x20, True
        texts.append(data[chosen[: len(data)]].tobytes().decode())
    return texts
