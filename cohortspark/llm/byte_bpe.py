"""Byte-level BPE encoding of a corpus, with every distinct word encoded once, and its decoding.

A text is cut into words by the usual split pattern, and BPE never merges across words. So all
distinct words of the corpus are gathered and encoded first. The most frequent ones, a table of bounded
size, go to every task; all others are joined back by word, with their places in the text, and each
text is then put together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved
from cohortspark.llm.words import text_blocks

#: Words at most that are sent to every task.
MAX_SHARED_WORDS = 1 << 20
#: Bytes of text whose words are looked up together: each lookup first builds a table of all shared words.
LOOKUP_BYTES = 1 << 23
#: Word counts are compared in steps of an eighth of a power of two.
_STEPS = 8

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Endings that are words of their own when a word starts with their apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    points = np.r_[0:0xD800, 0xE000:0x110000]
    characters = "".join(map(chr, points))
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, characters):
            kinds[points[found.start() : found.end()]] = kind
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code point of every character of UTF-8 text."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    for low, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        some = np.flatnonzero((points >= low) & (points < (0xE0, 0xF0, 0x100)[size - 2]) & (data[at] >= low))
        value = points[some] & (0x7F >> size)
        for further in range(1, size):
            value = (value << 6) | (data[at[some] + further] & 0x3F)
        points[some] = -value  # negative, so that it isn't taken for a first byte again
    return at, np.abs(points)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, which leave no byte out, and the first word of every text.

    A word is a run of letters, of numbers or of other signs, with the blank before it; white space
    between words is one word, but for that blank; 's, 't, 're, 've, 'm, 'll and 'd are words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at, points = _code_points(data)
    kind = _kinds()[points]
    first = np.zeros(len(at) + 1, dtype=bool)  # of a text
    first[np.searchsorted(at, offsets)] = True
    change = np.ones(len(at), dtype=bool)
    change[1:] = (kind[1:] != kind[:-1]) | first[1:-1]
    starts = change.copy()
    after_space = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~first[1:-1]) + 1
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == 0x20]] = False
    quotes = np.flatnonzero(starts & (points == ord("'")))
    for ending in _ENDINGS:
        found = quotes[quotes + len(ending) < len(at)]
        for place, letter in enumerate(ending, 1):
            found = found[(points[found + place] == ord(letter)) & ~first[found + place]]
        starts[found + 1] = False
        follow = found + 1 + len(ending)
        starts[follow[follow < len(at)]] = True
        quotes = np.setdiff1d(quotes, found, assume_unique=True)
    begins = at[starts]
    bounds = np.append(begins, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(begins, offsets)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.chunked_array([split_pieces(block.column("text"))[0] for block in text_blocks(batch, "text")], pa.string())
            found = pieces.value_counts()
            found = found.take(pc.sort_indices(found.field("values")))  # similar words side by side take less room
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "times"])

    return texts.mapInArrow(count, "word string, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def find_pieces(batch: pa.RecordBatch, words: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Blocks of the batch, each with the words of its ``text``, the first of every text, and their places in ``words`` or -1."""
    for part in text_blocks(batch, "text", LOOKUP_BYTES):
        blocks = [(block, *split_pieces(block.column("text"))) for block in text_blocks(part, "text")]
        places = pc.index_in(pa.chunked_array([pieces for _, pieces, _ in blocks], pa.string()), value_set=words)
        places = places.fill_null(-1).to_numpy()
        pa.default_memory_pool().release_unused()  # the table that was built for this lookup
        ends = np.cumsum([len(pieces) for _, pieces, _ in blocks])
        for (block, pieces, first), found in zip(blocks, np.split(places, ends[:-1])):
            yield block, pieces, first, found


def _encoded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``words`` with ``ids``, their tokens as packed 32-bit integers."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            ids = [np.array(encoding.encode_ordinary(word), dtype="<u4").tobytes() for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    return words.mapInArrow(encode, "word string, times bigint, ids binary")


def _frequent(words: DataFrame, most: int) -> pa.Table:
    """The most frequent words and their ids, in that order: ``most`` at the most."""
    step = F.floor(F.log2("times") * _STEPS)
    left, lowest = most, None
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    chosen = words.where(step >= lowest) if lowest is not None else words.limit(0)
    return chosen.toArrow().sort_by([("times", "descending"), ("word", "ascending")]).select(["word", "ids"]).combine_chunks()


def _pack(codes: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The codes of every text, compressed: first the low bytes of all, then the next ones, and so on."""
    codec, parts = pa.Codec("zstd"), codes.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [codec.compress(parts[a:b].T.tobytes(), asbytes=True) if b > a else b"" for a, b in zip(cuts[:-1], cuts[1:])]


def _unpack(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    codec = pa.Codec("zstd")
    parts = [np.frombuffer(codec.decompress(p.as_py(), int(n) * 4), np.uint8).reshape(4, -1).T for p, n in zip(packed, sizes) if n]
    return np.ascontiguousarray(np.concatenate(parts)).view("<u4").reshape(-1) if parts else np.empty(0, np.uint32)


def _joined(parts: pa.Array, picks: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The binary ``parts`` at ``picks``, strung together between every two ``cuts``."""
    taken = parts.take(pa.array(picks)).cast(pa.large_binary())
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[cuts] if len(picks) else np.zeros(len(cuts), dtype=np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends), data]).cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", max_shared_words: int = MAX_SHARED_WORDS) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole text as packed little-endian 32-bit integers.

    The ids are those of ``tiktoken`` without special tokens. ``text_col`` is left out, and an earlier
    ``ids`` is replaced; all other columns and all rows stay, repeated ones too. A null text is empty
    and has no tokens. At most ``max_shared_words`` words are sent to every task.
    """
    rest = [f for f in docs.schema.fields if f.name not in (text_col, "ids")]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"))
    words = saved(_encoded_words(_word_counts(texts), ranks))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(words, max_shared_words))

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pieces, first, places in find_pieces(batch, frequent.value.column("word").combine_chunks()):
                at = np.flatnonzero(places < 0)
                owner = np.searchsorted(first, at, side="right") - 1
                place = (at - first[owner]).astype(">u4")  # high bytes first, so that bytes sort like numbers
                columns = [block.column(k).take(pa.array(owner)) for k in ("key", "check")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([*map(bytes, place.view("V4"))], pa.binary()), pieces.take(pa.array(at))], names=["key", "check", "place", "word"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, first, places in find_pieces(batch, frequent.value.column("word").combine_chunks()):
                codes = (places + 1).astype(np.uint32)
                sizes = pa.array(np.diff(first), pa.int32())
                yield pa.RecordBatch.from_arrays([*block.columns[1:], sizes, pa.array(_pack(codes, first), pa.binary())], names=[*block.schema.names[1:], "size", "codes"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = frequent.value.column("ids").combine_chunks()
        for batch in batches:
            for block in text_blocks(batch, "codes", 1 << 19):
                sizes = block.column("size").to_numpy()
                codes = _unpack(block.column("codes"), sizes).astype(np.int64) - 1
                others = block.column("others").flatten()
                codes[codes < 0] = len(shared) + np.arange(len(others))
                ids = _joined(pa.concat_arrays([shared, others]), codes, np.concatenate(([0], np.cumsum(sizes))))
                yield pa.RecordBatch.from_arrays([*block.columns[: len(rest)], ids], names=[*[f.name for f in rest], "ids"])
                pa.default_memory_pool().release_unused()

    keyed = [F.xxhash64(text).alias("key"), F.hash(text).alias("check")]
    rare = docs.select(text.alias("text"), *keyed).mapInArrow(list_rare, "key bigint, check int, place binary, word string")
    others = (
        rare.join(words.select("word", "ids"), "word")
        .groupBy("key", "check")
        .agg(F.sort_array(F.collect_set(F.concat("place", "ids"))).alias("others"))  # copies of a text list the same
        .select(F.col("key").alias("__key"), F.col("check").alias("__check"), F.transform("others", lambda other: F.substring(other, 5, 1 << 30)).alias("__others"))
    )
    names = [f"column_{i}" for i in range(len(rest))]
    kinds = [f.dataType.simpleString() for f in rest]
    coded = docs.select(text.alias("text"), *[F.col(f"`{f.name}`").alias(n) for f, n in zip(rest, names)], *keyed).mapInArrow(
        code, ", ".join([*[f"{n} {k}" for n, k in zip(names, kinds)], "key bigint, check int, size int, codes binary"])
    )
    together = coded.join(others, (F.col("key") == F.col("__key")) & (F.col("check") == F.col("__check")), "left")
    return together.select(*names, "size", "codes", F.coalesce("__others", F.array().cast("array<binary>")).alias("others")).mapInArrow(
        assemble, ", ".join([*[f"`{f.name}` {k}" for f, k in zip(rest, kinds)], "ids binary"])
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the packed tokens in ``ids_col`` stand for.

    Every token is looked up in the token table, whose size is that of the vocabulary. No tokens give
    no bytes, null gives null; an earlier ``decoded`` is replaced.
    """
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    rest = [f for f in encoded.schema.fields if f.name != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            for block in text_blocks(batch, ids_col):
                packed = block.column(ids_col)
                sizes = pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False) // 4
                ids = np.frombuffer(b"".join(p.as_py() for p in packed if p.is_valid), dtype="<u4")
                texts = _joined(tokens, ids.astype(np.int64), np.concatenate(([0], np.cumsum(sizes))))
                yield pa.RecordBatch.from_arrays([*block.columns, pc.if_else(packed.is_valid(), texts, None)], names=[*block.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return encoded.select([f"`{f.name}`" for f in rest]).mapInArrow(decode, f"{kinds}, decoded binary")
