"""Token ids, ranked search and periodic runs against plain versions, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortspark.llm import byte_bpe
from cohortspark.llm.byte_bpe import decode_ids, encode_texts, find_pieces, read_ranks, split_pieces
from cohortspark.llm.lexical_search import rank_documents
from cohortspark.llm.periodic_runs import collapse_runs, runs_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "'s", "'re", "s", "t", "ll", " ", "  ", "\n", "\t", "1", "²", "é", "中", "😀", "!", "\x1c", "\x85", "́", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(seed: int, n: int) -> list:
    """Random texts with nulls, empty ones, copies and one very long one."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["The", "the", "É", "x-y", "42"]
    texts = [" ".join(pick.choices(words, k=pick.choice([0, 1, 5, 30, 80]))) for _ in range(n)]
    return [*texts, None, "", " \n ", texts[0], texts[0], " ".join(pick.choices(words, k=20_000))]


def _documents(spark, texts):
    """Rows with columns named like ones that operators use inside; one id is null, one is repeated."""
    ids = [None if i == 3 else 5 if i == 6 else i for i in range(len(texts))]
    return spark.createDataFrame([(i, text, "k", 1, 2) for i, text in zip(ids, texts)], "doc_id INT, text STRING, key STRING, ids INT, place INT").repartition(3)


def test_words_split_as_the_pattern_says(encoding, ranks):
    pick = random.Random(1)
    texts = ["".join(pick.choices(SIGNS, k=pick.randint(0, 25))) for _ in range(3000)]
    pieces, first = split_pieces(pa.array(texts))
    one = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    ids = [one.encode_ordinary(piece) for piece in pieces.to_pylist()]
    for text, begin, end in zip(texts, first, first[1:]):
        assert sum(ids[begin:end], []) == encoding.encode_ordinary(text), text


def test_shared_words_are_looked_up_for_many_blocks_at_once(monkeypatch):
    lookups, index_in = [], byte_bpe.pc.index_in
    monkeypatch.setattr(byte_bpe.pc, "index_in", lambda *a, **b: lookups.append(1) or index_in(*a, **b))
    texts = ["", "one two" * 100_000, None, "two", "two one " * 200_000, ""]
    words = pa.array([" two", "one", "two"])
    blocks = list(find_pieces(pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"]), words))
    assert len(blocks) > 1 and len(lookups) == 1
    assert sum(block.num_rows for block, *_ in blocks) == len(texts)
    for block, pieces, first, places in blocks:
        assert len(first) == block.num_rows + 1 and len(pieces) == len(places)
        known = {word: place for place, word in enumerate(words.to_pylist())}
        assert [known.get(piece, -1) for piece in pieces.to_pylist()] == places.tolist()


@pytest.mark.parametrize("shared", [0, 7, 1 << 19])
def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, encoding, ranks, shared):
    """Whether all words are sent to every task, some, or none."""
    texts = [*_texts(2, 30), "".join(SIGNS)]
    docs = _documents(spark, texts)
    rows = decode_ids(encode_texts(docs, ranks, max_shared_words=shared), ranks).collect()
    assert rows[0].asDict().keys() == {"doc_id", "key", "place", "ids", "decoded"}
    found = Counter((bytes(row["ids"]), bytes(row["decoded"])) for row in rows)
    ids = [encoding.encode_ordinary(text or "") for text in texts]
    assert found == Counter((struct.pack(f"<{len(i)}I", *i), (text or "").encode()) for i, text in zip(ids, texts))
    assert encode_texts(docs.limit(0), ranks, max_shared_words=shared).count() == 0


def _ranked(docs: list, items: dict, top: int) -> set:
    """(item, rank, id, score) of the best documents, every document scored in full."""
    bags = [(name, Counter(re.findall(r"[^\W_]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))) for name, text in docs]
    filled, total = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    found = set()
    for item, text in items.items():
        asked = Counter((text or "").lower().split())
        scores = []
        for name, bag in bags:
            length = 25 + 75 * sum(bag.values()) * filled // max(total, 1)
            score = 0
            for word, times in asked.items():
                holding = sum(word in other for _, other in bags)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))
                score += times * weight * (1_000_000_000 * bag[word] // (1000 * bag[word] + 8 * length))
            if score > 0:
                scores.append((-score, name is not None, name))
        found |= {(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("per_pass", [2, 5000])
def test_search_ranks_like_a_full_scan(spark, per_pass):
    """Copies give ties; items with unknown words, without words and with repeated words."""
    texts = _texts(4, 60)
    docs = _documents(spark, texts)
    items = {"a": "w1 w2 w2 w3", "b": "the w7 nowhere", "c": None, "d": "", "e": " ".join(f"w{i}" for i in range(30)), "f": "nowhere", "g": "42"}
    table = spark.createDataFrame([*items.items(), ("a", items["a"])], "item_id STRING, text STRING")
    rows = rank_documents(docs, table, top=4, queries_per_pass=per_pass).collect()
    assert {tuple(row) for row in rows} == _ranked([(row["doc_id"], row["text"]) for row in docs.collect()], items, 4)
    assert rank_documents(docs.limit(0), table).count() == rank_documents(docs, table.limit(0)).count() == 0


def _runs(words: list, least: int, periods: int) -> list:
    """Every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(least, periods * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_all_periods():
    pick = random.Random(5)
    for _ in range(800):
        words = pick.choices(range(pick.choice([1, 2, 3])), k=pick.randint(1, 30))
        words = words[:9] + (words[: pick.randint(1, 7)] * 20)[: pick.randint(0, 40)] + words[-5:]
        least, periods = pick.choice([(2, 2), (5, 2), (6, 3), (24, 3)])
        assert [tuple(run) for run in runs_of(np.array(words), least, periods).tolist()] == _runs(words, least, periods)


def test_collapsed_texts_keep_the_first_period(spark):
    pick = random.Random(6)
    phrase = [f"p{i}" for i in range(9)]
    texts = _texts(7, 20) + [" ".join(phrase * 5), "a  b\n" * 30 + "end", "x " * 24, "x " * 23, " ".join(["far", *phrase, *map(str, range(50)), *phrase, *phrase, *phrase])]
    texts += [" ".join(pick.choices("ab", k=200)) for _ in range(10)]
    rows = collapse_runs(_documents(spark, texts).withColumn("runs", F.lit(0))).collect()
    expected = []
    for text in texts:
        words = (text or "").split()
        runs = _runs(words, 24, 3) if len(words) < 5000 else []
        surplus = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((tuple(runs), " ".join(word for i, word in enumerate(words) if i not in surplus)))
    assert Counter((tuple(map(tuple, row["runs"])), row["collapsed"]) for row in rows) == Counter(expected)
    assert collapse_runs(_documents(spark, texts).limit(0)).count() == 0
