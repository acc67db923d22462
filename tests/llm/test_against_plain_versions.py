"""Corpus operators on generated rows against plain versions that compare everything with everything.

Texts, pages and ids are made up here: nulls, empty and very long texts, copies, ties and columns named
like those that operators add.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cohortspark.llm.chat import format_conversations, learned_text, read_turns
from cohortspark.llm.decontamination import find_overlaps
from cohortspark.llm.host_rules import apply_host_rules, measure_texts
from cohortspark.llm.html_text import main_text
from cohortspark.llm.line_dedup import repeated_lines
from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.ngram_join import near_duplicates
from cohortspark.llm.substring_dedup import remove_repeats
from cohortspark.llm.url_filter import filter_urls

PICK = random.Random(11)
WORDS = [f"word{i}" for i in range(400)]


def _changed(text: str, share: float) -> str:
    return " ".join(PICK.choice(WORDS) if PICK.random() < share else word for word in text.split(" "))


def _generated() -> list:
    base = [" ".join(PICK.choices(WORDS, k=PICK.choice([3, 14, 60, 150]))) for _ in range(25)]
    near = [_changed(PICK.choice(base), share) for share in (0, 0.01, 0.02, 0.05, 0.3) for _ in range(8)]
    joined = [f"{PICK.choice(base)}\n{PICK.choice(base)}" for _ in range(10)]
    loops = [" ".join(PICK.choices(WORDS[:3], k=40)) for _ in range(4)]
    return [*base, *near, *joined, *loops, None, "", " \t\n", "WORD1 word2", "word1 WORD2", " ".join(PICK.choices(WORDS, k=20_000))]


TEXTS = _generated()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, PICK.choice(["a", "b", "c", None]), 1, 2, "x") for i, text in enumerate(TEXTS)]
    kind = "doc_id BIGINT, text STRING, source STRING, copy INT, accepted INT, lines_removed STRING"
    return spark.createDataFrame(rows, kind).repartition(3).cache()


def test_groups_of_near_duplicates(docs):
    sets = []
    for text in TEXTS:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(TEXTS)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= 85 * (len(one) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates(docs, shingle_words=4, percent=85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(TEXTS))}


def test_passages_that_occurred_before(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        removed = set()
        for at in range(len(words) - 11):
            window = tuple(words[at : at + 12])
            if window in seen:
                removed.update(range(at, at + 12))
            seen.add(window)
        expected[i] = (len(removed), " ".join(word for at, word in enumerate(words) if at not in removed))
    assert {row["doc_id"]: (row["n_removed"], row["text"]) for row in remove_repeats(docs, span_words=12).collect()} == expected


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _spread_typos() -> list[tuple[int, str]]:
    """Random lines, and copies with as many typos as allowed or one more, as far apart as they can be: made up for the test."""
    rng, lines = random.Random(3), []
    for length in (45, 59, 60, 80, 119, 121, 199, 205, 280, 301):
        line = "".join(rng.choice("abcdefghij klmnopé") for _ in range(length))
        for more in (0, 1):
            typos, copy = length // 20 + more, list(line)
            for i in range(1, typos + 1):
                at = i * length // (typos + 1)
                copy[at] = rng.choice(("#", "", copy[at] + "#"))
            lines.append("".join(copy))
        lines.insert(0, line)
    return list(enumerate(lines))


def test_lines_with_typos_all_over(spark):
    lines = _spread_typos()
    near = {j for j, b in lines for i, a in lines[:j] if abs(len(a) - len(b)) <= 20 and _edits(a, b) <= max(len(a), len(b)) // 20}
    assert len(near) >= 10
    assert {row["doc_id"] for row in repeated_lines(spark.createDataFrame(lines, "doc_id INT, text STRING")).collect()} == near


def test_words_shared_with_benchmark_items(spark, docs):
    items = {"a": TEXTS[30], "b": "word5 word6", "c": None, "d": " ".join(TEXTS[24].split()[:40]), "e": "", "f": TEXTS[30]}
    windows = defaultdict(set)
    for item, text in items.items():
        words = re.findall(r"[0-9a-z]+", (text or "").lower())
        for at in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[at : at + 13])].add(item)
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = re.findall(r"[0-9a-z]+", (text or "").lower()), set(), set()
        for at in range(len(words)):
            for size in {len(window) for window in windows}:
                window = tuple(words[at : at + size])
                if len(window) == size and window in windows:
                    hit.update(range(at, at + size))
                    found |= windows[window]
        expected[i] = (len(words), len(hit), sorted(found))
    rows = find_overlaps(docs, spark.createDataFrame([*items.items()], "item_id STRING, text STRING")).collect()
    assert {row["doc_id"]: (row["n_words"], row["n_hit"], sorted(row["items"])) for row in rows} == expected


def test_measures_of_texts(docs):
    expected = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if times[window] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        expected[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    rows = measure_texts(docs).collect()
    assert {row["doc_id"]: (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) for row in rows} == expected


def test_hosts_that_fail_by_chance_lose_no_document(spark):
    """All hosts fail alike; small ones differ by chance only. One that always fails is another matter."""
    rows = [(3 * host + i, f"h{host}", PICK.random() < 0.3) for host in range(1000) for i in range(3)]
    measured = spark.createDataFrame(rows, "doc_id INT, host STRING, bad BOOLEAN")
    assert apply_host_rules(measured, F.col("bad")).where("kept = bad").count() == 0
    worse = spark.createDataFrame([(5000 + i, "bad", i > 2) for i in range(300)], measured.schema)
    assert {row["kept"] for row in apply_host_rules(measured.unionByName(worse), F.col("bad")).where("host = 'bad'").collect()} == {False}


def test_sources_get_their_share(docs):
    rows = mix_sources(docs, (3.0, 1.0, 2.0), 1.5, 2.0).collect()
    sizes = {i: len((text or "").split()) for i, text in enumerate(TEXTS)}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        by_source[row["source"]].append(row)
    for found in by_source.values():
        assert abs(sum(row["taken"] for row in found) - found[0]["target"]) <= max(row["size"] for row in found)


def test_addresses_by_the_longest_rule(spark):
    rules = [("allow", "com/"), ("block", "b.com/"), ("block", "a.b.com/x/"), ("allow", "b.com/x/y"), ("block", "com/x/y/z")]
    urls = [f"http://{host}{path}" for host in ("com", "b.com", "A.b.com", "c.a.b.com", "xb.com", "b.org", "") for path in ("", "/", "/x", "/x/", "/x/y", "/x/y/z?q", "#/x/")]
    urls += [None, "", "b.com/x/y"]
    rows = filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id INT, url STRING"), rules).collect()
    for row in rows:
        fitting = []
        for verdict, rule in rules:
            host, _, path = rule.partition("/")
            if (row["host"] == host or row["host"].endswith("." + host)) and row["path"].startswith("/" + path):
                fitting.append((host.count("."), len(path), rule, verdict))
        assert row["rule"] == (max(fitting)[2] if fitting else None), row
        assert not fitting or row["verdict"] == max(fitting)[3], row
    assert len(rows) == len(urls)


def test_conversations_read_back(spark):
    """Texts that hold control strings, given as such or in part."""
    marks = ["<|im_end|>", "<|im_start|>", "<|", "|>", "<", "\\", "\n", "assistant", "user", "a", ""]
    turns = {c: [(PICK.choice(["user", "assistant"]), "".join(PICK.choices(marks, k=PICK.randint(0, 6)))) for _ in range(PICK.randint(1, 5))] for c in range(80)}
    rows = [(c, t, role, text or None) for c, said in turns.items() for t, (role, text) in enumerate(said)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING"))
    for row in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect():
        assert [tuple(turn) for turn in row["turns"]] == turns[row["conv_id"]]
        assert row["learned"] == "".join(text for role, text in turns[row["conv_id"]] if role == "assistant")


PARAGRAPH = "<p>" + "The river rose for three days and the town waited by the old bridge. " * 4 + "</p>"
ARTICLE = f"<h1>Title</h1>{PARAGRAPH}{PARAGRAPH}"


@pytest.mark.parametrize("name", ["comment-list", "user-comments", "related-posts", "share-buttons", "notice", "cookie-banner", "ad-slot", "sponsored-content"])
def test_blocks_apart_from_the_article_go(name):
    said = "<p>I was there and saw all of it myself.</p>" * (30 if "comment" in name else 1)
    block = f'<div class="{name}">{said}<a href="x">more</a></div>'
    for page in (f"<article>{ARTICLE}{block}</article>", f"<div><div>{ARTICLE}</div>{block}</div>"):
        assert main_text(f"<body>{page}</body>") == main_text(f"<body><article>{ARTICLE}</article></body>")


def test_parts_of_the_article_with_like_names_stay():
    for part in ('<div class="entry-header"><h1>Title</h1></div>', "<header><h1>Title</h1></header>", f'<h1>Title</h1><section id="related-work"><h2>Related</h2>{PARAGRAPH}</section>'):
        text = main_text(f"<body><article>{part}{PARAGRAPH}{PARAGRAPH}</article></body>")
        assert text.startswith("Title") and text.count("river") == part.count("river") + 8
    assert "Logo" not in main_text(f"<body><div><header><h1>Logo</h1></header><div>{ARTICLE}</div></div></body>")
    assert main_text("<body>" + "<div>" * 20_000 + "</span>" * 20_000 + "deep") == "deep"
