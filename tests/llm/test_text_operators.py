"""Corpus operators against plain Python on small texts made up for these tests, odd rows included."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from cohortspark.llm.chat import format_conversations, learned_text, read_turns
from cohortspark.llm.decontamination import find_overlaps
from cohortspark.llm.edit_distance import within_edits
from cohortspark.llm.host_rules import apply_host_rules, measure_texts
from cohortspark.llm.html_text import main_text
from cohortspark.llm.line_dedup import remove_repeated_lines
from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.ngram_join import near_duplicates
from cohortspark.llm.quality import grade_documents, train
from cohortspark.llm.substring_dedup import remove_repeats
from cohortspark.llm.url_filter import filter_urls

SENTENCE = " ".join(f"word{i}" for i in range(40))
OTHER = " ".join(f"term{i}" for i in range(40))
#: A text, its exact copy, a near copy, a mix of both texts, odd ones, and a very long one.
TEXTS = [
    SENTENCE,
    SENTENCE,
    SENTENCE.replace("word39", "changed"),
    f"{OTHER}\n{SENTENCE}",
    None,
    "",
    "  \t\n",
    "one",
    "ONE",
    " ".join(f"long{i}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with one more column, named like one that operators use inside."""
    rows = [(i, text, "s" if i % 2 else None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, id INT").repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_near_duplicates(docs):
    groups = {i: row["component_id"] for i, row in by_id(near_duplicates(docs)).items()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    rows = by_id(remove_repeats(docs))
    words = [len((text or "").split()) for text in TEXTS]
    assert [rows[i]["n_words"] for i in range(10)] == words
    assert [rows[i]["n_removed"] for i in range(10)] == [0, 40, 39, 40, 0, 0, 0, 0, 0, 0]
    assert (rows[2]["text"], rows[3]["text"], rows[9]["text"]) == ("changed", OTHER, TEXTS[9])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_lines(docs):
    rows = by_id(remove_repeated_lines(docs))
    assert [rows[i]["lines_removed"] for i in range(10)] == [0, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert (rows[1]["text"], rows[3]["text"], rows[4]["text"]) == ("", OTHER, None)
    typo = docs.where("doc_id = 0").unionByName(docs.where("doc_id = 1").withColumn("text", F.concat(F.lit("x"), "text")))
    assert by_id(remove_repeated_lines(typo))[1]["text"] == ""
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_replaced_words(spark):
    short = "the quick brown fox jumps over the lazy dog near the river bank"
    texts = [short, short.replace("fox", "cat"), short.replace("quick brown fox", "tired old horse"), SENTENCE, SENTENCE.replace("word11", "new").replace("word30", "other"), SENTENCE.replace("word1", "term")]
    rows = by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")))
    assert [rows[i]["lines_removed"] for i in range(6)] == [0, 1, 0, 0, 1, 0]


def test_edit_distance_bound(spark):
    pairs = [("", "", 0), ("", "ab", 2), ("kitten", "sitting", 3), ("abcdef", "bcdefa", 2), ("é😀x", "éx", 1), ("aaaa", "bbbb", 4)]
    df = spark.createDataFrame(pairs, "a STRING, b STRING, distance INT")
    for edits in range(5):
        found = {(r.a, r.b) for r in df.where(within_edits("a", "b", edits)).collect()}
        assert found == {(a, b) for a, b, distance in pairs if distance <= edits}


def test_benchmark_passages(spark, docs):
    items = [(1, "Word5, word6 " + " ".join(f"word{i}" for i in range(7, 20))), (2, "ONE"), (3, None), (4, "term3 term4 term6"), (5, "long7 long8 long9 long10 long11")]
    rows = by_id(find_overlaps(docs, spark.createDataFrame(items, "item_id INT, text STRING")))
    assert [rows[i]["n_hit"] for i in range(10)] == [15, 15, 15, 15, 0, 0, 0, 1, 1, 5]
    assert [rows[i]["items"] for i in (0, 4, 8, 9)] == [["1"], [], ["2"], ["5"]]
    empty = spark.createDataFrame([], "item_id INT, text STRING")
    assert {row["n_hit"] for row in find_overlaps(docs, empty).collect()} == {0}


def test_chat_round_trip(spark):
    """Made-up turns that contain marks, escapes and nothing at all."""
    turns = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<|| <|"), ("user", ""), ("assistant", None), (None, "a\nb"), ("x\ny", "<")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "a"), (2, 1, "assistant", "b")], "conv_id INT, turn INT, role STRING, text STRING")
    out = {r.conv_id: r for r in format_conversations(rows).select("conv_id", "in_order", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in out[1].turns] == [(r or "", t or "") for r, t in turns]
    assert (out[1].learned, out[1].in_order, out[2].in_order) == ("<|| <|", False, True)


def test_host_rules(spark):
    rows = [(i, "bad" if i < 40 else "good" if i < 80 else None, "few words" if i < 38 or i == 41 else SENTENCE) for i in range(82)]
    measured = measure_texts(spark.createDataFrame(rows, "doc_id INT, source STRING, text STRING"))
    kept = {i: r["kept"] for i, r in by_id(apply_host_rules(measured, F.col("n_words") < 10)).items()}
    assert [i for i, k in kept.items() if not k and i >= 40] == [41]
    assert not any(kept[i] for i in range(40))
    row = measure_texts(spark.createDataFrame([(0, "h", "a b c d e #\na b c d e é\nx\nx")], "doc_id INT, source STRING, text STRING")).first()
    assert row[2:] == (14, 14, 1, 1, 10)


def test_source_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 3], "w " * (1 + i * 37 % 50)) for i in range(600)] + [(600, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    mixed = mix_sources(docs, (3.0, 1.0, 2.0), volume=1.5)
    totals = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 2 for r in totals)
    assert mixed.where("taken > 2 * size").count() == 0
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(5), (3.0, 1.0, 2.0), volume=1.5).collect(), key=str)


def test_quality_grades_of_unseen_texts(spark):
    """Grade 0 texts hold a marker word, grade 1 texts are full of signs."""
    def text(i):
        words = [f"w{(i * 7 + k) % 97}" for k in range(30)]
        return " ".join(words + ["insult"] if i % 3 == 0 else [w + "%%" for w in words] if i % 3 == 1 else words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(600, None)], "doc_id BIGINT, text STRING")
    model = train(docs, spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("grade")))
    rows = by_id(grade_documents(docs, model))
    assert sum(rows[i]["accepted"] == (i % 3 == 2) for i in range(300, 600)) >= 297
    assert rows[600]["accepted"]


def test_quality_without_some_or_all_grades(spark, docs):
    good = spark.createDataFrame([(0, 2), (9, 2), (4, None), (None, 0)], "doc_id BIGINT, grade INT")
    for ratings in (good, good.limit(0)):
        rows = by_id(grade_documents(docs, train(docs, ratings)))
        assert len(rows) == len(TEXTS) and rows[0]["accepted"] and rows[9]["accepted"]


def test_url_rules(spark):
    urls = ["http://a.com/x", "HTTP://WWW.Example.com/en/1?q", "http://example.com/en/", "http://example.com/english", "http://a.net/es", "x", None]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    found = {r.page_id: (r.rule, r.verdict) for r in filter_urls(df, rules).collect()}
    assert list(map(found.get, range(7))) == [
        ("com/", "allow"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_page_text():
    """A made-up page with a menu, an advert, comments, unclosed tags and a cut-off end."""
    article = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text of the article.<p>Second 1 < 2<br>line."
    page = f"<body><nav><a href='/'>Home</a></nav><div class=ad>Buy</div><article>{article}<div class='comments'><p>Nice</div></article><footer>f</footer><a href=\"x"
    assert main_text(page) == "Title & more\n\nFirst bold text of the article.\n\nSecond 1 < 2 line."
    assert [main_text(p) for p in (None, "", "<nav>menu</nav>", "<script>x")] == ["", "", "", ""]
    assert not re.search("Buy|Nice|Home", main_text(page))


def test_article_is_found_by_density():
    """Made-up pages with teasers marked as articles, and with an article in two sections."""
    story = "".join(f"<p>Sentence {i} of the story, with a good many words in it." for i in range(5))
    card = "<article><h2><a href=x>Teaser</a></h2><p>Read it.</p></article>"
    lines = [f"Sentence {i} of the story, with a good many words in it." for i in range(5)]
    assert main_text(f"<body>{card}<div>{card}<div><h1>Title</h1><p>By me</p><div>{story}</div></div></div>{card}").split("\n\n") == ["Title", "By me", *lines]
    assert main_text(f"<body><div><div><h2>A</h2>{story}</div><div><h2>B</h2>{story}</div></div>").split("\n\n") == ["A", *lines, "B", *lines]


def test_article_parts_with_telling_names_stay():
    """A made-up article whose parts have names that also occur in names of page furniture."""
    parts = "<div class='entry-header'><h1>Title</h1></div><section id='related-work'><h2 id='search-methods'>Search</h2><p>Text.</p></section>"
    assert main_text(f"<article>{parts}<div class='box comments'><p>Nice</div></article>") == "Title\n\nSearch\n\nText."


def test_linked_headings_and_items_stay():
    """A made-up article with a linked heading, single links, and a list of links to other pages."""
    link = "<a href=x>%s</a>"
    parts = f"<h2>{link % 'Title'}</h2><p>Some text of the article.<p>{link % 'One link'}<ul><li>{link % 'Item'}<li>Text</ul>"
    more = f"<ul>{''.join(f'<li>{link % i}' for i in range(6))}</ul>"
    assert main_text(f"<article>{parts}{more}</article>") == "Title\n\nSome text of the article.\n\nOne link\n\nItem\n\nText"
