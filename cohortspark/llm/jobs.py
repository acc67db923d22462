"""Corpus jobs: each takes a session and a folder of tables and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from cohortspark.llm.decontamination import find_overlaps, is_contaminated
from cohortspark.llm.host_rules import apply_host_rules, measure_texts
from cohortspark.llm.html_text import extract_text
from cohortspark.llm.lexical_search import rank_documents
from cohortspark.llm.line_dedup import remove_repeated_lines
from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.ngram_join import near_duplicates
from cohortspark.llm.periodic_runs import collapse_runs
from cohortspark.llm.quality import grade_documents, train
from cohortspark.llm.substring_dedup import remove_repeats
from cohortspark.llm.tables import read_table, saved
from cohortspark.llm.url_filter import filter_urls

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Sources in name order weigh 3, 1, 2, 3, 1, 2, ...
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words of a mix, as a multiple of all words, and the most copies of a source that it takes.
MIX_VOLUME, MIX_MAX_REPEATS = 1.5, 2.0


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that occurred before, give or take a twentieth of their characters."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is probably good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, ratings(read_table(spark, folder, "labels")))
    return grade_documents(docs, model).drop("text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that it shares with benchmark items, and which items those are."""
    found = find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that pass the text rules and come from a source that mostly passes them."""
    measured = saved(measure_texts(read_table(spark, folder, "documents")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return apply_host_rules(measured, failed)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document for a corpus of one and a half times its size."""
    mixed = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_VOLUME, MIX_MAX_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences, directly or over others."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of twenty words or more that occurred before."""
    left = remove_repeats(read_table(spark, folder, "documents"), span_words=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's tokens, and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file, by default that in the environment variable
    TOKENIZER_DIR; only the Spark driver reads it.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=10)


def run_digests(docs: DataFrame) -> DataFrame:
    """How often phrases are repeated over and over in each document: the strongest run, and digests of
    all runs and of the text without them.

    The strongest run has most periods; of equal ones, the first counts.
    """
    found = collapse_runs(docs.select("doc_id", "text"))

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    kind = "struct<start:bigint,length:bigint,period:bigint>"
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", F.lit(None).cast(kind), stronger)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
