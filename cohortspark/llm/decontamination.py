"""Documents that repeat passages of a benchmark, found by winnowing.

Of every window of consecutive word n-grams a document keeps the one with the smallest hash. Two
texts that share ``span_words`` words in a row keep the same n-gram of that span, so a join of these
fingerprints misses no such span. Each hit is then extended, word by word, to the shared spans
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved

_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
_SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of characters beyond ASCII."""
    plain = F.translate(text, _UPPER + _SIGNS, _UPPER.lower() + " " * len(_SIGNS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _slide(df: DataFrame, column: str, size: int, join, kept: Column) -> DataFrame:
    """``column`` with each element joined with the ``size - 1`` after it; the first ``kept`` stay.

    Windows are built from windows of half their size, each in a column of its own, so that no
    element is worked out twice.
    """
    power, width, result, covered = column, 1, None, 0
    steps = []
    while True:
        if size & width:
            if result is None:
                result = power
            else:
                df = df.withColumn(f"{column}_r{width}", F.zip_with(result, F.slice(power, covered + 1, F.size(power)), join))
                result = f"{column}_r{width}"
                steps.append(result)
            covered += width
        if covered == size:
            break
        df = df.withColumn(f"{column}_p{width}", F.zip_with(power, F.slice(power, width + 1, F.size(power)), join))
        power, width = f"{column}_p{width}", 2 * width
        steps.append(power)
    return df.withColumn(column, F.slice(result, 1, F.greatest(kept, F.lit(0)))).drop(*steps)


def with_grams(df: DataFrame, name: str, size: int) -> DataFrame:
    """Adds ``name``, the hashes of all runs of ``size`` words of the column ``words``."""
    hashed = df.withColumn(name, F.transform("words", lambda word: F.xxhash64(word)))
    return _slide(hashed, name, size, lambda a, b: F.xxhash64(a, b), F.size("words") - (size - 1)) if size > 1 else hashed


def with_fingerprints(df: DataFrame, gram_words: int, span_words: int) -> DataFrame:
    """Adds ``fingerprints``: the smallest n-gram hash of every ``span_words`` consecutive words."""
    smallest = _slide(
        with_grams(df, "fingerprints", gram_words), "fingerprints", span_words - gram_words + 1, lambda a, b: F.least(a, b), F.size("words") - (span_words - 1)
    )
    return smallest.withColumn("fingerprints", F.array_distinct("fingerprints"))


def _item_index(items: DataFrame, gram_words: int, span_words: int) -> DataFrame:
    """Fingerprints of benchmark items with their place, and the window to extend them to.

    An item shorter than ``span_words`` is one window, represented by its smallest n-gram; when it
    is shorter than an n-gram, by all its words.
    """
    long = with_fingerprints(items.where(F.size("words") >= span_words), gram_words, span_words)
    parts = [with_grams(long, "grams", gram_words).withColumns({"gram": F.lit(gram_words), "window": F.lit(span_words)})]
    for size in range(1, gram_words + 1):
        fits = F.size("words") == size if size < gram_words else F.size("words").between(size, span_words - 1)
        short = with_grams(items.where(fits), "grams", size)
        parts.append(
            short.withColumns({"fingerprints": F.array(F.array_min("grams")), "gram": F.lit(size), "window": F.size("words")})
        )
    index = parts[0]
    for part in parts[1:]:
        index = index.unionByName(part)
    placed = index.select("item_id", "words", "fingerprints", "gram", "window", F.posexplode("grams").alias("item_at", "hash"))
    return placed.where(F.array_contains("fingerprints", F.col("hash"))).drop("fingerprints")


def _covered(spans: Column) -> Column:
    """Number of places in the union of (start, end) spans."""
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), empty, add, lambda state: state["total"])


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    span_words: int = 13,
    gram_words: int = 4,
) -> DataFrame:
    """Words of every document that lie in a passage of ``span_words`` words of an item.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted ids as strings) and ``spans`` of
    word places, for every document; without a shared passage the lists are empty. An item with
    fewer words is a passage as a whole; one without words matches nothing. Case and punctuation do
    not count. Ids are expected once: rows that repeat an id share the passages of all its texts, and rows
    without an id are never matched.
    """
    if not 1 <= gram_words <= span_words:
        raise ValueError("an n-gram must fit into the span")
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    listed = items.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words"))
    index = saved(_item_index(listed.where(F.size("words") > 0), gram_words, span_words))
    windows = index.select("gram", "window").distinct().collect()  # at most span_words rows
    short = sorted({row["gram"] for row in windows if row["window"] < span_words})

    kept = with_fingerprints(texts, gram_words, span_words)
    for size in short:
        kept = with_grams(kept, "grams", size).withColumn("fingerprints", F.array_union("fingerprints", "grams")).drop("grams")
    counted = saved(kept.select("id", F.size("words").alias("n_words"), "fingerprints"))
    shared = counted.select("id", F.explode("fingerprints").alias("hash")).join(index.select("hash").distinct(), "hash", "left_semi")
    suspects = saved(shared.groupBy("id").agg(F.collect_set("hash").alias("hashes")))

    suspected = texts.join(suspects.hint("merge"), "id")  # grows with the corpus, so it is never sent to all tasks
    spans = None
    for size in sorted({row["gram"] for row in windows}):
        reach = span_words - size
        gram = F.transform("grams", lambda hash, at: F.struct(at.alias("at"), hash.alias("hash")))
        hits = F.filter(gram, lambda g: F.array_contains("hashes", g["hash"]))
        around = F.transform(
            hits,
            lambda hit: F.struct(
                hit["at"].alias("at"),
                hit["hash"].alias("hash"),
                F.slice("words", F.greatest(hit["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach + size)).alias("near"),
            ),
        )
        near = with_grams(suspected, "grams", size).select("id", F.inline(around)).withColumn("at_near", F.least("at", F.lit(reach)))
        found = near.join(index.where(F.col("gram") == size), "hash")

        def fits(back: Column) -> Column:
            ours = F.slice("near", F.col("at_near") - back + 1, F.col("window"))
            return ours == F.slice("words", F.col("item_at") - back + 1, F.col("window"))

        fewest = F.greatest(F.lit(0), F.col("item_at") + F.col("window") - F.size("words"))
        most = F.least("at_near", "item_at", F.col("window") - size)
        backs = F.filter(F.sequence(fewest, most), fits).alias("backs")
        extended = found.where(fewest <= most).select("id", "item_id", "at", "window", backs).where(F.size("backs") > 0)
        span = F.struct((F.col("at") - F.array_max("backs")).alias("start"), (F.col("at") - F.array_min("backs") + F.col("window")).alias("end"))
        one = extended.select("id", "item_id", span.alias("span"))
        spans = one if spans is None else spans.unionByName(one)

    nothing = counted.select("id", "n_words")
    if spans is None:
        places, names = F.expr("cast(array() as array<struct<start: int, end: int>>)"), F.expr("cast(array() as array<string>)")
        result = nothing.select("id", "n_words", names.alias("items"), places.alias("spans"))
    else:
        by_doc = spans.groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.array_sort(F.collect_set("span")).alias("spans"))
        result = nothing.join(by_doc, "id", "left").select(
            "id",
            "n_words",
            F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
            F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
        )
    return result.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("bigint").alias("n_words"),
        _covered(F.col("spans")).cast("bigint").alias("n_hit"),
        "items",
        "spans",
    )


def is_contaminated(one_in: int = 20) -> Column:
    """True when a document's words in passages are one in ``one_in`` at least, and not none."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
