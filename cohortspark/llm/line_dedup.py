"""Removal of lines that occurred before, exactly or with a small share of their characters changed.

However few characters of a line are changed, and wherever, the edits leave a stretch of a known length
unchanged between them. Of the hashes of all short substrings in every stretch of that length, each line
is listed under the smallest one. So two near lines always meet, and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved

#: Lines are compared in ranges of length that start here, one range after the other: longer lines have
#: longer unchanged stretches, and only the keys of one range take up disk at a time.
LENGTHS = (60, 120, 200, 300, 450, 700, 1100, 3000)
#: Letters counted to tell most unlike lines apart before their texts are compared.
LETTERS = "etaoinsr"


def _unchanged(shortest: int, longest: float, share: float) -> int:
    """Characters in a row that near lines share at least, if the longer one's length is in that range."""
    lengths = range(shortest, int(min(longest, shortest + 2 / share + 2)))  # beyond that, stretches only grow
    edits = [max(int(length * share), 1) for length in lengths]
    return max(min(-((n - length) // (n + 1)) for n, length in zip(edits, lengths)), 1)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _keys(line: Column, stretch: int) -> Column:
    """The smallest hash in every stretch of that many characters, of all substrings of two thirds its length.

    The lower half of each number is the place of the substring.
    """
    size = stretch - stretch // 3

    def hashes(data: Column) -> Column:  # four bytes a character, so that each is found without reading those before it
        places = F.sequence(F.lit(0), F.floor(F.length(data) / 4).cast("int") - size)
        return F.transform(places, lambda at: F.shiftleft(F.hash(F.substring(data, at * 4 + 1, F.lit(4 * size))).cast("bigint"), 32) + at)

    def smaller(step: int) -> Callable[[Column], Column]:
        def later(values: Column) -> Column:
            count = F.size(values) - step
            return F.zip_with(F.slice(values, 1, count), F.slice(values, 1 + step, count), lambda x, y: F.least(x, y))

        return later

    found, covered, window = _once(F.encode(line, "UTF-32"), hashes), 1, stretch - size + 1
    while covered < window:
        step = min(covered, window - covered)
        found, covered = _once(found, smaller(step)), covered + step
    return F.array_distinct(found)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    return lines.select("*", *_line_key("line"))


def _line_key(line: str) -> list[Column]:
    return [F.xxhash64(line).alias("hash"), F.hash(line).alias("check")]


def _allowed(a: Column, b: Column, share: float) -> Column:
    """Edits allowed between lines of two lengths; one at least."""
    return F.greatest(F.floor(F.greatest(a, b) * F.lit(share)).cast("int"), F.lit(1))


def _may_be_near(a: Callable[[str], Column], b: Callable[[str], Column], share: float) -> Column:
    """False only for lines that differ by more edits than allowed, as their lengths or letters tell.

    An edit changes the length by one at most, and all counts of letters together by two.
    """
    allowed = _allowed(a("size"), b("size"), share)
    changed = reduce(Column.__add__, [F.abs(a(letter) - b(letter)) for letter in LETTERS])
    return (F.abs(a("size") - b("size")) <= allowed) & (changed <= 2 * allowed)


def _near(pairs: DataFrame, texts: DataFrame, share: float) -> DataFrame:
    """``b`` of the ``pairs`` of lines, given by number, that differ by no more edits than allowed."""
    for x in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("number").alias(x), F.col("line").alias(f"line_{x}")), x)
    allowed = _allowed(F.length("line_a"), F.length("line_b"), share)

    def within(edits: Column) -> Column:
        return F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), edits) >= 0  # -1 when there are more

    few = F.floor(allowed / 4).cast("int")  # takes a quarter of the time, and is enough for most near lines
    return pairs.where(within(few) | within(allowed)).select("b").distinct()


def _likely(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each line and the first one of about its length that shares most of a few runs of words with it."""

    def runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda at: F.hash(*[F.get(words, at + i) for i in range(3)]))

    words = F.split("line", " ")
    few = F.when(F.size(words) >= 3, F.slice(F.array_sort(F.array_distinct(_once(words, runs))), 1, 6))
    listed = texts.select("number", F.floor(F.log("size") * 10).alias("about"), F.explode(few).alias("run"))
    first = F.min("number").over(Window.partitionBy("run", "about"))
    return listed.withColumn("a", first).where("a < number").groupBy(F.col("number").alias("b")).agg(F.mode("a", True).alias("a"))


def _meeting(texts: DataFrame, stretch: int, most: int) -> DataFrame:
    """``key``, its ``place`` and ``number`` of lines that share it, at nearly the same place, with a line of nearly their length.

    Keys are told apart by those places and lengths, which differ by ``most`` in near lines. Those under which
    every line but the first is ``known`` to be near an earlier one are left out.
    """
    keys = texts.select("number", "known", "size", F.explode(_keys(F.col("line"), stretch)).alias("key"))
    place = F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    listed = keys.select("number", "known", "size", F.shiftright("key", 32).cast("int").alias("key"), place.alias("place"))
    listed = listed.withColumn("part", F.lit(0))
    for column in ("place", "size", "size - place"):
        group, value = Window.partitionBy("key", "part").orderBy(F.expr(column), "number", "place"), F.expr(column)
        listed = listed.withColumn("follows", F.coalesce(value - F.lag(value).over(group) <= most, F.lit(False)))
        listed = listed.withColumn("leads", F.coalesce(F.lead(value).over(group) - value <= most, F.lit(False))).where("follows OR leads")
        number = F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(group.rowsBetween(Window.unboundedPreceding, 0))
        listed = listed.select("number", "known", "size", "key", "place", F.hash("part", number).alias("part"))
    together = Window.partitionBy("key", "part")
    last = F.max(F.when(~F.col("known"), F.col("number"))).over(together)
    listed = listed.withColumn("wanted", last > F.min("number").over(together)).where("wanted")
    return listed.select(F.xxhash64("key", "part", F.lit(most)).alias("key"), "place", "number", "known", F.lit(2 * most).alias("step"))


def _others(entries: DataFrame, texts: DataFrame, share: float) -> DataFrame:
    """Pairs ``a``, ``b`` of lines that share a key and may be near, where ``b`` is not ``known`` to be near an earlier one."""
    entries = entries.join(texts.select("number", "size", *LETTERS), "number")
    # keys of frequent passages are dealt by their places, and looked up in both parts that are near enough
    part = F.col("place") / F.col("step")
    a = entries.withColumn("part", F.floor(part)).alias("a")
    b = entries.where("NOT known").withColumn("part", F.explode(F.sequence(F.floor(part - 0.5), F.floor(part + 0.5)))).alias("b")
    moved, grown = F.col("a.place") - F.col("b.place"), F.col("a.size") - F.col("b.size")
    near = _may_be_near(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"b.{c}"), share)
    near = (F.abs(moved) + F.abs(grown - moved) <= _allowed(F.col("a.size"), F.col("b.size"), share)) & near
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.number") < F.col("b.number"))
    return a.join(b.hint("merge"), same & near).select(F.col("a.number").alias("a"), F.col("b.number").alias("b")).distinct()


def _numbered(lines: DataFrame) -> DataFrame:
    """Every different line once, with its ``size``, its letters, and a ``number`` that grows from first to last."""
    order = lines.groupBy("hash", "check").agg(F.min(F.struct("id", "at")).alias("first"))
    order = order.orderBy("first", "hash", "check").select("hash", "check", "first", F.monotonically_increasing_id().alias("number"))
    firsts = lines.join(saved(order).hint("merge"), ["hash", "check"]).where(F.struct("id", "at").eqNullSafe(F.col("first")))
    texts = firsts.groupBy("hash", "check").agg(F.first("number").alias("number"), F.first("line").alias("line"))  # ids may repeat
    letters = [(F.length("line") - F.length(F.replace("line", F.lit(letter)))).alias(letter) for letter in LETTERS]
    return saved(texts.select("*", F.length("line").alias("size"), *letters))


def _near_lines(lines: DataFrame, share: float, min_chars: int) -> DataFrame:
    """``hash`` and ``check`` of the lines near a different line that came before.

    One near line is enough. Most copies are found by a few runs of words; only the others are looked for
    under all keys.
    """
    texts = _numbered(lines)
    found = saved(_near(saved(_likely(texts)), texts, share))
    known = found.select(F.col("b").alias("number"), F.lit(True).alias("known"))
    marked = texts.join(known, "number", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    starts, entries = [min_chars, *[length for length in LENGTHS if length > min_chars]], []
    for start, end in zip(starts, [*starts[1:], None]):
        some = marked.where((F.col("size") >= start - max(int(start * share), 1)) & (F.col("size") < end if end else F.lit(True)))
        most = max(int(end * share), 1) if end else 1 << 29
        entries.append(saved(_meeting(some, _unchanged(start, end or float("inf"), share), most)))
    others = saved(_others(reduce(DataFrame.union, entries), texts, share))
    near = found.union(_near(others, texts, share))
    return texts.join(near, F.col("number") == F.col("b")).select("hash", "check")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_changed: float = 0.05, min_chars: int = 40) -> DataFrame:
    """``id_col`` and ``removed``, the places (from 0) of lines that occurred before.

    A line occurred before when a line near it stands in a document with a smaller id, or earlier in
    the same one. Near means that characters inserted, deleted or replaced make up ``max_changed`` of
    the longer line at most, or are a single one; 0 leaves exact copies only. Lines of fewer than ``min_chars`` characters are common
    phrases: they count only as part of a copied passage, when the same line occurred before and the
    nearest longer lines before and after it, one at least, are removed. Documents without such lines have no row. Rows without an id come first.
    """
    if not 0 <= max_changed < 1 or min_chars < 2:
        raise ValueError("lines must be longer than the edits allowed")
    lines = _lines(docs, id_col, text_col)
    is_long = F.length("line") >= min_chars
    places = saved(lines.select("id", "at", "hash", "check", is_long.alias("long")))
    first = places.groupBy("hash", "check").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
    near = _near_lines(lines.where(is_long), max_changed, min_chars) if max_changed else places.select("hash", "check").limit(0)
    exact = first.where(F.col("times") > 1).select("hash", "check", "first")
    late = saved(exact.join(near.withColumn("near", F.lit(True)), ["hash", "check"], "full_outer"))
    again = F.coalesce(F.coalesce("near", F.lit(False)) | (F.struct("id", "at") != F.col("first")), F.lit(False))
    marked = places.join(late, ["hash", "check"], "left").select("id", "at", "long", again.alias("again"))
    beside = [
        F.last(F.when(F.col("long"), F.col("again")), ignorenulls=True).over(Window.partitionBy("id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        for order in (F.col("at"), F.col("at").desc())
    ]
    marked = marked.withColumn("before", beside[0]).withColumn("after", beside[1])
    copied = F.coalesce("before", "after", F.lit(False)) & F.coalesce("after", "before", F.lit(False))
    removed = marked.where(F.col("again") & (F.col("long") | copied))
    return removed.groupBy("id").agg(F.collect_list("at").alias("removed")).withColumnRenamed("id", id_col)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_changed: float = 0.05, min_chars: int = 40) -> DataFrame:
    """``docs`` with ``text_col`` rid of lines that occurred before, and ``lines_removed``.

    See ``repeated_lines`` for what counts. All other columns stay; an earlier ``lines_removed`` is
    replaced. A null text stays null; a text that loses all its lines becomes empty. Ids are expected
    once.
    """
    removed = saved(repeated_lines(docs, id_col, text_col, max_changed, min_chars)).select(F.col(id_col).alias("__id"), F.col("removed").alias("__removed"))
    lines = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("__removed", at))
    return (
        docs.join(removed.hint("merge"), F.col(id_col).eqNullSafe(F.col("__id")), "left")
        .withColumn(text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n")))
        .withColumn("lines_removed", F.coalesce(F.size("__removed"), F.lit(0)))
        .drop("__id", "__removed")
    )
