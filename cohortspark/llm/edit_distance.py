"""Edit distance of string pairs up to a small bound, with bit-parallel steps in a narrow band."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shared_length(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    place = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(place == 0, F.least(F.size(a), F.size(b))).otherwise(place - 1).cast("int")


def _bit(flag: Column, place: int) -> Column:
    return F.when(flag, F.lit(1 << place)).otherwise(F.lit(0)).cast("bigint")


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _without_shared_start(pair: Column, edits: int) -> Column:
    """Both arrays, turned around, after the elements they start with in common.

    ``edits`` elements of the shorter one stay at least: the band starts that far down.
    """
    spare = F.greatest(F.least(F.size(pair["a"]), F.size(pair["b"])) - edits, F.lit(0))
    cut = F.least(_shared_length(pair["a"], pair["b"]), spare)
    return _bound(cut, lambda n: _pair(*[F.reverse(F.slice(pair[x], n + 1, F.size(pair[x]))) for x in ("a", "b")]))


def _banded_distance(a: Column, b: Column, edits: int) -> Column:
    band = 2 * edits + 1
    mask, one = (F.lit(x).cast("bigint") for x in ((1 << band) - 1, 1))

    def step(state: Column, char: Column) -> Column:
        column = state["column"]
        same = F.lit(0).cast("bigint")
        for place in range(band):
            same = same + _bit(F.get(a, column - edits + place).eqNullSafe(char), place)
        return _bound(same, lambda same: _bound(_diagonal(state, same), lambda kept: _advance(state, kept)))

    def _diagonal(state: Column, same: Column) -> Column:
        rises = state["rises"]
        carried = (same.bitwiseAND(rises) + rises).bitwiseXOR(rises)
        return carried.bitwiseOR(same).bitwiseOR(state["falls"]).bitwiseAND(mask)

    def _advance(state: Column, kept: Column) -> Column:
        rises, falls = state["rises"], state["falls"]
        up = falls.bitwiseOR(F.bitwise_not(kept.bitwiseOR(rises))).bitwiseAND(mask)
        down = kept.bitwiseAND(rises)
        below = F.shiftright(kept, 1)
        last_row = F.size(a) - state["column"] - 1 + edits

        def bit(bits: Column) -> Column:
            return F.call_function("shiftright", bits, last_row).bitwiseAND(one)

        moved = F.when(last_row >= band - 1, one - F.shiftright(kept, band - 1)).otherwise(bit(up) - bit(down))
        return _state(
            down.bitwiseOR(F.bitwise_not(below.bitwiseOR(up))).bitwiseAND(mask),
            below.bitwiseAND(up),
            state["distance"] + moved,
            state["column"] + 1,
        )

    start = _state(F.lit(((1 << (edits + 1)) - 1) << edits), F.lit(0), F.lit(edits), F.lit(0))
    return F.aggregate(b, start, step, lambda state: state["distance"])


def _state(rises: Column, falls: Column, distance: Column, column: Column) -> Column:
    return F.struct(
        rises.cast("bigint").alias("rises"),
        falls.cast("bigint").alias("falls"),
        distance.cast("int").alias("distance"),
        column.cast("int").alias("column"),
    )


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether two string columns differ by at most ``edits`` characters inserted, deleted or replaced.

    A column of the distance table is kept only within ``edits`` rows of its diagonal, as two words
    of bits that say where the distance rises and falls. One step per character updates the whole
    column; the distance is followed along the lower edge of the band and then along the last row.
    Common ends are cut off first. Null when a string is null.
    """
    if not 0 <= edits <= 15:
        raise ValueError("the band holds distances from 0 to 15")
    padding = F.lit(" " * edits)  # the band starts that far down, also in shorter strings
    chars = _pair(*[F.split(F.concat(padding, F.col(x)), "") for x in (a, b)])
    rest = _bound(_bound(chars, lambda p: _without_shared_start(p, edits)), lambda p: _without_shared_start(p, edits))
    distance = _bound(rest, lambda p: _banded_distance(p["a"], p["b"], edits))
    return F.when(F.abs(F.length(a) - F.length(b)) <= edits, distance <= edits).otherwise(F.length(a).isNull() & F.lit(None))
