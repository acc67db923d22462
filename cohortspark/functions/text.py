"""Text normalisation and vocabulary matching for free-text labels such as unit names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark import rules

# Letters and digits; a whole word is bounded by string ends or by any other character.
_WORD_CHAR = r"[\p{L}\p{N}]"


def normalize_text(col, accents_from: str = rules.ACCENTS_FROM, accents_to: str = rules.ACCENTS_TO) -> Column:
    """Null to empty, lower-case, fold accents, collapse every run of Unicode white space, trim.

    ``(?U)`` makes ``\\s`` match no-break spaces as well as tabs and newlines.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(F.lower(F.coalesce(c, F.lit(""))), accents_from, accents_to)
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))


def contains_any(col: Column, substrings) -> Column:
    """True when the text contains any of the literal substrings."""
    pattern = "|".join(re.escape(s) for s in substrings)
    return col.rlike(f"(?U)(?:{pattern})")


def has_any_word(col: Column, words) -> Column:
    """True when any of the words occurs as a whole word."""
    pattern = "|".join(re.escape(w) for w in words)
    return col.rlike(f"(?U)(?<!{_WORD_CHAR})(?:{pattern})(?!{_WORD_CHAR})")


def matches_vocabulary(col: Column, substrings, words) -> Column:
    """True when the text contains a listed substring or a listed whole word."""
    return contains_any(col, substrings) | has_any_word(col, words)
