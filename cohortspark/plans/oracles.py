"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<query>.sql`` file is one query over the input tables as views named after them. Files
whose names start with ``_`` hold shared common table expressions, spliced in by placeholders:
``{cohort}`` for ``_cohort.sql`` (it opens the WITH clause), ``{km_groups}`` for the per-group
Kaplan-Meier band of ``_km_groups.sql``, and ``{binary:N}`` for the binary baseline cells of
``_baseline_binary.sql`` with their ordinals shifted by N.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files("cohortspark.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    text = text.replace("{cohort}", _text("_cohort.sql").rstrip())
    text = text.replace("{km_groups}", _text("_km_groups.sql").rstrip())
    binary = _text("_baseline_binary.sql").rstrip()
    return re.sub(r"\{binary:(\d+)\}", lambda m: binary.replace("{shift}", m.group(1)), text)


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference SQL file."""
    folder = resources.files("cohortspark.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return out
