"""Allow and block rules for web addresses, matched in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _node() -> dict[str, dict]:
    """A trie node. Host labels lead to ``labels``; a host's paths hang below its node.

    ``tails`` are the last, possibly unfinished, segments of rule paths that end here.
    """
    return {"labels": {}, "segments": {}, "tails": {}}


def build_trie(rules: Iterable[tuple[str, str]]) -> dict[str, dict]:
    """``rules`` are (verdict, host and path) pairs such as ``("block", "example.com/en/")``.

    Of two verdicts for one address, block holds.
    """
    root = _node()
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node["labels"].setdefault(label, _node())
        *segments, tail = (slash + path).split("/")
        for segment in segments:
            node = node["segments"].setdefault(segment, _node())
        if node["tails"].get(tail, ("allow",))[0] != "block":
            node["tails"][tail] = (verdict, rule)
    return root


def _path_match(node: dict[str, dict], path: str) -> tuple[str, str] | None:
    """The rule below ``node`` with the longest path that ``path`` starts with."""
    best = None
    for segment in path.split("/"):
        fits = [tail for tail in node["tails"] if segment.startswith(tail)]
        if fits:
            best = node["tails"][max(fits, key=len)]
        if segment not in node["segments"]:
            return best
        node = node["segments"][segment]
    return best


def match(root: dict[str, dict], host: str, path: str) -> tuple[str, str] | None:
    """The (verdict, rule) that decides an address: the most specific host, then the longest path."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node["labels"].get(label)
        if node is None:
            break
        best = _path_match(node, path) or best
    return best


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    max_rules: int = 1_000_000,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every address.

    A rule covers its host, all subdomains, and every path that starts with the rule's path. The
    most specific rule decides; without one the verdict is ``default`` and ``rule`` is null. A null
    address, or one without ``://``, has an empty host and path. The trie travels to every task, so
    more than ``max_rules`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} fit in a trie that every task holds")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    kind = pages.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            addresses = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            found = [match(trie.value, host, path) or (default, None) for host, path in addresses]
            rules_found, verdicts = (pa.array([f[i] for f in found], pa.string()) for i in (1, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, rules_found, verdicts], names=[*batch.schema.names, "rule", "verdict"])

    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    addresses = pages.select(F.col(id_col), F.coalesce(rest, F.lit("")).alias("rest")).select(
        id_col,
        F.translate(host, _UPPER, _UPPER.lower()).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return addresses.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
