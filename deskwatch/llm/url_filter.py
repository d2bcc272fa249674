"""URL allowlists and blocklists, matched using a trie of reversed host labels and path segments."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.llm.rows import columns_except
from deskwatch.llm.tasks import Columns, add_arrow_columns, broadcast_model
from deskwatch.operators.frames import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Target size of each broadcast trie, estimated from the rule text plus a fixed overhead per node.
TRIE_BYTES = 64 * 2**20
_NODE_OVERHEAD_BYTES = 400

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class RuleMatch(NamedTuple):
    """A rule that matches a URL. Tuple order sets precedence: longest rule, longest host, then block over allow."""

    length: int
    host_length: int
    verdict: str
    rule: str

    @classmethod
    def of(cls, rule: str, verdict: str) -> RuleMatch:
        return cls(len(rule), len(rule.partition("/")[0]), verdict, rule)


class RuleTrie:
    """A trie node. Edges are host labels from right to left, then path segments with a trailing slash.

    The text after the last slash of a rule's path is prefix-matched against the URL's next segment, so it is
    stored as a key of ``endings`` rather than as an edge.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]] = ()):
        self.children: dict[str, RuleTrie] = {}
        self.endings: dict[str, RuleMatch] = {}
        self.longest_ending = -1
        for rule in rules:
            self._add(*rule)

    def _add(self, host: str, path: str, verdict: str) -> None:
        *segments, last_segment = path.split("/")
        node = self
        for edge in (
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            if edge not in node.children:
                node.children[edge] = RuleTrie()
            node = node.children[edge]
        match = RuleMatch.of(host + path, verdict)
        node.endings[last_segment] = max(match, node.endings.get(last_segment, match))
        node.longest_ending = max(node.longest_ending, len(last_segment))

    def matches(self, host: str, path: str) -> Iterator[RuleMatch]:
        """Yield every rule that matches the host and path."""
        node, segments = self, path.split("/")
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                return
            yield from node._path_matches(segments)

    def _path_matches(self, segments: list[str]) -> Iterator[RuleMatch]:
        node = self
        for segment in segments:
            for length in range(min(len(segment), node.longest_ending) + 1):
                if match := node.endings.get(segment[:length]):
                    yield match
            if (node := node.children.get(f"{segment}/")) is None:
                return


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _apply_rule_trie(classified: DataFrame, trie: Broadcast) -> DataFrame:
    """Replace each row's rule and verdict where the trie has a higher-precedence match."""

    def find_best_matches(*columns: pa.Array) -> Columns:
        rules, verdicts = [], []
        for host, path, rule, verdict in zip(
            *(column.to_numpy(zero_copy_only=False) for column in columns)
        ):
            best_match = max(trie.value.matches(host, path), default=None)
            if best_match and (
                rule is None or best_match > RuleMatch.of(rule, verdict)
            ):
                rule = best_match.rule
                verdict = best_match.verdict
            rules.append(rule)
            verdicts.append(verdict)
        return {"rule": rules, "verdict": verdicts}

    return add_arrow_columns(
        classified,
        find_best_matches,
        ["host", "path", "rule", "verdict"],
        "rule string, verdict string",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best-matching ``rule`` and its ``verdict``, without a shuffle.

    The host extends from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and includes any port or
    username. The path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's; a null path matches any path. The longest rule wins; see ``RuleMatch`` for tie-breaking. Unmatched
    URLs get a null rule and the ``default`` verdict. Malformed rules raise ``ConfigurationError``.

    The size of the rules is estimated first. If it exceeds ``trie_bytes``, they are sharded across several tries,
    each applied in a separate pass, so drop wide columns beforehand.
    """
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("host").rlike("^[^/]+$")
        & F.col("path").rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule = F.concat("host", "path")
    rule_bytes = 2 * F.octet_length(rule) + _NODE_OVERHEAD_BYTES * (
        F.regexp_count(rule, F.lit("[./]")) + 1
    )
    total_bytes, n_malformed = rules.agg(
        F.sum(rule_bytes), F.count_if(~F.coalesce(is_valid, F.lit(False)))
    ).first()
    if n_malformed or default not in (ALLOW, BLOCK):
        raise ConfigurationError(
            "A rule needs a host and a path from its first slash; verdicts are allow or block."
        )

    url = F.coalesce("url", F.lit(""))
    classified = pages.select(
        *columns_except(pages, "host", "path", "rule", "verdict"),
        _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
    )
    n_shards = math.ceil((total_bytes or 0) / trie_bytes)
    for shard_id in range(n_shards):
        shard_rules = rules.where(
            F.pmod(F.xxhash64("host", "path"), F.lit(n_shards)) == shard_id
        ).distinct()
        trie = broadcast_model(pages.sparkSession, RuleTrie(shard_rules.collect()))
        classified = _apply_rule_trie(classified, trie)
        if shard_id < n_shards - 1:
            classified = materialize(classified)
            trie.unpersist()
    return classified
