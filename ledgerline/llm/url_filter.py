"""Allowing and blocking crawled pages by rules on their URLs.

A rule names a host and the beginning of a path, with ``*`` for anything in between; it holds
for the host's subdomains too. Each rule is filed under one token that any matching URL must
contain in full, the one that the fewest URLs have. A URL looks up its own tokens and runs the
regular expressions of the rules found there, however long the rule list is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.grams import map_texts

_TOKEN = re.compile("[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    pattern: str  # host, then the beginning of the path, like example.org/blog/

    def matcher(self) -> re.Pattern:
        body = ".*".join(map(re.escape, self.pattern.split("*")))
        # A rule without a path must end with the host.
        return re.compile(rf"(?:[^/]*\.)?{body}{'' if '/' in self.pattern else '(?=/|$)'}", re.S)

    def tokens(self) -> list[str]:
        """Tokens that a matching URL has in full: none that the rule may cut short."""
        p = self.pattern
        ends = len(p) if "/" not in p else len(p) - 1
        return [m[0] for m in _TOKEN.finditer(p) if m.end() <= ends and "*" not in (p[m.end() : m.end() + 1], p[max(m.start() - 1, 0) : m.start()])]


def with_location(df: DataFrame, url: str) -> DataFrame:
    """``df`` with ``host``, A-Z in lower case, and ``path``, without query and fragment.

    Both are empty for a null URL or one without ``://``. Columns of these names are replaced.
    """
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), _PARTS, i), F.lit(""))
    return df.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def token_counts(located: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many URLs have each token of the rules."""
    wanted = sorted({t for rule in rules for t in rule.tokens()})
    tokens = F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))
    found = located.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


class RuleIndex:
    """Rules by their rarest token; the first of those that match, longest first, decides."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, Rule, re.Pattern]]] = defaultdict(list)
        # Of equally long rules one that blocks goes first.
        ranked = sorted(rules, key=lambda r: (-len(r.pattern), r.verdict != "block", r.pattern))
        for rank, rule in enumerate(ranked):
            tokens = rule.tokens()
            token = min(tokens, key=lambda t: (counts.get(t, 0), t)) if tokens else ""
            self.by_token[token].append((rank, rule, rule.matcher()))

    def find(self, location: str) -> Rule | None:
        """The deciding rule for a host and path."""
        tokens = {"", *_TOKEN.findall(location)}
        candidates = [x for t in tokens if t in self.by_token for x in self.by_token[t]]
        for _, rule, matcher in sorted(candidates, key=lambda x: x[0]):
            if matcher.match(location):
                return rule
        return None


def judge_urls(df: DataFrame, url: str, keep: list[str], rules: list[Rule], default: str = "allow") -> DataFrame:
    """The ``keep`` columns, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    The longest rule that fits decides. Without one, ``rule`` is null and the verdict is
    ``default``. The rules are held in memory by every task.
    """
    located = with_location(df.select(*dict.fromkeys([*(c for c in keep if c.lower() not in ("host", "path")), url])), url)
    index = RuleIndex(rules, token_counts(located, rules))

    def work(locations: pa.Array) -> list:
        found = [index.find(x) for x in locations.to_pylist()]
        return [
            pa.array([r.pattern if r else None for r in found], pa.string()),
            [r.verdict if r else default for r in found],
        ]

    added = StructType([StructField("rule", StringType()), StructField("verdict", StringType())])
    kept = [c for c in keep if c.lower() not in ("host", "path")]
    return map_texts(located.withColumn("_location", F.concat("host", "path")), "_location", [*kept, "host", "path"], added, work)
