"""Allow and block rules on a URL's host and path, as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, when

from tallyward.llm.expressions import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Rule matching a ``path`` prefix on ``host`` and its subdomains. ``host`` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @classmethod
    def parse(cls, verdict: str, text: str) -> UrlRule:
        """The rule written as a host and an optional path, such as ``example.com/en/``."""
        host, _, path = text.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the lowercase host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & path.startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
