"""Allow or block pages by the longest matching URL rule, falling back to the host's link graph trust scores."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    lit,
    regexp_extract,
    split,
    struct,
    when,
)

from batchwell.llm.link_graph import (
    DAMPING,
    TOLERANCE,
    extract_host_links,
    propagate_trust,
)
from batchwell.llm.texts import lower_ascii, text_or_empty
from batchwell.operators.joins import left_join_lookup
from batchwell.scratch import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.01
# Keywords that flag a host as gambling, adult content, advertising or spam. Matched as dot- or hyphen-delimited tokens.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "ads",
    "pills",
    "spam",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to a ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to a ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, result)
    return best_match


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``html`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict``, and the host's ``trust``
    and ``distrust``. If no rule matches, a seed host follows its seed label, and any other host is blocked if its
    distrust is at least ``min_distrust`` and exceeds its trust. Scores are accurate to a thousandth of
    ``min_distrust``, or of its default if it is 0.

    Seed labels come from host-wide rules, from ``blocked_words`` in host names, and from ``seeds``, a table of
    ``host`` and ``trusted`` for lists too large to express as rules. If the labels conflict, the host is blocked. A
    URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and is allowed. Null html
    has no links. Duplicate rows are each classified, but their links are counted once.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "html",
    )
    with_host = parsed.filter(col("host") != "")
    links = materialize(extract_host_links(with_host).distinct())
    derived_seeds = _label_seed_hosts(
        with_host.select("host").union(links.select("target")).distinct(),
        rules,
        blocked_words,
    )
    all_seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.union(seeds.select("host", "trusted"))
    )
    seed_labels = materialize(
        all_seeds.dropna().groupBy("host").agg(bool_and("trusted").alias("trusted"))
    )

    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    tolerance = TOLERANCE * (min_distrust if min_distrust > 0 else MIN_DISTRUST)
    scores = left_join_lookup(
        propagate_trust(links, seed_labels, damping, tolerance), seed_labels, ["host"]
    )
    hosts = materialize(
        scores.withColumn("blocked", coalesce(~col("trusted"), is_distrusted))
    )
    release_materialized(links, seed_labels)
    with_rule = parsed.withColumn(
        "fit", match_longest_rule(col("host"), col("path"), rules)
    )
    return left_join_lookup(with_rule, hosts, ["host"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", when(col("blocked"), BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        *(coalesce(score, lit(0.0)).alias(score) for score in ("trust", "distrust")),
    )


def _label_seed_hosts(
    hosts: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Label each host as ``trusted`` or not; null if neither a blocked word nor a host-wide rule matches."""
    host = col("host")
    has_blocked_word = arrays_overlap(
        split(host, "[.-]"), array(*map(lit, blocked_words)).cast("array<string>")
    )
    allowed_by_rule = match_longest_rule(host, lit("/"), rules)["verdict"] == ALLOW
    return hosts.select(
        "host",
        when(has_blocked_word, False).otherwise(allowed_by_rule).alias("trusted"),
    )
