"""Host trust and distrust scores, computed by personalised PageRank over the host link graph.

Good sites seldom link to spam, so trust propagates forwards from trusted seeds (TrustRank; Gyöngyi, Garcia-Molina and
Pedersen, 2004). Sites that link to spam tend to be spam, so distrust propagates backwards from blocked seeds
(Anti-TrustRank; Krishnan and Raj, 2006). Both are computed in the same iterations. The edges are partitioned and
sorted once, with hubs salted to limit skew, so each iteration shuffles only the scores.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from batchwell.functions.numbers import ceil_div
from batchwell.llm.texts import lower_ascii, text_or_empty
from batchwell.operators.joins import join_on
from batchwell.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

DAMPING = 0.85
TOLERANCE = 1e-3
LINKS_PER_PART = 100_000

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_SCORE_KEYS = ["host", "trusted"]
_SALTED_SCORE_KEYS = [*_SCORE_KEYS, "part"]


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return ``source`` and ``target`` hosts for the links in each page's ``html`` that point outside its ``host``."""
    targets = array_distinct(
        regexp_extract_all(text_or_empty("html"), lit(_LINK_HOST_PATTERN), 1)
    )
    links_df = pages_df.select(
        col("host").alias("source"), explode_outer(targets).alias("target")
    )
    return links_df.withColumn("target", lower_ascii(col("target"))).filter(
        col("source") != col("target")
    )


def propagate_trust(
    links_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed over ``source``-``target`` links.

    ``seeds_df`` has ``host`` and ``trusted`` (false if blocked). Each seed contributes one unit of mass, so scores do
    not shrink as the graph grows. A host retains ``1 - damping`` of its incoming mass and splits the rest evenly among
    its neighbours; dangling nodes discard the rest. Iteration stops once the total residual of each score is at most
    ``tolerance``, so no score is underestimated by more than that, regardless of the number of seeds.
    Links and seeds are deduplicated; self-loops and rows containing a null are ignored.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance above 0"
        )
    transitions_df = materialize(_build_transitions(links_df))
    hubs_df = materialize(
        transitions_df.filter(col("part") > 0)
        .groupBy(*_SCORE_KEYS)
        .agg(F.max("part").alias("last_part"))
    )
    num_partitions = int(links_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        transitions_df.repartition(num_partitions, *_SALTED_SCORE_KEYS)
        .sortWithinPartitions(*_SALTED_SCORE_KEYS)
        .persist(StorageLevel.DISK_ONLY)
    )

    score_filters = {"trust": col("trusted"), "distrust": ~col("trusted")}
    residual_aggs = {
        name: F.sum(when(condition, col("arriving")))
        for name, condition in score_filters.items()
    }
    initial_df = (
        seeds_df.select(*_SCORE_KEYS)
        .dropna()
        .distinct()
        .withColumns({"arrived": lit(1.0), "arriving": lit(1.0)})
    )
    state_df, residuals = materialize_with_metrics(initial_df, **residual_aggs)
    while any((residuals[name] or 0) > tolerance for name in score_filters):
        previous_df, (state_df, residuals) = state_df, materialize_with_metrics(
            _after_pass(state_df, partitioned_df, hubs_df, damping), **residual_aggs
        )
        release_materialized(previous_df)
    partitioned_df.unpersist()
    release_materialized(transitions_df, hubs_df)
    score = (1 - damping) * col("arrived")
    return state_df.groupBy("host").agg(
        *(
            F.sum(when(condition, score).otherwise(0)).alias(name)
            for name, condition in score_filters.items()
        )
    )


def _build_transitions(links_df: DataFrame) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust, with a weight (``share``) and salt (``part``)."""
    edges_df = (
        links_df.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    forward_df = edges_df.select("source", lit(True), "target")
    transitions_df = forward_df.union(
        edges_df.select("target", lit(False), "source")
    ).toDF(*_SCORE_KEYS, "neighbour")
    salt = pmod(xxhash64("neighbour"), ceil_div(col("count"), LINKS_PER_PART))
    with_degree_df = join_on(
        transitions_df, transitions_df.groupBy(*_SCORE_KEYS).count(), _SCORE_KEYS
    )
    return with_degree_df.withColumns({"share": 1 / col("count"), "part": salt}).drop(
        "count"
    )


def _after_pass(
    state: DataFrame, steps: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration and return each host's cumulative mass (``arrived``) and new residual (``arriving``)."""
    salts = explode(sequence(lit(0), coalesce("last_part", lit(0))))
    senders_df = (
        state.filter(col("arriving") > 0)
        .join(hubs, _SCORE_KEYS, "left")
        .withColumn("part", salts)
    )
    contribution = damping * col("arriving") * col("share")
    contributions_df = (
        steps.join(senders_df, _SALTED_SCORE_KEYS)
        .select("neighbour", "trusted", contribution, contribution)
        .toDF(*state.columns)
    )
    by_host = contributions_df.union(state.withColumn("arriving", lit(0.0))).groupBy(
        *_SCORE_KEYS
    )
    return by_host.sum("arrived", "arriving").toDF(*state.columns)
