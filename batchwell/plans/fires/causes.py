"""A classifier that predicts the cause of a fire from its state, season and size.

The model is categorical naive Bayes stored as a table. Training is a single aggregation over the fires, and
prediction joins the distinct feature combinations to that table, so it scales to any number of causes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    product,
    struct,
)

from batchwell.operators.dedup import first_per_key
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.scratch import materialize, release_materialized
from batchwell.sources.tables import StoredTable

log = logging.getLogger(__name__)

_LABEL_COLUMN = "stat_cause_descr"
_FEATURE_COLUMNS = ("state_code", "season", "size_class")
# Weight of the overall feature distribution in each cause's likelihood, so unseen values never get zero probability.
_SMOOTHING = 0.05
_DAYS_PER_SEASON = 10


@dataclass(frozen=True)
class CauseAccuracy:
    """Accuracy on labelled fires of the model and of a baseline that predicts each state's most frequent cause."""

    fires: int
    model: float | None
    baseline: float | None


def count_fires_by_features(fires: DataFrame) -> DataFrame:
    """Return the ``count`` of labelled fires per cause and feature combination, the sufficient statistics for training."""
    return materialize(
        _with_categorical_features(fires)
        .groupBy(_LABEL_COLUMN, *_FEATURE_COLUMNS)
        .count()
    )


def train_cause_model(feature_counts: DataFrame, location: str) -> DataFrame:
    """Fit the model to the output of :func:`count_fires_by_features`, save it at ``location`` and return it.

    The model has one row per observed pair of ``cause`` and ``sign`` (an encoded feature value), with the cause's
    ``prior`` and its ``lift``: the likelihood ratio against a cause never observed with that value. Use
    ``StoredTable`` to reload it.
    """
    fire_count = F.sum("count")
    priors = feature_counts.groupBy(_LABEL_COLUMN).agg(fire_count.alias("count"))
    priors = priors.select(
        _LABEL_COLUMN,
        (col("count") / feature_counts.agg(fire_count).scalar()).alias("prior"),
    )
    features = feature_counts.select(
        _LABEL_COLUMN, "count", posexplode(_encode_features()).alias("category", "sign")
    ).dropna(subset="sign")
    joint_counts = materialize(
        features.groupBy(_LABEL_COLUMN, "category", "sign").agg(
            fire_count.alias("count")
        )
    )
    with_marginals = joint_counts
    for name, keys in {
        "of_cause": [_LABEL_COLUMN, "category"],
        "with_sign": ["sign"],
        "known": ["category"],
    }.items():
        with_marginals = left_join_lookup(
            with_marginals,
            joint_counts.groupBy(*keys).agg(fire_count.alias(name)),
            keys,
        )
    ratio = (col("count") / col("of_cause")) / (col("with_sign") / col("known"))
    lifts = with_marginals.select(
        _LABEL_COLUMN, "sign", (1 + (1 / _SMOOTHING - 1) * ratio).alias("lift")
    )
    # Every fire matches the empty feature value, so the most frequent cause stays a candidate when nothing else matches it.
    fallback = (
        priors.orderBy(desc("prior"), _LABEL_COLUMN)
        .limit(1)
        .select(_LABEL_COLUMN, lit(""), lit(1.0))
    )
    model = left_join_lookup(
        lifts.union(fallback), priors, [_LABEL_COLUMN]
    ).withColumnRenamed(_LABEL_COLUMN, "cause")
    table = StoredTable(feature_counts.sparkSession, location, model.schema)
    table.replace(model)
    release_materialized(joint_counts)
    return table.read()


def predict_causes(model: DataFrame, fires: DataFrame) -> DataFrame:
    """Add ``predicted_cause`` and its probability as ``confidence``. Missing features are ignored."""
    encoded = _with_categorical_features(fires).withColumn("_signs", _encode_features())
    features = (
        encoded.select("_signs")
        .distinct()
        .withColumn("sign", explode(array_append("_signs", "")))
    )
    score = col("prior") * col("lift")
    # Causes with no matching feature value score just their priors, which sum to 1 minus the matched causes' priors.
    normalizer = F.sum(score) + greatest(1 - F.sum("prior"), lit(0))
    predictions = (
        join_on(features, model, ["sign"])
        .groupBy("_signs", "cause", "prior")
        .agg(product("lift").alias("lift"))
        .groupBy("_signs")
        .agg(F.min(struct(-score, "cause"))["cause"], F.max(score) / normalizer)
        .toDF("_signs", "predicted_cause", "confidence")
    )
    return left_join_lookup(encoded, predictions, ["_signs"]).select(
        *fires.columns, "predicted_cause", "confidence"
    )


def evaluate_accuracy(
    feature_counts: DataFrame, predictions: DataFrame
) -> CauseAccuracy:
    """Compute the accuracy of the predictions and of a baseline fitted to the same training counts."""
    total = F.sum("count").alias("count")
    most_frequent_first = [desc("count"), asc(_LABEL_COLUMN)]
    state_modes = first_per_key(
        feature_counts.groupBy("state_code", _LABEL_COLUMN).agg(total),
        ["state_code"],
        most_frequent_first,
    )
    global_mode = (
        feature_counts.groupBy(_LABEL_COLUMN)
        .agg(total)
        .orderBy(*most_frequent_first)
        .select(_LABEL_COLUMN)
        .limit(1)
        .scalar()
    )
    with_baseline = left_join_lookup(
        predictions,
        state_modes.select("state_code", col(_LABEL_COLUMN).alias("guess")),
        ["state_code"],
    )
    accuracies = (
        avg((col(name) == col(_LABEL_COLUMN)).cast("int"))
        for name in ("predicted_cause", "guess")
    )
    return CauseAccuracy(
        *with_baseline.withColumn("guess", coalesce("guess", global_mode))
        .agg(count(_LABEL_COLUMN), *accuracies)
        .first()
    )


def train_and_evaluate_classifier(
    fires: DataFrame, first_test_year: int, location: str
) -> tuple[DataFrame, CauseAccuracy]:
    """Train on labelled fires before ``first_test_year``, predict the rest, and measure accuracy on those with a label."""
    fires = fires.select(
        "fod_id", "fire_year", _LABEL_COLUMN, "state_code", "discovery_doy", "fire_size"
    )
    is_training = (col("fire_year") < first_test_year) & col(_LABEL_COLUMN).isNotNull()
    feature_counts = count_fires_by_features(fires.filter(is_training))
    test_df = fires.filter(~is_training.eqNullSafe(True))
    if feature_counts.isEmpty():
        null_predictions = {
            "predicted_cause": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        predictions = test_df.withColumns(null_predictions)
        accuracy = CauseAccuracy(0, None, None)
    else:
        predictions = materialize(
            predict_causes(train_cause_model(feature_counts, location), test_df)
        )
        accuracy = evaluate_accuracy(feature_counts, predictions)
    log.info("%s", accuracy)
    return (
        predictions.select(
            "fod_id",
            col(_LABEL_COLUMN).alias("actual_cause"),
            "predicted_cause",
            "confidence",
        ),
        accuracy,
    )


def _encode_features() -> Column:
    """Encode the features as an array of ``name=value`` strings, with null for missing values."""
    return array(*(concat(lit(f"{name}="), name) for name in _FEATURE_COLUMNS))


def _with_categorical_features(fires: DataFrame) -> DataFrame:
    return fires.withColumns(
        {
            "season": floor(col("discovery_doy") / _DAYS_PER_SEASON).cast("string"),
            "size_class": floor(log2("fire_size")).cast("string"),
        }
    )
