"""Predict home win, draw and away win probabilities at half time.

The model consists of two stored tables, each built by a single aggregation. One holds each team's form. The other
holds the result probabilities for each *situation*: a combination of the half-time goal difference (``lead``) and the
home team's bucketed form advantage (``edge``). Rare situations are smoothed towards the distribution of all matches
with the same lead, so no probability is ever zero.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rint,
    stack,
    when,
)

from batchwell.operators.joins import left_join_lookup
from batchwell.scratch import materialize_with_metrics
from batchwell.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Maps each full-time result code to its probability column.
PROBABILITY_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}

_MAX_GOAL_LEAD = 3
_MAX_FORM_ADVANTAGE = 2
_FORM_BUCKET_WIDTH = 0.3
# Weight of the prior, as a pseudo-count of matches, when smoothing team form and situation probabilities.
_PRIOR_MATCHES = 30


@dataclass(frozen=True)
class ForecastLogLoss:
    """Mean log loss of the model and of a baseline that always predicts the training class frequencies."""

    matches: int
    model: float | None
    baseline: float | None


class MatchResultModel:
    """A match result model persisted at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        probability_ddl = ", ".join(
            f"{name} double" for name in PROBABILITY_COLUMNS.values()
        )
        self._forms = StoredTable(
            spark, f"{location}/forms", "team string, form double"
        )
        self._situations = StoredTable(
            spark, f"{location}/situations", f"lead int, edge int, {probability_ddl}"
        )

    def train(self, matches: DataFrame) -> None:
        """Fit and overwrite the stored model. ``matches`` must have half-time goals and a valid ``ftr``."""
        home_margin = (
            when(col("ftr") == "H", 1).when(col("ftr") == "A", -1).otherwise(0)
        )
        team_margins = stack(
            lit(2), "home_team", home_margin, "away_team", -home_margin
        ).alias("team", "margin")
        form = F.sum("margin") / (count("*") + _PRIOR_MATCHES)
        self._forms.replace(
            matches.select(team_margins).groupBy("team").agg(form.alias("form"))
        )

        result_aggs = (
            count_if(col("ftr") == code).alias(name)
            for code, name in PROBABILITY_COLUMNS.items()
        )
        counts = (
            self._with_situation(matches)
            .groupBy("lead", "edge")
            .agg(count("*").alias("matches"), *result_aggs)
        )
        self._situations.replace(
            counts.withColumns(
                {
                    name: _smoothed_probability(name)
                    for name in PROBABILITY_COLUMNS.values()
                }
            )
        )

    def predict(self, matches: DataFrame) -> DataFrame:
        """Add the three probability columns to ``matches``, using only the teams and half-time goals as features."""
        situations = self._situations.read()
        by_lead = situations.groupBy("lead").agg(
            *(avg(name).alias(f"lead_{name}") for name in PROBABILITY_COLUMNS.values())
        )
        # Safe to broadcast: lead and edge are clamped, so there are at most 35 situations for any training set size.
        with_probabilities = left_join_lookup(
            self._with_situation(matches), broadcast(situations), ["lead", "edge"]
        )
        with_fallbacks = left_join_lookup(
            with_probabilities, broadcast(by_lead), ["lead"]
        )
        uniform = lit(1 / len(PROBABILITY_COLUMNS))
        return with_fallbacks.select(
            *matches.columns,
            *(
                coalesce(name, f"lead_{name}", uniform).alias(name)
                for name in PROBABILITY_COLUMNS.values()
            ),
        )

    def _with_situation(self, matches: DataFrame) -> DataFrame:
        forms = self._forms.read()
        for side in ("home", "away"):
            matches = left_join_lookup(
                matches, forms.toDF(f"{side}_team", f"{side}_form"), [f"{side}_team"]
            )
        form_diff = coalesce("home_form", lit(0.0)) - coalesce("away_form", lit(0.0))
        return matches.withColumns(
            {
                "lead": _clamp(col("hthg").cast("long") - col("htag"), _MAX_GOAL_LEAD),
                "edge": _clamp(
                    rint(form_diff / _FORM_BUCKET_WIDTH), _MAX_FORM_ADVANTAGE
                ),
            }
        )


def train_and_evaluate_forecast(
    matches: DataFrame, cutoff_date: str, location: str
) -> tuple[DataFrame, ForecastLogLoss]:
    """Train on matches before ``cutoff_date``, and return predictions and log loss for those on or after it."""
    valid_matches = matches.dropna(subset=["match_date", "hthg", "htag"])
    is_holdout = col("match_date") >= lit(cutoff_date).cast("timestamp_ntz")
    label = col("ftr")
    training = valid_matches.filter(~is_holdout & label.isin(*PROBABILITY_COLUMNS))
    model = MatchResultModel(matches.sparkSession, location)
    model.train(training)

    def log_loss(probabilities: dict[str, Column]) -> Column:
        return avg(
            -F.log(
                coalesce(
                    *(when(label == code, prob) for code, prob in probabilities.items())
                )
            )
        )

    class_priors = training.agg(
        *(avg((label == code).cast("int")) for code in PROBABILITY_COLUMNS)
    ).first()
    predictions, metrics = materialize_with_metrics(
        model.predict(valid_matches.filter(is_holdout)).select(
            "match_no", "ftr", *PROBABILITY_COLUMNS.values()
        ),
        matches=count_if(label.isin(*PROBABILITY_COLUMNS)),
        model=log_loss({code: col(name) for code, name in PROBABILITY_COLUMNS.items()}),
        baseline=log_loss(
            {code: lit(prior) for code, prior in zip(PROBABILITY_COLUMNS, class_priors)}
        ),
    )
    report = ForecastLogLoss(**metrics)
    log.info("%s", report)
    return predictions, report


def _smoothed_probability(count_column: str) -> Column:
    lead_window = Window.partitionBy("lead")
    lead_prior = (F.sum(count_column).over(lead_window) + 1) / (
        F.sum("matches").over(lead_window) + len(PROBABILITY_COLUMNS)
    )
    return (col(count_column) + _PRIOR_MATCHES * lead_prior) / (
        col("matches") + _PRIOR_MATCHES
    )


def _clamp(value: Column, max_abs: int) -> Column:
    return greatest(lit(-max_abs), least(lit(max_abs), value)).cast("int")
