"""Season totals and team ratings computed from match results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, month, stack, year

from batchwell.operators.joins import left_join_lookup
from batchwell.operators.linear import solve_symmetric
from batchwell.scratch import materialize

_SEASON_START_MONTH = 7
_POINTS_PER_WIN = 3


def unpivot_team_results(matches: DataFrame) -> DataFrame:
    """Unpivot each played match into one row per ``team``, with ``goals_for`` and ``goals_against``.

    Matches are deduplicated by keeping the last one loaded. Rows with the same home and away team are dropped.
    """
    match_keys = ["match_date", "home_team", "away_team"]
    goal_columns = ["fthg", "ftag"]
    played = matches.dropna(subset=match_keys + goal_columns).filter(
        col("home_team") != col("away_team")
    )
    latest = played.groupBy(*match_keys).agg(
        *(max_by(name, "match_no").alias(name) for name in goal_columns)
    )
    team_rows = stack(
        lit(2),
        "home_team",
        "away_team",
        "fthg",
        "ftag",
        "away_team",
        "home_team",
        "ftag",
        "fthg",
    )
    return latest.select(
        "match_date", team_rows.alias("team", "opponent", "goals_for", "goals_against")
    )


def compute_season_totals(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results per season. Seasons start in July and are identified by their starting year."""
    match_date = col("match_date").cast("date")
    season = year(match_date) - (month(match_date) < _SEASON_START_MONTH).cast("int")
    return (
        unpivot_team_results(matches)
        .groupBy(season.alias("season"), "team")
        .agg(
            *_record(),
            *(F.sum(name).alias(name) for name in ("goals_for", "goals_against")),
        )
        .withColumn("points", _POINTS_PER_WIN * col("wins") + col("draws"))
    )


def compute_colley_ratings(matches: DataFrame) -> DataFrame:
    """Rate all teams on a common scale, adjusting for opponent strength (Colley, 2002).

    For each team, ``(2 + played) * strength = 2 + (wins - losses) / 2 + sum(opponent strengths)``, where the sum runs
    over its matches. Ratings average 1 within each connected component of the match graph.
    """
    head_to_head = materialize(
        unpivot_team_results(matches).groupBy("team", "opponent").agg(*_record())
    )
    team_totals = head_to_head.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("played", "wins", "losses"))
    )
    diagonal = team_totals.select(
        "team", "team", 2 + col("played"), 2 + (col("wins") - col("losses")) / 2
    )
    off_diagonal = head_to_head.select("team", "opponent", -col("played"), lit(None))
    solution = solve_symmetric(
        diagonal.union(off_diagonal).toDF("unknown", "term", "coefficient", "constant")
    )
    return left_join_lookup(team_totals, solution.toDF("team", "strength"), ["team"])


def _record() -> list[Column]:
    goals_for = col("goals_for")
    goals_against = col("goals_against")
    return [
        count("*").alias("played"),
        count_if(goals_for > goals_against).alias("wins"),
        count_if(goals_for == goals_against).alias("draws"),
        count_if(goals_for < goals_against).alias("losses"),
    ]
