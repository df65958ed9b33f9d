"""Match jobs and reports over the input tables. The match table simulates the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwell.operators import positions
from batchwell.plans import transfer
from batchwell.plans.dates import NOON_RUN
from batchwell.plans.matches import extracts, forecast, standings
from batchwell.scratch import create_scratch_folder
from batchwell.sources.catalog import read_table
from batchwell.sources.tables import StoredTable

_HOME_WINS_SQL = """
    SELECT match_no, match_date, home_team AS winner, away_team AS loser, fthg AS winner_goals, ftag AS loser_goals
    FROM {source}
    WHERE ftr = 'H'
"""


def match_paged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all matches in pages of 80, ordered by ``match_no``."""
    return extracts.PagedRead(_read_matches(spark, data_dir), "match_no").all_pages()


def batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and ``match_no`` ranges that split the match table into batches of 80."""
    return positions.compute_batch_ranges(
        _read_matches(spark, data_dir), "match_no", extracts.PAGE_SIZE
    )


def source_query_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the home wins with a SQL query, and write them with the noon run's metadata."""
    return extracts.extract_query(
        _read_matches(spark, data_dir),
        _HOME_WINS_SQL,
        NOON_RUN,
        create_scratch_folder(spark),
    )


def table_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fixtures into a new table, renaming and casting columns to match its schema."""
    column_mapping = {
        "match_no": "fixture_id",
        "match_date": "played_on",
        "home_team": "host",
        "away_team": "guest",
    }
    target = StoredTable(
        spark,
        create_scratch_folder(spark),
        "fixture_id bigint, host string, guest string, played_on date",
    )
    transfer.copy_table(_read_matches(spark, data_dir), column_mapping, target)
    return target.read()


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's wins, draws, losses, goals and points per season."""
    return standings.compute_season_totals(_read_matches(spark, data_dir))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating, which adjusts for opponent strength."""
    return standings.compute_colley_ratings(_read_matches(spark, data_dir))


def match_result_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the half-time model on matches before July 2022, and predict result probabilities for later matches."""
    predictions, _ = forecast.train_and_evaluate_forecast(
        _read_matches(spark, data_dir), "2022-07-01", create_scratch_folder(spark)
    )
    return predictions


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_scores")
