"""Tests for approximate queries and models, checked against exact results and held-out data."""

import numpy as np
import pandas as pd
import pytest

from batchwell.operators.sketches import find_heavy_hitters
from batchwell.plans.fires import causes, geography
from batchwell.plans.fires import queries as fires
from batchwell.plans.matches import forecast
from batchwell.plans.matches import queries as matches
from batchwell.plans.movies import queries as movies
from batchwell.sources.catalog import read_table
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, collect_rows, run_sql


def test_approx_distinct_movies_is_within_five_percent(spark, any_tables):
    sql = """
        SELECT unnest(['day', 'week', 'all']) AS grain, movie_id,
               unnest([day, date_trunc('week', day)::DATE, NULL])::VARCHAR AS start
        FROM (SELECT movie_id, timezone('UTC', rated_at)::DATE AS day FROM ratings)
        WHERE movie_id IS NOT NULL AND day IS NOT NULL
    """
    periods = run_sql(
        f"SELECT grain, start, count(*), count(DISTINCT movie_id) FROM ({sql}) GROUP BY ALL",
        any_tables,
    )
    exact_counts = {
        (grain, str(start)): counts
        for grain, start, *counts in map(dict.values, periods.to_pylist())
    }
    estimates = collect_rows(movies.approx_distinct_movies(spark, any_tables))
    assert len(estimates) == len(exact_counts)
    for grain, start, row_count, estimate in estimates:
        exact_row_count, exact_movie_count = exact_counts[grain, str(start)]
        assert row_count == exact_row_count
        assert estimate == pytest.approx(exact_movie_count, rel=0.05, abs=2)


def test_approx_size_quantiles_are_within_rank_error_bound(spark, any_tables):
    sql = "SELECT fire_year, fire_size FROM wildfires WHERE fire_year IS NOT NULL AND isfinite(fire_size)"
    sizes_by_year = dict(
        list(run_sql(sql, any_tables).to_pandas().groupby("fire_year").fire_size)
    )
    estimates = collect_rows(fires.approx_fire_size_quantiles(spark, any_tables))
    assert {year: count for year, count, *_ in estimates} == {
        year: len(values) for year, values in sizes_by_year.items()
    }
    for year, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = 1 + np.flatnonzero(np.sort(sizes_by_year[year]) == value)
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(100_000, numPartitions=8).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id >= 99001 THEN -2 WHEN id % 49 = 0 THEN -3 ELSE id END AS key"
    )
    assert_rows(
        find_heavy_hitters(keys_df, "key", share=0.01),
        [(-1, 1000, 100_000), (-3, 2000, 100_000)],
    )


def test_team_strengths_satisfy_colley_equations(spark, any_tables):
    sql = """
        SELECT home_team, away_team, sign(fthg - ftag) AS result FROM match_scores
        WHERE match_date IS NOT NULL AND home_team <> away_team AND fthg + ftag IS NOT NULL
        QUALIFY match_no = max(match_no) OVER (PARTITION BY match_date, home_team, away_team)
    """
    matches_by_team = {}
    for home, away, result in map(dict.values, run_sql(sql, any_tables).to_pylist()):
        matches_by_team.setdefault(home, []).append((away, result))
        matches_by_team.setdefault(away, []).append((home, -result))
    ratings = collect_rows(matches.team_strength(spark, any_tables))
    strengths = {team: strength for team, *_, strength in ratings}
    assert sorted(team for team, *_ in ratings) == sorted(matches_by_team)
    for team, count, wins, losses, strength in ratings:
        opponents, results = zip(*matches_by_team[team])
        assert (count, wins, losses) == (
            len(results),
            results.count(1),
            results.count(-1),
        )
        assert (2 + count) * strength == pytest.approx(
            2 + sum(results) / 2 + sum(map(strengths.get, opponents)), abs=1e-9
        )


def test_region_clusters_converge_to_kmeans_fixed_point(spark, any_tables):
    sql = "SELECT fod_id, latitude, longitude FROM wildfires WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
    valid_pdf = run_sql(f"{sql} ORDER BY fod_id", any_tables).to_pandas()
    assigned_pdf = (
        fires.fire_region_clusters(spark, any_tables)
        .orderBy("fod_id")
        .toArrow()
        .to_pandas()
    )
    assert assigned_pdf.fod_id.tolist() == valid_pdf.fod_id.tolist()
    if valid_pdf.empty:
        return
    points = valid_pdf[["latitude", "longitude"]].to_numpy()
    centroids = assigned_pdf[["centre_lat", "centre_lng"]].to_numpy()
    assert set(assigned_pdf.region_no) == set(range(20))
    squared_distances = np.square(points - centroids).sum(axis=1)
    assert squared_distances == pytest.approx(
        np.square(points[:, None] - np.unique(centroids, axis=0))
        .sum(axis=2)
        .min(axis=1)
    )
    cluster_means = (
        pd.DataFrame(points)
        .groupby(assigned_pdf.region_no)
        .transform("mean")
        .to_numpy()
    )
    assert np.linalg.norm(cluster_means - centroids, axis=1).max() <= 0.1
    assert (
        squared_distances.sum() <= 0.06 * np.square(points - points.mean(axis=0)).sum()
    )


def test_new_fires_are_assigned_to_stored_regions(frame, tmp_path):
    schema = "fod_id long, latitude double, longitude double"
    geography.fit_region_centroids(
        frame(schema, [(1, 0, 0), (2, 0, 2), (3, 50, 50)]),
        2,
        seed=7,
        location=str(tmp_path),
    )
    assigned_df = geography.assign_regions(
        frame(schema, [(4, 3, 3), (5, 40, 60), (6, 99, 0)]), str(tmp_path)
    )
    assert_rows(assigned_df.drop("region_no"), [(4, 0.0, 1.0), (5, 50.0, 50.0)])


def test_classifier_predicts_known_cause_for_every_held_out_fire(spark, any_tables):
    sql = "SELECT fod_id, stat_cause_descr, (fire_year < 2019 AND stat_cause_descr IS NOT NULL) IS TRUE FROM wildfires"
    fire_rows = [tuple(fire.values()) for fire in run_sql(sql, any_tables).to_pylist()]
    labels = {cause for _, cause, is_training in fire_rows if is_training}
    predictions_df = fires.fire_cause_classifier(spark, any_tables)
    assert_rows(
        predictions_df.select("fod_id", "actual_cause"),
        [fire[:2] for fire in fire_rows if not fire[2]],
    )
    assert all(
        cause in labels and 0 < confidence <= 1
        for _, _, cause, confidence in collect_rows(predictions_df)
    )


def test_stored_cause_model_outperforms_per_state_mode_baseline(
    spark, supplied_tables, tmp_path
):
    labelled_df = read_table(spark, supplied_tables, "wildfires").dropna(
        subset=["stat_cause_descr"]
    )
    train_df = labelled_df.where("fire_year < 2019")
    test_df = labelled_df.where("fire_year >= 2019")
    feature_counts = causes.count_fires_by_features(train_df)
    causes.train_cause_model(feature_counts, f"{tmp_path}/model")
    predictions_df = causes.predict_causes(
        StoredTable(spark, f"{tmp_path}/model").read(), test_df
    )

    train_pdf = train_df.toArrow().to_pandas()
    scored_pdf = predictions_df.toArrow().to_pandas()
    mode_by_state = train_pdf.groupby("state_code").stat_cause_descr.agg(
        lambda state_causes: state_causes.mode()[0]
    )
    baseline_predictions = scored_pdf.state_code.map(mode_by_state).fillna(
        train_pdf.stat_cause_descr.mode()[0]
    )
    accuracy = causes.evaluate_accuracy(feature_counts, predictions_df)
    assert accuracy.model == pytest.approx(
        (scored_pdf.predicted_cause == scored_pdf.stat_cause_descr).mean()
    )
    assert accuracy.baseline == pytest.approx(
        (baseline_predictions == scored_pdf.stat_cause_descr).mean()
    )
    assert accuracy.model >= accuracy.baseline + 0.05


def test_classifier_supports_high_cardinality_labels(frame, tmp_path):
    ddl = "fod_id long, fire_year int, stat_cause_descr string, state_code string, discovery_doy int, fire_size double"
    train_rows = [
        (i, 2000, f"cause {i}", f"state {i}", None, None) for i in [*range(1500), 7]
    ]
    test_rows = [
        (-1, 2020, None, "state 1234", 5, 1.0),
        (-2, 2020, None, "elsewhere", None, None),
    ]
    predictions_df, _ = causes.train_and_evaluate_classifier(
        frame(ddl, train_rows + test_rows), 2019, str(tmp_path)
    )
    assert sorted(collect_rows(predictions_df.drop("actual_cause"))) == [
        (-2, "cause 7", pytest.approx(2 / 1501)),
        (-1, "cause 1234", pytest.approx(0.95, abs=0.001)),
    ]


def test_held_out_match_probabilities_are_positive_and_sum_to_one(spark, any_tables):
    sql = "SELECT match_no, ftr FROM match_scores WHERE match_date >= '2022-07-01' AND hthg + htag IS NOT NULL"
    scored_df = matches.match_result_model(spark, any_tables)
    assert_rows(
        scored_df.select("match_no", "ftr"), run_sql(sql, any_tables).to_pylist()
    )
    assert all(
        min(probs) > 0 and sum(probs) == pytest.approx(1)
        for _, _, *probs in collect_rows(scored_df)
    )


def test_stored_result_model_outperforms_class_prior_baseline(
    spark, supplied_tables, tmp_path
):
    matches_df = read_table(spark, supplied_tables, "match_scores")
    scored_df, log_loss = forecast.train_and_evaluate_forecast(
        matches_df, "2022-07-01", str(tmp_path)
    )
    true_class_probs = [
        probs["HDA".index(result)]
        for _, result, *probs in collect_rows(scored_df)
        if result in ("H", "D", "A")
    ]
    assert (log_loss.matches, log_loss.model) == (
        len(true_class_probs),
        pytest.approx(-np.log(true_class_probs).mean()),
    )
    assert log_loss.model <= 0.85 * log_loss.baseline <= 0.85 * np.log(3)

    half_time_df = matches_df.select(
        "match_no", "home_team", "away_team", "hthg", "htag"
    ).join(scored_df, "match_no", "semi")
    rescored_df = forecast.MatchResultModel(spark, str(tmp_path)).predict(half_time_df)
    assert_rows(
        rescored_df.select("match_no", *forecast.PROBABILITY_COLUMNS.values()),
        collect_rows(scored_df.drop("ftr")),
    )
