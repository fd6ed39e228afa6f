"""Tests that sketches and trained models stay within their error bounds."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from candlemill.functions.sql import with_columns
from candlemill.jobs.models import impute_volumes, train_peer_model, load_peer_model
from candlemill.operators import clustering, sketches
from candlemill.plans import statistics, statistics_sql
from candlemill.sources.tables import TableReader
from tests import brute_force
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_medians_are_within_rank_error_bound(spark, folder):
    rows_by_symbol = brute_force.read_feed_by_symbol(folder)
    estimates = statistics.approx_symbol_medians(spark, folder).collect()
    assert sorted(row.symbol for row in estimates) == sorted(rows_by_symbol)
    for row, column in product(estimates, ("close", "volume")):
        values = np.array(
            [
                bar[column]
                for bar in rows_by_symbol[row.symbol]
                if bar[column] is not None
            ]
        )
        median = row[f"median_{column}"]
        assert row[f"{column}s"] == len(values)
        assert (median is None) == (len(values) == 0)
        assert (
            median is None
            or max((values < median).mean(), (values > median).mean()) <= 0.51
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    query = (
        f"SELECT year(date), list(daily_return) FROM ({statistics_sql.DAILY_RETURNS})"
    )
    returns_by_year = dict(
        connect_duckdb(folder)
        .sql(f"{query} WHERE daily_return IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    estimates = collect_sorted_rows(statistics.approx_return_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        product(returns_by_year, sketches.PERCENTILES)
    )
    for year, percentile, count, estimate in estimates:
        returns = np.array(returns_by_year[year])
        assert count == len(returns)
        assert (returns < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (returns <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    query = """SELECT year(bar_ts), count(*), count(DISTINCT symbol), count(DISTINCT (symbol, bar_ts::DATE))
                   FROM feed_bars GROUP BY 1 ORDER BY 1"""
    exact_rows = connect_duckdb(folder).sql(query).fetchall()
    for estimated, exact in zip(
        collect_sorted_rows(statistics.approx_yearly_coverage(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def standardize(points):
    std = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(std > 0, std, 1)


def squared_error(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_peer_clusters_converge_and_cover_eligible_symbols(spark, folder):
    rows = collect_sorted_rows(statistics.profile_clusters(spark, folder))
    expected_query = f"""SELECT symbol, ln(std_daily_return), ln(median_volume)
                   FROM ({statistics_sql.RETURN_STATS}) JOIN ({statistics_sql.VOLUME_STATS}) USING (symbol)
                   WHERE return_count >= 20 AND std_daily_return > 0 AND median_volume > 0"""
    assert_same_rows(
        [row[:3] for row in rows], connect_duckdb(folder).sql(expected_query).fetchall()
    )
    points = standardize(np.array([row[1:3] for row in rows]))
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(5).normal(size=(8, 2)).tolist(),
        [[0.0, 1.0], [0.0001, 1.0], [0.0002, 1.0], [0.0003, 1.0], [90.0, 1.0]],
        [[1.0, 2.0], [1.0, 2.0], [3.0, 2.0]],
        [[1.0, 2.0]],
    ],
    ids=["scattered", "four in one grid cell", "two distinct", "single"],
)
def test_peer_clustering_is_near_optimal(spark, points):
    profiles_df = (
        spark.createDataFrame(points, "log_volatility double, log_volume double")
        .coalesce(1)
        .checkpoint()
    )
    rows = collect_sorted_rows(
        clustering.fit_peer_groups(profiles_df).assign(profiles_df)
    )
    features = standardize(np.array([row[:2] for row in rows]))
    labels = np.array([row[2] for row in rows])
    min_error = min(
        squared_error(features, np.array([0, *other_labels]))
        for other_labels in product(range(4), repeat=len(rows) - 1)
    )
    assert set(labels) == set(range(min(4, len(set(map(tuple, points))))))
    assert squared_error(features, labels) <= 1.25 * min_error + 1e-18


def test_peer_model_assignments_are_unchanged_by_repartitioning_and_reloading(
    spark, sample_folder, tmp_path
):
    feed_df = TableReader(spark, sample_folder).read("feed_bars")
    original_df = train_peer_model(feed_df, str(tmp_path))
    repartitioned_df = train_peer_model(feed_df.repartition(7), str(tmp_path))
    reloaded_df = load_peer_model(spark, str(tmp_path)).assign(
        original_df.drop("cluster_id")
    )
    assignments = [
        collect_sorted_rows(df, "symbol", "cluster_id")
        for df in (original_df, repartitioned_df, reloaded_df)
    ]
    assert assignments[0] == assignments[1] == assignments[2]


def test_volume_imputation_covers_all_targets_and_beats_mean_baseline(spark, folder):
    targets, baseline_by_symbol = {}, {}
    for symbol, rows in brute_force.read_feed_by_symbol(folder).items():
        rows_by_target_flag = defaultdict(list)
        for row in brute_force.deduplicate_by_date(rows):
            volume = (
                row["volume"]
                if row["volume"] is not None and row["volume"] >= 0
                else None
            )
            rows_by_target_flag[volume is None or row["date"].day == 15].append(
                (row["date"], volume)
            )
        if rows_by_target_flag[False]:
            baseline_by_symbol[symbol] = np.mean(
                [math.log1p(volume) for _, volume in rows_by_target_flag[False]]
            )
            targets.update(
                {(symbol, day): volume for day, volume in rows_by_target_flag[True]}
            )

    estimates = collect_sorted_rows(statistics.volume_imputation(spark, folder))
    assert [(row[:2], row[2]) for row in estimates] == sorted(targets.items())
    assert all(0 <= row[3] < math.inf for row in estimates)
    holdout = [
        (*np.log1p(row[2:]), baseline_by_symbol[row[0]])
        for row in estimates
        if row[2] is not None
    ]
    if len(holdout) >= 500:
        actual, predicted, baseline = np.array(holdout).T
        assert (
            np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - baseline).mean()
        )


def test_holdout_volumes_do_not_leak_into_estimates(spark, sample_folder, tmp_path):
    feed_df = TableReader(spark, sample_folder).read("feed_bars")
    estimates_df, errors_df = impute_volumes(feed_df, str(tmp_path))
    perturbed_df, _ = impute_volumes(
        with_columns(feed_df, volume="IF(day(bar_ts) = 15, 7, volume)").repartition(5),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        estimates_df.drop("actual_volume")
    ) == collect_sorted_rows(perturbed_df.drop("actual_volume"))
    holdout_count, model_error, baseline_error = errors_df.first()
    assert holdout_count >= 500
    assert model_error <= 0.8 * baseline_error
