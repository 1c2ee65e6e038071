from collections import Counter, defaultdict
from contextlib import nullcontext

import pytest

from pitchwork.errors import DataError, SettingsError
from pitchwork.operators import associations, charts, error_analysis
from pitchwork.plans import errors, explorer, inputs
from pitchwork.plans.errors_sql import POOLED_RANK_CORRELATIONS_SQL
from tests.made_up import make_player, make_prediction
from tests.support import (
    as_if_large,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
)

SCATTER_POINT_COLUMNS = (
    "run_id",
    "population",
    "player_id",
    "actual_overall",
    "predicted_overall",
)
parametrize_data_dirs = pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])


def test_metrics_match_hand_computed_values(table):
    predictions_df = table(
        "predictions",
        [
            make_prediction(1, 1, 60, 61),
            make_prediction(1, 2, 70, 68),
            make_prediction(1, 3, 80, 80),
        ],
    )
    expected_metrics = (
        3,
        1.0,
        (5 / 3) ** 0.5,
        1 - 5 / 200,
        -1 / 3,
        1,
        1,
        1,
        1 / 3,
        1 / 3,
        1 / 3,
    )
    assert_same_rows(
        error_analysis.error_summary(predictions_df),
        [(1, "outfield", *expected_metrics)],
    )
    assert [
        row.error
        for row in sorted(
            error_analysis.largest_errors(predictions_df, limit=2).collect()
        )
    ] == [-2, 1]


def test_r2_with_constant_actuals(table):
    predictions_df = table(
        "predictions",
        [make_prediction(1, 1, 70.1, 70.1), make_prediction(2, 1, 70.1, 71)] * 7,
    )
    assert_same_rows(
        error_analysis.regression_metrics(predictions_df).select("run_id", "r2"),
        [(1, 1.0), (2, 0.0)],
        tolerance=0,
    )


def test_rating_bands_are_upper_inclusive_and_configurable(table):
    predictions_df = table(
        "predictions",
        [
            make_prediction(run_id, 1, actual, 60)
            for run_id, actual in enumerate([59.999, 59.9995, 90])
        ],
    )
    assert [
        row.rating_range
        for row in sorted(error_analysis.band_errors(predictions_df).collect())
    ] == ["<60", "60-69", "90+"]
    custom_bands_df = error_analysis.band_errors(
        predictions_df, [], edges=[75.0], labels=["low", "high"]
    )
    assert_same_rows(
        custom_bands_df.select("rating_range", "samples"), [("low", 2), ("high", 1)]
    )


@pytest.mark.parametrize("count", [0, -1, 2.5, True])
def test_limits_and_sizes_must_be_positive_integers(table, count):
    predictions_df = table("predictions", [])
    with pytest.raises(SettingsError):
        error_analysis.largest_errors(predictions_df, limit=count)
    with pytest.raises(SettingsError):
        charts.scatter_sample(predictions_df, count)


def test_prediction_columns_must_exist_and_be_numeric(table):
    predictions_df = table("predictions", [])
    with pytest.raises(DataError, match="player_id, error"):
        error_analysis.filter_valid_predictions(
            predictions_df.drop("error", "player_id")
        )
    with pytest.raises(DataError, match="numeric: error"):
        error_analysis.filter_valid_predictions(
            predictions_df.withColumn("error", predictions_df.error > 0)
        )


@parametrize_data_dirs
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    errors_by_group = defaultdict(list)
    for row in inputs.valid(spark, data_dir).collect():
        errors_by_group[row.run_id, row.population].append(row.absolute_error)
    quantiles_by_group = index_by_key(
        errors.approx_error_quantiles(spark, data_dir), "run_id", "population"
    )
    assert set(quantiles_by_group) == set(errors_by_group)
    for key, values in errors_by_group.items():
        row = quantiles_by_group[key]
        assert (row.samples, row.max_absolute_error) == (len(values), max(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value > estimate for value in values)
                <= (1.001 - quantile) * len(values) + 1
            )


@parametrize_data_dirs
def test_approx_pooled_correlations_match_exact_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    approx_df = errors.approx_feature_error_spearman(spark, data_dir)
    assert_matches_sql(
        approx_df, POOLED_RANK_CORRELATIONS_SQL, data_dir, tolerance=0.01
    )


def test_errors_within_bucket_resolution_are_ranked_exactly(table):
    players_df = table(
        "players", [make_player(player_id, age=player_id) for player_id in range(40)]
    )
    near_tied_rows = [
        make_prediction(1, player_id, 70, 71 + player_id * 1e-9)
        for player_id in range(40)
    ]
    constant_rows = [
        make_prediction(1, player_id, 70, 70, "goalkeeper") for player_id in range(40)
    ]
    joined_df = associations.join_features(
        table("predictions", near_tied_rows + constant_rows), players_df
    )
    correlations_df = (
        associations.approximate_rank_correlations(joined_df)
        .filter("feature = 'age'")
        .drop("feature")
    )
    assert_same_rows(
        correlations_df, [("outfield", 40, 1.0, 1.0), ("goalkeeper", 40, None, None)]
    )
    assert associations.approximate_rank_correlations(
        joined_df.filter("false")
    ).isEmpty()


def test_scatter_sample_is_order_independent_subset_of_each_run(spark, odd_dir):
    valid_df = inputs.valid(spark, odd_dir)
    point_counts = Counter(
        map(tuple, valid_df.select(*SCATTER_POINT_COLUMNS).collect())
    )
    sampled_rows = explorer.scatter_sample(spark, odd_dir, size=50).collect()
    assert_same_rows(
        charts.scatter_sample(
            valid_df.repartition(5).sortWithinPartitions("error"), 50
        ),
        sampled_rows,
        tolerance=0,
    )
    assert not Counter(row[:5] for row in sampled_rows) - point_counts
    for run_id, total in Counter(point[0] for point in point_counts.elements()).items():
        run_rows = [row for row in sampled_rows if row.run_id == run_id]
        ratings = [rating for row in run_rows for rating in row[3:5]]
        assert {row[5:] for row in run_rows} == {
            (total, len(run_rows), min(ratings), max(ratings))
        }
        assert len(run_rows) == min(50, total)


@pytest.mark.parametrize("plans", [nullcontext, as_if_large])
def test_samples_count_duplicates_and_exclude_null_run_ids(spark, table, plans):
    run_sizes = {None: 2, 1: 1, 2: 3, 3: 4}
    rows = [
        make_prediction(run_id, 7, 70, 71)
        for run_id, size in run_sizes.items()
        for _ in range(size)
    ]
    valid_df = table(
        "predictions", rows + [make_prediction(None, 8, 60, 62, "goalkeeper")] * 5
    )
    with plans(spark):
        sample_df = charts.scatter_sample(valid_df, 3).select(
            "run_id", "total_rows", "shown_rows"
        )
        assert_same_rows(sample_df, [(1, 1, 1)] + [(2, 3, 3), (3, 4, 3)] * 3)
        charts_df = charts.population_charts(valid_df, 3).select(
            "run_id", "total_rows", "scatter_actual"
        )
        assert_same_rows(
            charts_df, [(1, 1, [70.0]), (2, 3, [70.0] * 3), (3, 4, [70.0] * 3)]
        )
        assert charts.population_charts(table("predictions", [])).isEmpty()


def test_duplicate_rows_are_sampled_uniformly(spark):
    predictions_df = spark.range(400 * 100).selectExpr(
        "id div 100 AS run_id",
        "'outfield' AS population",
        "if(id % 100 < 60, 0, id % 100) AS player_id",
        "70D AS actual_overall",
        "71D AS predicted_overall",
    )
    duplicate_counts = Counter(
        row.run_id
        for row in charts.scatter_sample(predictions_df, 10).collect()
        if row.player_id == 0
    )
    mean = sum(duplicate_counts.values()) / 400
    assert mean == pytest.approx(6, abs=0.3)
    assert sum(
        (duplicate_counts[run_id] - mean) ** 2 for run_id in range(400)
    ) / 400 == pytest.approx(10 * 0.24 * 90 / 99, rel=0.25)
