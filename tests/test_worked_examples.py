"""Test queries on small tables against manually calculated expected values."""

import hashlib
import math

import numpy as np
import pytest

from pitchwork.domain import FEATURES
from pitchwork.errors import SettingsError
from pitchwork.plans import errors, evaluation, explorer, preparation, profiling, trials
from tests import made_up
from tests.made_up import NAN, epoch_logs, make_player, make_prediction, trial
from tests.support import assert_same_rows

KEEPER, FIELD = "goalkeeper", "outfield"

# The three players are assigned to the test, validation and training splits in hash order.
TESTED, VALIDATING, TRAINING = sorted(
    (1, 2, 3), key=lambda player_id: hashlib.md5(f"42:{player_id}".encode()).hexdigest()
)


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    rows = [
        make_player(TESTED, 1, overall=60, age=20, pace=1.0),
        make_player(TESTED, 3, overall=70, age=30, pace=NAN),
        make_player(VALIDATING, 2, overall=64, age=24),
        make_player(VALIDATING, 3, overall=68, age=28, pace=3.0),
        *[make_player(TRAINING, 1, overall=80, age=40, pace=1.0)] * 2,
        make_player(TRAINING, 2, keeper=True, overall=None),
        make_player(TRAINING, 3, keeper=True, overall=120),
    ]
    bias_by_stage = {"final": 66.0, "baseline": 70.0}
    models = [
        model | {"w3": [0.0] * 32, "b3": bias_by_stage[model["stage"]]}
        for model in made_up.models()
    ]
    return spark, made_up.write_tables(
        tmp_path_factory.mktemp("records"), players=rows, official_models=models
    )


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    trial_rows = [
        trial(1, learning_rate=0.001, patience=1),
        trial(2, learning_rate=0.003, patience=2),
        trial(3, learning_rate=0.009, patience=None),
        trial(
            4,
            search_id=2,
            search_kind="duration",
            population=KEEPER,
            epochs=50,
            patience=None,
        ),
    ]
    late_improvement_maes = [3.0, 4.0, 2.0]
    epoch_rows = (
        epoch_logs(1, late_improvement_maes)
        + epoch_logs(2, late_improvement_maes)
        + epoch_logs(3, [2.0])
    )
    epoch_rows += epoch_logs(4, [5.0] * 34 + [1.0] * 6)
    return spark, made_up.write_tables(
        tmp_path_factory.mktemp("logs"), trials=trial_rows, epoch_logs=epoch_rows
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    predictions = [
        make_prediction(1, 1, 60.5, 62.5),
        make_prediction(1, 2, 70, 68),
        make_prediction(1, 3, 80.25, 80.375, KEEPER),
        make_prediction(1, 4, 50, NAN),
        make_prediction(2, 1, 60.5, 61.5),
        make_prediction(2, 9, 70, 71),
    ]
    players = [
        make_player(1, player_positions="ST, LW", age=21, height_cm=181, weight_kg=71),
        *[make_player(2, player_positions=" ST", age=None, height_cm=182, weight_kg=72)]
        * 2,
        make_player(3, player_positions=None, age=23, height_cm=183, weight_kg=73),
    ]
    document = made_up.make_evaluation_document()
    document["comparison"][KEEPER] = {
        "mae": 0.25,
        "rmse": 0.5,
        "r2": -1,
        "test_samples": 7,
    }
    document["populations"][KEEPER]["training_history"] |= {
        "train_loss": [1, None],
        "stopped_early": None,
    }
    document["populations"][FIELD]["training_history"]["train_loss"] = [3, 1, 0]
    requests = [
        {},
        {"population": FIELD, "direction": "over"},
        {"rating_low": 70.0, "rating_high": 80.25},
    ]
    requests += [{"player_id_text": " +2"}, {"error_low": 2.0}, {"run_id": 5}]
    return spark, made_up.write_tables(
        tmp_path_factory.mktemp("runs"),
        predictions=predictions,
        players=players,
        eval_runs=[
            made_up.run(1, document),
            made_up.run(2, reference_run_id=1, evaluation_json="[]"),
        ],
        filter_requests=[
            {"request_id": request_id, "run_id": 1} | request
            for request_id, request in enumerate(requests)
        ],
    )


def test_missingness_by_segment(records):
    missingness_df = profiling.missingness_by_segment(*records).filter(
        "column_name IN ('pace', 'overall', 'age')"
    )
    assert_same_rows(
        missingness_df,
        [
            (FIELD, 2, "pace", 1, 1, True, False),
            (FIELD, 3, "pace", 1, 2, False, False),
            (KEEPER, 2, "pace", 1, 1, True, False),
            (KEEPER, 2, "overall", 1, 1, True, False),
            (KEEPER, 3, "pace", 1, 1, True, False),
        ],
    )


def test_target_leakage_screen_computes_correlations(records):
    correlations_df = profiling.target_leakage_screen(*records).filter(
        "column_name IN ('age', 'pace', 'skill_moves')"
    )
    # Pace 1, 3, 1, 1 vs. target 60, 68, 80, 80: centered cross-products sum to -8, squared deviations to 3 and 288.
    outfield_rows = [
        ("age", 6, 1.0, True),
        ("pace", 4, -8 / math.sqrt(3 * 288), False),
        ("skill_moves", 6, None, True),
    ]
    goalkeeper_rows = [
        (name, 0, None, name in FEATURES[KEEPER]) for name, *_ in outfield_rows
    ]
    assert_same_rows(
        correlations_df,
        [(FIELD, *row) for row in outfield_rows]
        + [(KEEPER, *row) for row in goalkeeper_rows],
    )


def test_cross_population_players_and_records_per_player(records):
    assert_same_rows(
        profiling.cross_population_players(*records), [(TRAINING, 2, 2, 2, 3, 1, 1)]
    )
    assert_same_rows(
        profiling.records_per_player(*records),
        [(2, 2, 2 / 3, 0.5, 2.0), (4, 1, 1 / 3, 0.5, 3.0)],
    )


def test_split_statistics_account_for_all_rows(records):
    statistics = preparation.split_statistics(*records).collect()
    assert len(statistics) == 10
    assert_same_rows(
        [row for row in statistics if row.row_count],
        [
            (FIELD, "test", 2, 1, 1 / 3, 65.0),
            (FIELD, "val", 2, 1, 1 / 3, 66.0),
            (FIELD, "train", 2, 1, 1 / 3, 80.0),
            (KEEPER, "missing_target", 1, 1, 0.5, None),
            (KEEPER, "rejected", 1, 1, 0.5, 120.0),
        ],
    )


def test_split_audit_finds_leakage_only_in_edition_split(records):
    audit_df = preparation.split_leak_audit(*records).drop("population")
    grouped = [
        ("grouped", pair, 1, 1, 0, 0)
        for pair in ("train_val", "train_test", "val_test")
    ]
    by_edition = [
        ("train_val", 2, 1, 0, 0),
        ("train_test", 2, 2, 1, 1),
        ("val_test", 1, 2, 1, 1),
    ]
    assert_same_rows(audit_df, grouped + [("by_edition", *row) for row in by_edition])


def test_validation_metrics_for_constant_models(records):
    baseline = (2, 20.0, 4.0, math.sqrt(20), -4.0, False)
    final = (2, 4.0, 2.0, 2.0, 0.0, True)
    expected = [(FIELD, "baseline", *baseline), (FIELD, "final", *final)]
    assert_same_rows(evaluation.compare_official_models(*records), expected)


def test_earliest_tied_trial_is_selected_as_fine_grid_center(logs):
    best_trials = [
        (1, 2, "learning_rate", FIELD, 0.003, 256, 3, 2.0, 3, 2.0),
        (2, 4, "duration", KEEPER, 0.001, 256, 35, 1.0, 1, None),
    ]
    assert_same_rows(trials.select_search_winners(*logs), best_trials)
    expected_grid = [
        (1, 1, 0.003, 0.001 * math.sqrt(3)),
        (1, 2, 0.003, 0.003 * math.sqrt(3)),
    ]
    assert_same_rows(trials.fine_learning_rate_grid(*logs), expected_grid)


def test_higher_epoch_limit_captures_late_improvement(logs):
    assert_same_rows(
        trials.epoch_budget_replay(*logs),
        [(4, KEEPER, 30, 1, 5.0, 40, 35, 1.0, 4.0, True)],
    )


def test_low_early_stopping_patience_misses_late_improvement(logs):
    outfield_rows = [(FIELD, 1, 3, 2, 5, 8 / 3, 2)] + [
        (FIELD, patience, 3, 0, 7, 2.0, 0) for patience in (2, 3, 5, 7, 10)
    ]
    goalkeeper_rows = [
        (KEEPER, patience, 1, 1, patience + 1, 5.0, 1)
        for patience in (1, 2, 3, 5, 7, 10)
    ]
    assert_same_rows(trials.patience_sweep(*logs), outfield_rows + goalkeeper_rows)


def test_largest_errors_include_physical_attributes_and_omit_player_ids(runs):
    assert_same_rows(
        errors.largest_errors_with_attributes(*runs),
        [
            (1, FIELD, 1, 60.5, 62.5, 2.0, 2.0, 21, 181, 71),
            (1, FIELD, 2, 70.0, 68.0, -2.0, 2.0, None, 182, 72),
            (1, KEEPER, 1, 80.25, 80.375, 0.125, 0.125, 23, 183, 73),
            (2, FIELD, 1, 60.5, 61.5, 1.0, 1.0, 21, 181, 71),
        ],
    )


def test_errors_by_position_and_by_player(runs):
    strikers = ("ST", 3, 2, 1 / 3, 5 / 3, math.sqrt(3), True)
    goalkeepers = ("unknown", 1, 1, 0.125, 0.125, 0.125, True)
    assert_same_rows(
        errors.errors_by_position(*runs),
        [(FIELD, 1, *strikers), (KEEPER, 1, *goalkeepers)],
    )
    assert_same_rows(
        errors.player_error_profile(*runs),
        [
            (FIELD, 1, 2, 2, 1.5, 1.5, 2.0, 1, "over"),
            (FIELD, 2, 1, 1, -2.0, 2.0, 2.0, 1, "under"),
            (FIELD, 9, 1, 1, 1.0, 1.0, 1.0, 2, "over"),
            (KEEPER, 3, 1, 1, 0.125, 0.125, 0.125, 1, "over"),
        ],
    )


def test_rerun_comparison_counts_added_removed_and_changed_records(runs):
    assert_same_rows(
        errors.compare_rerun_predictions(*runs), [(2, 1, 1, 1, 2, 1, 1.0, False)]
    )


def test_training_summary_and_curves_from_stored_history(runs):
    assert_same_rows(
        explorer.training_summary(*runs),
        [(1, KEEPER, 2, 2, 0.5, None), (1, FIELD, 3, 2, 0.5, False)],
    )
    curve = [
        (1, 3.0, 2.0, 2.0, False),
        (2, 1.0, 0.5, 0.5, True),
        (3, 0.0, 0.75, 0.75, False),
    ]
    assert_same_rows(
        explorer.training_curves(*runs), [(1, FIELD, *point, False) for point in curve]
    )


def test_population_comparison_panels_from_stored_metrics(runs):
    panels = [
        ("mae", 0.25, 0.5, 7, 2, KEEPER),
        ("rmse", 0.5, 0.5, 7, 2, "tie"),
        ("r2", -1.0, 0.5, 7, 2, FIELD),
    ]
    assert_same_rows(
        explorer.population_comparison_panels(*runs), [(1, *panel) for panel in panels]
    )


def test_histograms_share_bin_edges_unless_filtered_by_population(runs):
    assert_same_rows(
        explorer.error_histogram(*runs).filter("row_count > 0"),
        [
            (1, FIELD, 0, 1, 5.0, -2.0, 2.0, 0.0),
            (1, FIELD, 39, 1, 5.0, -2.0, 2.0, 0.0),
            (1, KEEPER, 21, 1, 10.0, -2.0, 2.0, 0.125),
            (2, FIELD, 20, 2, 40.0, 0.5, 1.5, 1.0),
        ],
    )
    goalkeeper_df = explorer.error_histogram(*runs, population=KEEPER).filter(
        "row_count > 0"
    )
    assert_same_rows(goalkeeper_df, [(1, KEEPER, 20, 1, 40.0, -0.375, 0.625, 0.125)])
    with pytest.raises(SettingsError, match="population"):
        explorer.error_histogram(*runs, population="all")


def test_rating_grid_rounds_half_up(runs):
    cells = [
        (1, FIELD, 61, 63),
        (1, FIELD, 70, 68),
        (1, KEEPER, 80, 80),
        (2, FIELD, 61, 62),
        (2, FIELD, 70, 71),
    ]
    assert sorted(explorer.actual_vs_predicted_grid(*runs).collect()) == sorted(
        (*cell, 1) for cell in cells
    )


def test_largest_error_bars_and_scatter_sample_filter_population_before_limit(runs):
    goalkeeper_bar = ("goalkeeper · id 3", 80.25, 80.375, 0.125)
    bars = [
        (1, 1, "outfield · id 1", 60.5, 62.5, 2.0),
        (1, 2, "outfield · id 2", 70.0, 68.0, -2.0),
        (1, 3, *goalkeeper_bar),
    ]
    assert_same_rows(explorer.largest_error_bars(*runs).filter("run_id = 1"), bars)
    assert_same_rows(
        explorer.largest_error_bars(*runs, limit=1, population=KEEPER),
        [(1, 1, *goalkeeper_bar)],
    )
    sample_df = explorer.scatter_sample(*runs, size=1, population=KEEPER)
    assert_same_rows(sample_df, [(1, KEEPER, 3, 80.25, 80.375, 1, 1, 80.25, 80.375)])


def test_population_chart_data(runs):
    def count_by_bin(*bins: int) -> list[int]:
        return np.bincount(bins, minlength=40).tolist()

    assert_same_rows(
        explorer.population_chart_data(*runs, bars=1).filter("run_id = 1"),
        [
            (
                1,
                FIELD,
                2,
                -2.0,
                2.0,
                0.0,
                count_by_bin(0, 39),
                [1],
                [2.0],
                2,
                [60.5, 70.0],
                [62.5, 68.0],
                60.5,
                70.0,
            ),
            (
                1,
                KEEPER,
                1,
                -0.375,
                0.625,
                0.125,
                count_by_bin(20),
                [3],
                [0.125],
                1,
                [80.25],
                [80.375],
                80.25,
                80.375,
            ),
        ],
    )


def test_filter_bounds_cover_all_valid_predictions(runs):
    bounds = [
        ("both", 60, 81, 0, 2, 3),
        (KEEPER, 80, 81, 0, 0.13, 1),
        (FIELD, 60, 70, 0, 2, 2),
    ]
    assert (
        sorted(
            explorer.prediction_filter_bounds(*runs)
            .filter("run_id = 1")
            .drop("run_id")
            .collect()
        )
        == bounds
    )


def test_filter_match_counts(runs):
    counts = [
        (True, 3, 3),
        (True, 2, 1),
        (True, 3, 2),
        (True, 3, 1),
        (False, None, None),
        (True, 0, 0),
    ]
    assert_same_rows(
        explorer.filter_match_counts(*runs),
        [(request_id, *row) for request_id, row in enumerate(counts)],
    )
