import json
from dataclasses import replace

import numpy as np
import pytest

from pitchwork.domain import POPULATIONS
from pitchwork.errors import SettingsError
from pitchwork.jobs import training, tuning
from pitchwork.plans import training as queries
from pitchwork.session import run_concurrently
from pitchwork.training.search import (
    BatchSearch,
    Candidate,
    RateSearch,
    select_best_candidate,
)
from pitchwork.training.settings import Settings, baseline_settings
from pitchwork.training.trainer import Epoch, Trial
from tests.made_up import NAN

FULL_TRAINING_QUERIES = (
    queries.search_learning_rate,
    queries.search_batch_size,
    queries.compare_training_duration,
    queries.regenerate_artifacts,
)


@pytest.fixture(scope="module")
def results(spark, clean_dir, tmp_path_factory):
    """Run the long-running queries concurrently and map each to its rows and output directory."""
    output_dirs = {
        query: tmp_path_factory.mktemp(query.__name__)
        for query in FULL_TRAINING_QUERIES
    }
    tasks = [
        lambda query=query: query(spark, clean_dir, output_dirs[query]).collect()
        for query in FULL_TRAINING_QUERIES
    ]
    return {
        query: (rows, output_dirs[query])
        for query, rows in zip(FULL_TRAINING_QUERIES, run_concurrently(spark, *tasks))
    }


def group_by_population(rows):
    return [
        [row for row in rows if row.population == population]
        for population in POPULATIONS
    ]


def assert_only_the_best_is_tested(trials):
    best = min(trials, key=lambda row: row.val_mae)
    assert (
        [row for row in trials if row.selected]
        == [row for row in trials if row.test_mae is not None]
        == [best]
    )
    assert best.test_r2 > 0.9


@pytest.mark.parametrize(
    "changes",
    [
        {"low": 0},
        {"high": 0.0001},
        {"high": NAN},
        {"coarse_trials": 1},
        {"fine_trials": 2.5},
        {"refinement": 1},
    ],
)
def test_learning_rate_search_rejects_invalid_settings(changes):
    with pytest.raises(SettingsError):
        RateSearch(**changes)


@pytest.mark.parametrize("sizes", [(), (64, 64), (0,), (True,), (1.5,)])
def test_batch_size_search_rejects_invalid_sizes(sizes):
    with pytest.raises(SettingsError):
        BatchSearch(sizes)


def test_learning_rate_grids_are_log_spaced():
    search = RateSearch()
    coarse = search.coarse_rates()
    assert (coarse[0], coarse[-1]) == (0.0001, 0.01) and np.diff(
        np.log10(coarse)
    ) == pytest.approx([1 / 3] * 6)
    assert search.fine_rates(coarse[3]) == pytest.approx(
        [0.001 / 3, 0.001 / 3**0.5, 0.001 * 3**0.5, 0.003]
    )
    assert all(len(search.fine_rates(rate)) == 4 for rate in coarse)


def test_select_best_candidate_breaks_ties_by_earliest_trial():
    def make_candidate(index, mae):
        history = [Epoch(1, 0, 0, mae, 0, 0)]
        return Candidate(
            index,
            "coarse",
            Trial(Settings("x", "outfield"), None, None, history=history),
        )

    assert (
        select_best_candidate(
            [make_candidate(3, 1.0), make_candidate(2, 1.0), make_candidate(1, 2.0)]
        ).trial_index
        == 2
    )


def test_learning_rate_search(results):
    rows, output_dir = results[queries.search_learning_rate]
    for trials in group_by_population(rows):
        assert [(row.trial_index, row.stage) for row in trials] == list(
            enumerate(["coarse"] * 7 + ["fine"] * 4, 1)
        )
        best_coarse_rate = min(trials[:7], key=lambda row: row.val_mae).learning_rate
        assert [row.learning_rate for row in trials[7:]] == RateSearch().fine_rates(
            best_coarse_rate
        )
        assert_only_the_best_is_tested(trials)
    saved_trials = json.loads((output_dir / "search.json").read_text())["trials"]
    assert len(saved_trials) == 22 and all(
        trial["training_duration_seconds"] > 0 for trial in saved_trials
    )


def test_batch_size_search(results):
    for trials in group_by_population(results[queries.search_batch_size][0]):
        assert [row.batch_size for row in trials] == [64, 128, 256, 512, 1024]
        assert_only_the_best_is_tested(trials)


def test_higher_epoch_limit_never_increases_validation_mae(results):
    rows, output_dir = results[queries.compare_training_duration]
    for short, long in group_by_population(rows):
        assert (short.epoch_cap, long.epoch_cap) == (
            30,
            50,
        ) and long.val_mae <= short.val_mae
        assert long.best_epoch > 30 or (long.best_epoch, long.test_mae) == (
            short.best_epoch,
            short.test_mae,
        )
    for row in rows:
        assert row.epochs_completed == min(row.epoch_cap, row.best_epoch + 7)
        assert row.stopped_early == (row.best_epoch + 7 <= row.epoch_cap)
    assert len(json.loads((output_dir / "durations.json").read_text())["trials"]) == 4


def test_shared_pass_and_resumed_trials_match_standalone_trial(
    spark, odd_dir, tmp_path
):
    players_df = spark.read.parquet(f"{odd_dir}/players.parquet")
    base_settings = baseline_settings(epochs=3, batch_size=32)
    standalone_trial, search_trial, resumed_trial = run_concurrently(
        spark,
        lambda: training.run_experiments(
            players_df, [replace(base_settings[1], experiment_name="alone")]
        )[0].trial,
        lambda: tuning.run_search(
            players_df, BatchSearch((32, 16)), base_settings, tmp_path
        )["trials"][-1],
        lambda: tuning.compare_epoch_limits(
            players_df, base_settings, tmp_path, caps=(1, 3)
        )["trials"][-1],
    )
    assert standalone_trial.best.epoch == 3
    assert (
        standalone_trial.best.val_mae
        == search_trial["best_validation_mae"]
        == resumed_trial["best_validation_mae"]
    )


def test_release_is_reproducible_and_passes_all_checks(spark, results):
    rows, output_dir = results[queries.regenerate_artifacts]
    assert len(rows) == 10 and all(row.reproduced for row in rows)
    assert all(
        (row.evaluated_value is not None) == row.measure.startswith("test_")
        for row in rows
    )
    assert spark.read.parquet(f"{output_dir}/problems").collect() == []
    assert (output_dir / "backups/v000001/training.json").exists()
    assert len(list(output_dir.glob("backups/v000001/models/*_final.ckpt/v*"))) == 2
