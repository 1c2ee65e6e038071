"""Tests for cross-validation, custom models, end-to-end hyperparameter tuning and feature importance."""

import hashlib
import json
import statistics
from dataclasses import replace

import numpy as np
import pytest

from pitchwork.domain import POPULATIONS
from pitchwork.errors import DataError, SettingsError
from pitchwork.jobs import studies, tuning
from pitchwork.jobs.evaluation import evaluate, split_and_load_models
from pitchwork.operators import preprocessing
from pitchwork.operators.preprocessing import fit_state_table, scaled_features
from pitchwork.plans import evaluation, inputs, training
from pitchwork.training.search import BatchSearch, DurationSearch, RateSearch
from tests import made_up
from tests.support import assert_same_rows, index_by_key

PRICE_STUDY = studies.StudySpec(
    target="unit price",
    group="shop",
    populations={"small": "area < 5", "large": "area >= 5"},
    features={"small": ("area", "floor"), "large": ("area",)},
    target_range=(0, 1000),
)


def digest(*parts) -> str:
    return hashlib.md5(":".join(map(str, (42, *parts))).encode()).hexdigest()


@pytest.fixture
def shops(spark):
    columns = (
        "id % 97 AS shop",
        "nullif(id % 11, 10) AS area",
        "nullif(id % 4, 0) AS floor",
    )
    return spark.range(1100).selectExpr(
        *columns, "if(id < 3, 2000, 30 * (id % 11) + id % 4) AS `unit price`"
    )


def test_custom_model_beats_mean_baseline_and_matches_after_reload(shops, tmp_path):
    report = studies.train_study(
        shops, PRICE_STUDY, tmp_path, epochs=4, batch_size=16, learning_rate=0.01
    )
    assert report["left_out"] == {"no_population": 100, "target_out_of_range": 3}
    reloaded_metrics = index_by_key(
        studies.evaluate_study(shops, tmp_path), "population"
    )
    for population, entry in report["populations"].items():
        assert entry["preprocessing"]["feature_names"] == list(
            PRICE_STUDY.features[population]
        )
        assert entry["test"]["mae"] == pytest.approx(reloaded_metrics[population].mae)
        assert entry["test"]["mae"] < entry["mean_predictor_mae"] / 2
    assert report["populations"]["small"]["preprocessing"]["fills"] == [2, 2]


def test_invalid_study_spec_or_data_raises_descriptive_error(shops, tmp_path):
    with pytest.raises(SettingsError, match="target or the group"):
        replace(PRICE_STUDY, features={"small": ("shop",), "large": ("area",)})
    with pytest.raises(DataError, match="shop, floor"):
        studies.train_study(shops.drop("shop", "floor"), PRICE_STUDY, tmp_path)
    with pytest.raises(DataError, match="large train, large val, large test"):
        studies.train_study(shops.filter("area < 5"), PRICE_STUDY, tmp_path)


def test_cross_validation_predicts_each_row_once_with_folds_grouped_by_player(
    spark, clean_dir, tmp_path
):
    results = index_by_key(
        training.cross_validate_models(spark, clean_dir, tmp_path, 3, epochs=2),
        "population",
        "fold",
    )
    held_out_rows = spark.read.parquet(f"{tmp_path}/held_out_predictions").collect()
    assert len(held_out_rows) == len(made_up.make_clean_players())
    for population in POPULATIONS:
        rows = [row for row in held_out_rows if row.population == population]
        ordered_player_ids = sorted({row.player_id for row in rows}, key=digest)
        assert all(
            row.fold == ordered_player_ids.index(row.player_id) % 3 + 1 for row in rows
        )
        fold_errors = [
            [row.absolute_error for row in rows if row.fold == fold]
            for fold in (1, 2, 3)
        ]
        for fold in (1, 2, 3):
            result = results[population, fold]
            assert [result.test_rows, result.val_rows, result.train_rows] == list(
                map(len, fold_errors * 2)
            )[fold - 1 :][:3]
            assert result.test_mae == pytest.approx(
                statistics.mean(fold_errors[fold - 1])
            )
            assert result.pooled_mae == pytest.approx(
                statistics.mean(sum(fold_errors, []))
            )
            assert result.mae_std == pytest.approx(
                statistics.stdev(map(statistics.mean, fold_errors))
            )
    with pytest.raises(SettingsError):
        training.cross_validate_models(spark, clean_dir, tmp_path, folds=2)


def test_cross_validation_summarises_each_record_once_for_all_folds(
    spark, clean_dir, tmp_path, monkeypatch
):
    original_summarise = preprocessing.summarise_features
    row_counts = []

    def count_and_summarise(records, *args):
        row_counts.append(records.count())
        return original_summarise(records, *args)

    monkeypatch.setattr(preprocessing, "summarise_features", count_and_summarise)
    assert (
        training.cross_validate_models(spark, clean_dir, tmp_path, 4, epochs=1).count()
        == 8
    )
    assert row_counts == [len(made_up.make_clean_players())]


def test_preprocessing_state_per_cv_round_matches_fit_on_its_train_folds(shops):
    folds_df = shops.selectExpr(
        "*", "if(area < 5, 'small', 'large') AS population", "int(shop % 4) + 1 AS fold"
    )
    train_rounds_by_fold = {1: [2, 3], 2: [3, 4], 3: [1, 4], 4: [1, 2]}
    expected = []
    for cv_round in train_rounds_by_fold:
        train_df = folds_df.filter(
            folds_df.fold.isin(
                [
                    fold
                    for fold in train_rounds_by_fold
                    if cv_round in train_rounds_by_fold[fold]
                ]
            )
        )
        state_df = fit_state_table(
            train_df.selectExpr("*", "'train' AS split"), PRICE_STUDY.features
        )
        expected += [(row.population, cv_round, *row[1:]) for row in state_df.collect()]
    assert_same_rows(
        fit_state_table(folds_df, PRICE_STUDY.features, train_rounds_by_fold), expected
    )


def test_tuning_starts_each_search_from_previous_best_and_trains_final_models(
    spark, clean_dir, tmp_path, monkeypatch
):
    base_settings = tuning.baseline_settings(epochs=2)
    monkeypatch.setattr(tuning, "baseline_settings", lambda: base_settings)
    dataset = inputs.load_player_dataset(spark, clean_dir)
    models_dir = f"{tmp_path}/models"
    searches = (
        RateSearch(coarse_trials=2, fine_trials=3),
        BatchSearch((16, 256)),
        DurationSearch((2, 3)),
    )
    trials = tuning.tune_and_train(dataset, models_dir, tmp_path, *searches)["trials"]
    training_report = json.loads((tmp_path / "training.json").read_text())
    evaluation_report = evaluate(dataset, models_dir, tmp_path)
    for population in POPULATIONS:
        population_trials = [
            trial
            for trial in trials
            if trial["configuration"]["population"] == population
        ]
        best_lr_trial, best_batch_trial, final_trial = (
            trial for trial in population_trials if trial["selected"]
        )
        final_config = training_report[population]["configuration"]
        assert (
            final_config["learning_rate"]
            == best_lr_trial["configuration"]["learning_rate"]
        )
        assert (
            final_config["batch_size"]
            == best_batch_trial["configuration"]["batch_size"]
        )
        assert (
            population_trials[-2]["best_validation_mae"]
            == best_batch_trial["best_validation_mae"]
        )
        assert [trial for trial in population_trials if trial["test"]] == [final_trial]
        assert evaluation_report["comparison"][population]["mae"] == pytest.approx(
            final_trial["test"]["mae"]
        )


def test_permutation_importance_matches_numpy_column_rotation(
    spark, odd_dir, large_plans
):
    records_df, models = split_and_load_models(
        inputs.players(spark, odd_dir), inputs.models_path(odd_dir), "final"
    )
    features_expr = scaled_features(
        {population: model.state for population, model in models.items()}
    )
    rows = (
        records_df.filter("split = 'val'")
        .selectExpr("*", f"{features_expr} AS scaled")
        .collect()
    )
    rows.sort(key=lambda row: digest(row.player_id, row.game_version, row.game_update))
    importances = index_by_key(
        evaluation.permutation_importance(spark, odd_dir), "population", "feature"
    )
    for population, model in models.items():
        population_rows = [row for row in rows if row.population == population]
        features = np.array([row.scaled for row in population_rows])
        targets = np.array([row.overall for row in population_rows])
        baseline_mae = np.abs(model.network.predict(features) - targets).mean()
        for feature_index, feature in enumerate(model.state.feature_names):
            permuted = features.copy()
            permuted[:, feature_index] = np.roll(features[:, feature_index], -1)
            mae = np.abs(model.network.predict(permuted) - targets).mean()
            assert importances[population, feature][2:] == pytest.approx(
                (len(population_rows), baseline_mae, mae, mae / baseline_mae)
            )
