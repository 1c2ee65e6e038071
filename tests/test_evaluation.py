import json

import numpy as np
import pytest

from pitchwork.domain import PREDICTION_HEADER
from pitchwork.errors import ModelError
from pitchwork.jobs import evaluation, inference
from pitchwork.jobs.run_archive import ExplorerData
from pitchwork.operators import documents
from pitchwork.plans import evaluation as queries
from pitchwork.sources.models import load_models
from pitchwork.sources.prediction_files import read_predictions
from pitchwork.training.network import Network
from tests import made_up
from tests.support import assert_same_rows, index_by_key


def test_batch_predictions_match_single_row_predictions():
    network = Network.seeded((35, 64, 32), 0, 66.0, 7.0)
    features = np.random.default_rng(0).normal(size=(700, 35))
    single_row_predictions = [network.predict(row[None])[0] for row in features]
    assert network.predict(features).tolist() == single_row_predictions


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"schema_version": 2}, "schema version 2"),
        ({"population": "outfield"}, "one 'final' model for each"),
        ({"feature_names": ["age"] * 12}, "missing"),
        ({"w1": [[0.0] * 11] * 64}, "takes 11 inputs but has 12 features"),
        ({"b2": [0.0]}, "do not fit"),
    ],
)
def test_rejects_invalid_models(spark, tmp_path, changes, message):
    first_model, *other_models = made_up.models()
    made_up.write_tables(
        tmp_path, official_models=[first_model | changes, *other_models]
    )
    with pytest.raises(ModelError, match=message):
        load_models(spark, f"{tmp_path}/official_models.parquet", "final")


def test_evaluation_rejects_reordered_features(spark, tmp_path):
    models = [
        model | {"feature_names": model["feature_names"][::-1]}
        for model in made_up.models()
    ]
    data_dir = made_up.write_tables(
        tmp_path, players=made_up.make_clean_players(20), official_models=models
    )
    with pytest.raises(ModelError, match="specified order"):
        queries.build_test_predictions(spark, data_dir)


def test_scoring_needs_no_target_and_ignores_column_order(spark, odd_dir, tmp_path):
    players_df = spark.read.parquet(f"{odd_dir}/players.parquet")
    models_path = f"{odd_dir}/official_models.parquet"
    scores = (
        inference.score(players_df, models_path, tmp_path).drop("overall").collect()
    )
    unlabelled_df = (
        players_df.select(*reversed(players_df.columns)).drop("overall").repartition(3)
    )
    assert_same_rows(
        inference.score(unlabelled_df, models_path, tmp_path), scores, tolerance=0
    )
    assert (
        len(scores) + spark.read.parquet(f"{tmp_path}/quarantine").count()
        == players_df.count()
    )


def test_scoring_fails_on_prediction_overflow(spark, tmp_path):
    models = [
        model | {"w3": [1e308] * 32, "b2": [9.0] * 32} for model in made_up.models()
    ]
    data_dir = made_up.write_tables(
        tmp_path, players=[made_up.make_player(1)], official_models=models
    )
    with pytest.raises(Exception, match="prediction is not finite"):
        queries.score_players(spark, data_dir).collect()


def test_preprocessing_fails_on_float32_feature_overflow(spark, tmp_path):
    players = [made_up.make_player(1, mentality_composure=1e300)]
    data_dir = made_up.write_tables(
        tmp_path, players=players, official_models=made_up.models()
    )
    with pytest.raises(Exception, match="feature is not finite"):
        queries.apply_stored_preprocessing(spark, data_dir).collect()


def test_evaluation_output_round_trips_and_is_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    metrics = index_by_key(
        queries.evaluate_final_models(spark, odd_dir, tmp_path), "population"
    )
    overview = index_by_key(
        queries.write_evaluation_document(spark, odd_dir, tmp_path), "population"
    )
    for population, row in metrics.items():
        stored_row = overview[population]
        assert (
            stored_row.train_size,
            stored_row.validation_size,
            stored_row.test_samples,
        ) == row[1:4]
        assert (
            stored_row.mae,
            stored_row.r2,
            stored_row.metrics_complete,
        ) == pytest.approx((row.mae, row.r2, True))

    predictions_df = read_predictions(spark, f"{tmp_path}/predictions")
    assert predictions_df.count() == sum(row.test_rows for row in metrics.values())
    assert {
        file.read_text().split("\n")[0] for file in tmp_path.glob("predictions/*.csv")
    } == {PREDICTION_HEADER}

    evaluation_json = (tmp_path / "evaluation.json").read_text()
    assert (
        '"/' not in evaluation_json
        and json.loads(evaluation_json)["evaluation"]["validation"]["out_of_range_rows"]
        > 0
    )
    explorer_data = ExplorerData.from_folders(spark, tmp_path)
    assert [row.status for row in explorer_data.status.collect()] == ["ok"]
    bands = documents.stored_rating_bands(explorer_data.documents()).collect()
    assert sum(row.samples for row in bands) == predictions_df.count()
    largest_errors = documents.stored_largest_errors(
        explorer_data.documents()
    ).collect()
    assert len(largest_errors) == 20 and all(row.entry_ok for row in largest_errors)
    assert max(row.absolute_error for row in largest_errors) == max(
        row.absolute_error for row in predictions_df.collect()
    )


def test_error_report(spark, odd_dir, tmp_path):
    players_df = spark.read.parquet(f"{odd_dir}/players.parquet")
    reports = evaluation.analyse_errors(
        players_df, f"{odd_dir}/official_models.parquet", tmp_path
    )
    sample_count = sum(row.samples for row in reports["metrics"].collect())
    assert sum(row.samples for row in reports["rating_bands"].collect()) == sample_count
    bins = reports["histograms"].collect()
    assert (len(bins), sum(row.row_count for row in bins)) == (80, sample_count)
    assert (
        reports["largest_errors"].count() == 20
        and "player_id" not in reports["largest_errors"].columns
    )
    outfield_rows = [
        row for row in reports["associations"].collect() if row.population == "outfield"
    ]
    abs_correlations = [abs(row.absolute_error_spearman) for row in outfield_rows]
    assert abs_correlations == sorted(abs_correlations, reverse=True)
