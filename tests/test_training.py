import json
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from pitchwork.domain import POPULATIONS
from pitchwork.errors import DataError, ModelError, SettingsError, TrainingError
from pitchwork.jobs import training
from pitchwork.jobs.evaluation import evaluate, split_and_load_models
from pitchwork.jobs.ingestion import Dataset
from pitchwork.jobs.preparation import prepare
from pitchwork.operators.preprocessing import build_model_inputs, scaled_features
from pitchwork.operators.splitting import SplitRule
from pitchwork.plans import training as queries
from pitchwork.sources.checkpoints import load_checkpoint
from pitchwork.sources.models import load_models
from pitchwork.training import blocks as blocks_module
from pitchwork.training.blocks import Block, shard_count
from pitchwork.training.network import Network
from pitchwork.training.settings import Settings, baseline_settings, final_settings
from pitchwork.training.trainer import Epoch, Trial, train
from tests import made_up
from tests.support import assert_same_rows, index_by_key, session_settings

SHORT_RUN_SETTINGS = {"epochs": 3, "batch_size": 32}


@pytest.fixture(scope="module")
def players(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/players.parquet")


@pytest.fixture(scope="module")
def prepared(players):
    return prepare(players)


@pytest.fixture
def many_shards(monkeypatch):
    """Force several shards per split and a multi-level tree aggregation, as on a large table."""
    monkeypatch.setattr(blocks_module, "MAX_SHARD_ROWS", 60)
    monkeypatch.setattr(blocks_module, "FAN_IN", 2)


def get_features_and_targets(rows, population, split):
    split_rows = [
        row for row in rows if (row.population, row.split) == (population, split)
    ]
    return np.array([row.features for row in split_rows]), np.array(
        [row.target for row in split_rows]
    )


def compute_metrics(errors, targets):
    return (
        np.abs(errors).mean(),
        np.square(errors).mean() ** 0.5,
        1 - np.square(errors).mean() / targets.var(),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    targets = rng.normal(size=9)
    network = Network.seeded((4, 5, 3), 1, 0.0, 1.0)

    def compute_loss(delta):
        return np.square(
            Network(network.sizes, network.parameters + delta).predict(features)
            - targets
        ).sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(network.parameters)) * 1e-6
    ]
    loss, gradient = network.loss_and_gradient(features, targets)
    assert loss == pytest.approx(compute_loss(0)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"experiment_name": " "},
        {"population": "referee"},
        {"learning_rate": 0},
        {"learning_rate": made_up.INF},
        {"batch_size": True},
        {"epochs": 0},
        {"patience": -1},
        {"hidden_size2": 1.5},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(SettingsError):
        replace(Settings("x", "outfield"), **changes)


@pytest.mark.parametrize(
    ("patience", "stops_after"), [(0, 2), (1, 2), (2, 3), (None, None)]
)
def test_early_stopping_on_plateau_respects_patience(patience, stops_after):
    trial = Trial(Settings("x", "outfield", patience=patience), None, None)
    while trial.epochs_completed < 20 and not trial.stopped_early:
        trial.record(
            Epoch(trial.epochs_completed + 1, 1, 1, 1, 1, 1),
            f"weights {trial.epochs_completed + 1}",
            None,
        )
    assert (trial.epochs_completed, trial.best_network) == (
        stops_after or 20,
        "weights 1",
    )


def test_blocks_contain_each_row_once_and_spread_duplicates_across_shards(
    prepared, many_shards
):
    with prepared.blocks() as blocks:
        split_sizes = blocks.total(
            lambda block: [(f"{block.population} {block.split}", [len(block.targets)])]
        )
        block_sizes = blocks.total(
            lambda block: [(f"{block[:3]}", [len(block.targets)])]
        )
    expected = {
        f"{population} {split}": prepared.rows(population, split)
        for population, split in blocks.sizes
    }
    assert {key: total[0] for key, total in split_sizes.items()} == expected and len(
        expected
    ) == 4
    assert max(size[0] for size in block_sizes.values()) < 90


def test_totals_are_unchanged_by_cache_loss_and_task_retries(
    spark, prepared, many_shards
):
    def sum_columns(block):
        yield block.population, block.features.sum(axis=0)

    def sum_columns_with_transient_failure(block):
        yield from sum_columns(block)
        if block.shard % 2 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up executor failure")

    with prepared.blocks() as blocks:
        expected = blocks.total(sum_columns)
        spark.catalog.clearCache()
        actual = blocks.total(sum_columns_with_transient_failure)
    assert all(
        np.array_equal(expected[population], actual[population])
        for population in POPULATIONS
    )


def test_training_is_independent_of_row_order_partitioning_and_test_data(
    spark, table, prepared, many_shards
):
    expected_checkpoints = training.run_trials(
        prepared, baseline_settings(**SHORT_RUN_SETTINGS)
    )
    test_keys = {
        (row.player_id, row.game_version)
        for row in prepared.records.filter("split = 'test'").collect()
    }
    rows = [
        (
            row | {"overall": 1, "age": 77}
            if (row["player_id"], row["game_version"]) in test_keys
            else row
        )
        for row in reversed(made_up.make_edge_case_players())
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual_checkpoints = training.run_experiments(
            table("players", rows).repartition(5),
            baseline_settings(**SHORT_RUN_SETTINGS),
        )
    for expected, actual in zip(expected_checkpoints, actual_checkpoints):
        assert expected.shards > 1
        assert np.array_equal(
            expected.trial.network.parameters, actual.trial.network.parameters
        )
        assert_same_rows(expected.trial.history, actual.trial.history, tolerance=1e-12)


def test_validation_metrics_cover_the_whole_split(prepared, many_shards):
    rows = build_model_inputs(prepared.records, prepared.states).collect()
    for checkpoint in training.run_trials(
        prepared, baseline_settings(**SHORT_RUN_SETTINGS)
    ):
        features, targets = get_features_and_targets(
            rows, checkpoint.state.population, "val"
        )
        errors = checkpoint.trial.best_network.predict(features) - targets
        assert checkpoint.trial.best[2:] == pytest.approx(
            (np.square(errors).mean(), *compute_metrics(errors, targets))
        )


def test_history_follows_early_stopping_rule(spark, odd_dir):
    rows = queries.run_experiment(
        spark, odd_dir, learning_rate=0.05, patience=2, batch_size=16
    ).collect()
    for population in POPULATIONS:
        history = [row for row in rows if row.population == population]
        best_row = min(history, key=lambda row: row.val_mae)
        assert [row.epoch for row in history] == list(range(1, best_row.epoch + 3))
        assert (
            [row for row in history if row.kept]
            == [best_row]
            == [row for row in history if row.improved][-1:]
        )
        assert history[-1].train_loss < history[0].train_loss


def test_divergence_and_missing_population_raise_descriptive_errors(players, prepared):
    with pytest.raises(TrainingError, match="not finite"):
        training.run_trials(
            prepared, baseline_settings(learning_rate=1e30, **SHORT_RUN_SETTINGS)
        )
    with pytest.raises(DataError, match="no usable rows for: goalkeeper"):
        training.run_experiments(
            players.filter("player_positions = 'ST'"), baseline_settings()
        )


def test_training_job_writes_checkpoints_that_reproduce_recorded_metrics(
    spark, players, tmp_path
):
    dataset = Dataset(players, "/somewhere/else/players.parquet")
    models_dir = f"{tmp_path}/models"
    with pytest.raises(DataError, match="out_of_range"):
        training.train_models(
            dataset,
            final_settings(**SHORT_RUN_SETTINGS),
            models_dir,
            tmp_path,
            strict=True,
        )
    assert not (tmp_path / "models").exists()

    report = training.train_models(
        dataset,
        final_settings(**SHORT_RUN_SETTINGS),
        models_dir,
        tmp_path,
        project_root=tmp_path,
    )
    assert json.loads(
        (tmp_path / "training.json").read_text()
    ) == report and '"/' not in json.dumps(report)
    assert report["outfield"]["checkpoint_path"] == "models/outfield_final.ckpt"

    final_checkpoints = {
        file: file.read_bytes() for file in tmp_path.glob("models/*/v*")
    }
    training.run_experiments(
        players, baseline_settings(**SHORT_RUN_SETTINGS), models_dir
    )
    assert len(final_checkpoints) == 2 and all(
        file.read_bytes() == content for file, content in final_checkpoints.items()
    )

    with pytest.raises(ModelError, match="another split"):
        split_and_load_models(players, models_dir, "final", SplitRule(seed=1))
    for population, section in evaluate(dataset, models_dir, tmp_path)[
        "populations"
    ].items():
        recorded_metrics = report[population]["test"]
        assert {
            name: section["metrics"][name] for name in recorded_metrics
        } == pytest.approx(recorded_metrics, rel=1e-12)
        assert (
            len(section["training_history"]["validation_mae"])
            == report[population]["epochs_completed"]
            == 3
        )


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, many_shards):
    rows = queries.resume_interrupted_training(
        spark, odd_dir, epochs=4, stop_after=2
    ).collect()
    assert [(row.epoch, row.after_restart) for row in rows] == [
        (1, False),
        (2, False),
        (3, True),
        (4, True),
    ] * 2
    assert all(
        (row.train_loss, row.val_mae) == (row.unbroken_train_loss, row.unbroken_val_mae)
        for row in rows
    )


def test_resume_with_different_arrow_batch_size_gives_same_weights(
    spark, prepared, tmp_path, monkeypatch
):
    original_checkpointed = blocks_module.checkpointed
    max_chunk_bytes = []

    def checkpoint_and_record_size(packed_df):
        checkpointed_df = original_checkpointed(packed_df)
        max_chunk_bytes.append(
            checkpointed_df.selectExpr("max(octet_length(features))").first()[0]
        )
        return checkpointed_df

    monkeypatch.setattr(blocks_module, "checkpointed", checkpoint_and_record_size)
    settings = baseline_settings(**SHORT_RUN_SETTINGS)
    uninterrupted = training.run_trials(prepared, settings)
    training.run_trials(prepared, settings, str(tmp_path), pause_after=1)
    checkpoints = [
        load_checkpoint(spark, tmp_path / f"{config.experiment_name}.ckpt")
        for config in settings
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        resumed = training.run_trials(prepared, settings, saved=checkpoints)
    assert len(max_chunk_bytes) == 3 and max(max_chunk_bytes) < 2000
    for expected, actual in zip(uninterrupted, resumed, strict=True):
        assert np.array_equal(
            expected.trial.network.parameters, actual.trial.network.parameters
        )
        assert expected.trial.history == actual.trial.history


def test_only_complete_and_compatible_checkpoints_are_loaded(
    spark, players, prepared, tmp_path
):
    settings = baseline_settings(epochs=1)[:1]
    checkpoint = training.run_trials(prepared, settings, str(tmp_path))[0]
    checkpoint_dir = tmp_path / "goalkeeper_baseline.ckpt"
    valid_json = (checkpoint_dir / "v000001").read_text()

    # Simulate corruption: a truncated write, then checkpoints with invalid metadata.
    (checkpoint_dir / "v000002.partial").write_text(valid_json[:500])
    assert (
        load_checkpoint(spark, checkpoint_dir).trial.history == checkpoint.trial.history
    )
    with pytest.raises(ModelError, match="other settings"):
        training.run_experiments(
            players, [replace(settings[0], batch_size=8)], str(tmp_path), resume=True
        )
    corrupt_json_by_error = {
        "damaged": valid_json[:500],
        "bad_version": json.dumps(
            made_up.replace_at_path(
                json.loads(valid_json), "metadata.checkpoint_schema_version", 1
            )
        ),
        "incomplete.*metadata.group_col": json.dumps(
            made_up.replace_at_path(json.loads(valid_json), "metadata.group_col", ...)
        ),
    }
    for error_pattern, text in corrupt_json_by_error.items():
        (checkpoint_dir / "v000003").write_text(text)
        with pytest.raises(ModelError, match=error_pattern):
            load_checkpoint(spark, checkpoint_dir)


def test_continued_training_matches_single_node_adam(
    spark, odd_dir, players, tmp_path, many_shards
):
    records_df, models = split_and_load_models(
        players, f"{odd_dir}/official_models.parquet", "baseline"
    )
    features_expr = scaled_features(
        {population: model.state for population, model in models.items()}
    )
    rows = records_df.selectExpr(
        "population", "split", f"{features_expr} AS features", "overall AS target"
    ).collect()
    expected, best_weights = [], {}
    for population, model in models.items():
        (features, targets), (val_features, val_targets) = (
            get_features_and_targets(rows, population, split)
            for split in ("train", "val")
        )
        weights = model.network.parameters
        first_moment = 0
        second_moment = 0
        candidates = []
        for epoch in range(1, 11):
            loss, gradient_sum = Network(
                model.network.sizes, weights
            ).loss_and_gradient(features, targets)
            first_moment = 0.9 * first_moment + 0.1 * gradient_sum / len(targets)
            second_moment = (
                0.999 * second_moment + 0.001 * (gradient_sum / len(targets)) ** 2
            )
            weights = weights - 0.001 * first_moment / (1 - 0.9**epoch) / (
                np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8
            )
            errors = (
                Network(model.network.sizes, weights).predict(val_features)
                - val_targets
            )
            expected.append(
                (
                    population,
                    epoch,
                    loss / len(targets),
                    *compute_metrics(errors, val_targets)[:2],
                )
            )
            candidates.append((expected[-1][3], weights))
        best_weights[population] = min(candidates, key=lambda candidate: candidate[0])[
            1
        ]

    assert_same_rows(
        queries.continue_stored_model_training(spark, odd_dir, tmp_path), expected
    )
    for population, model in load_models(
        spark, f"{tmp_path}/continued_models", "continued"
    ).items():
        assert model.state == models[population].state
        assert model.network.parameters == pytest.approx(
            best_weights[population], abs=1e-9
        )


@pytest.mark.parametrize("outfield_players", [2, 9])
def test_continued_training_skips_population_without_train_rows(
    spark, tmp_path, outfield_players
):
    rows = [
        made_up.make_player(0, keeper=True),
        *(made_up.make_player(i + 1) for i in range(outfield_players)),
    ]
    data_dir = made_up.write_tables(
        tmp_path, players=rows, official_models=made_up.models()
    )
    updates = queries.continue_stored_model_training(spark, data_dir).collect()
    assert [row.population for row in updates] == ["outfield"] * (
        10 if outfield_players > 2 else 0
    )


def test_simple_baselines_match_least_squares_with_collinear_features(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        players=[
            row | {"weight_kg": row["age"]} for row in made_up.make_edge_case_players()
        ],
    )
    prepared = prepare(spark.read.parquet(f"{data_dir}/players.parquet"))
    rows = build_model_inputs(prepared.records, prepared.states).collect()
    expected = []
    for population in POPULATIONS:
        features, targets = get_features_and_targets(rows, population, "train")
        ols_coefficients = np.linalg.lstsq(
            features - features.mean(axis=0), targets - targets.mean(), rcond=1e-9
        )[0]
        for model, coefficients in (
            ("mean", ols_coefficients * 0),
            ("linear", ols_coefficients),
        ):
            for split in ("val", "test"):
                eval_features, eval_targets = get_features_and_targets(
                    rows, population, split
                )
                errors = (
                    (eval_features - features.mean(axis=0)) @ coefficients
                    + targets.mean()
                    - eval_targets
                )
                expected.append(
                    (
                        population,
                        model,
                        split,
                        len(eval_targets),
                        *compute_metrics(errors, eval_targets),
                    )
                )
    assert_same_rows(queries.fit_simple_baselines(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.train_final_models, queries.train_baseline_models]
)
def test_trained_models_beat_mean_baseline_on_test_split(spark, data_root, query):
    rows = index_by_key(query(spark, str(data_root / "sf0.1")), "population")
    assert {population: row.feature_count for population, row in rows.items()} == {
        "goalkeeper": 12,
        "outfield": 35,
    }
    for row in rows.values():
        assert (
            row.test_r2 > 0.95
            and row.test_mae <= row.test_rmse
            and row.val_mae <= row.val_rmse
        )
        assert (row.epochs_completed, row.stopped_early) == (
            min(30, row.best_epoch + 7),
            row.best_epoch <= 23,
        )


def train_one_shard(train_rows: int, batch_sizes: tuple[int, ...]) -> list[Trial]:
    """Simulate training on ``train_rows`` rows using a single shard, treating all shards as identical."""
    num_shards = shard_count(train_rows)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(train_rows // num_shards, 12)).astype(np.float32)
    local_blocks = [Block("goalkeeper", "train", 0, features, features[:, 0])]
    local_blocks.append(Block("goalkeeper", "val", 0, features[:9], features[:9, 0]))

    def sum_by_key(map_fn):
        sums = {}
        for key, vector in (entry for block in local_blocks for entry in map_fn(block)):
            sums[key] = sums.get(key, 0) + num_shards * vector
        return sums

    split_stats = SimpleNamespace(
        rows=train_rows, target_mean=0.0, squared_deviations=train_rows
    )
    blocks_stub = SimpleNamespace(
        sizes={block[:2]: split_stats for block in local_blocks}, total=sum_by_key
    )
    base_settings = Settings(
        "one", "goalkeeper", epochs=1, hidden_size1=4, hidden_size2=4
    )
    trials = [
        Trial.start(replace(base_settings, batch_size=batch_size), blocks_stub)
        for batch_size in batch_sizes
    ]
    train(blocks_stub, trials)
    return trials


@pytest.mark.parametrize("train_rows", [256_000, 1_024_000, 20_000_000])
def test_steps_use_configured_batch_size_regardless_of_split_size(
    train_rows, monkeypatch
):
    observed_sizes = []
    original_loss_and_gradient = Network.loss_and_gradient
    batch_sizes = (64, 128, 256, 512, 1024)
    monkeypatch.setattr(
        Network,
        "loss_and_gradient",
        lambda *args: observed_sizes.append(len(args[2]))
        or original_loss_and_gradient(*args),
    )
    trials = train_one_shard(train_rows, batch_sizes)
    shard_rows = train_rows // shard_count(train_rows)
    assert observed_sizes == [
        min(size, shard_rows - start)
        for size in batch_sizes
        for start in range(0, shard_rows, size)
    ]
    assert len({trial.best.val_mae for trial in trials}) == 5


def test_trial_with_more_steps_records_longer_duration():
    slow_trial, fast_trial = train_one_shard(256_000, (8, 1024))
    assert slow_trial.seconds > 2 * fast_trial.seconds > 0


def test_resume_with_different_shard_count_is_rejected(players, tmp_path):
    settings = baseline_settings(**SHORT_RUN_SETTINGS)[:1]
    assert (
        training.run_experiments(players, settings, tmp_path, pause_after=1, shards=2)[
            0
        ].shards
        == 2
    )
    with pytest.raises(ModelError, match="began on 2 shards and cannot go on with 1"):
        training.run_experiments(players, settings, tmp_path, resume=True)
    with pytest.raises(SettingsError, match="at least 4 shards"):
        shard_count(1_000_000, asked=3)


def test_report_paths_omit_uri_scheme_and_external_directories(
    spark, clean_dir, tmp_path
):
    players_uri = f"file://{clean_dir}/players.parquet"
    output_uri = tmp_path.as_uri()
    dataset = Dataset(spark.read.parquet(players_uri), players_uri)
    training_report = training.train_models(
        dataset, final_settings(epochs=1), f"{output_uri}/models", output_uri
    )
    evaluation_report = evaluate(
        dataset, f"{output_uri}/models", output_uri, project_root=str(tmp_path)
    )
    assert (
        training_report["dataset"]["path"]
        == evaluation_report["evaluation"]["dataset_path"]
        == "players.parquet"
    )
    assert training_report["outfield"]["checkpoint_path"] == "outfield_final.ckpt"
    assert (
        evaluation_report["populations"]["outfield"]["checkpoint_path"]
        == "models/outfield_final.ckpt"
    )
    assert "file:" not in json.dumps([training_report, evaluation_report])
