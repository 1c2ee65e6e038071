"""Queries that train models on the ``players`` table and return the training metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import FOOT, SPLITS
from pitchwork.functions.players import TRAINING_REJECT_REASON
from pitchwork.jobs import release, studies, training, tuning
from pitchwork.plans import inputs
from pitchwork.session import run_concurrently
from pitchwork.sources.checkpoints import checkpoint_path, load_checkpoint
from pitchwork.sources.run_folders import (
    BASELINE_RECORD,
    MODELS_FOLDER,
    TRAINING_RECORD,
)
from pitchwork.sources.tables import create_local_table
from pitchwork.training.search import BatchSearch, RateSearch
from pitchwork.training.settings import Settings, baseline_settings, final_settings

_SPLIT_SIZE_FIELDS = "train_rows bigint, val_rows bigint, test_rows bigint"
_VAL_METRIC_FIELDS = "val_mae double, val_rmse double, val_r2 double"
_TEST_METRIC_FIELDS = "test_mae double, test_rmse double, test_r2 double"
_EARLY_STOPPING_FIELDS = "epochs_completed int, best_epoch int, stopped_early boolean"

# Predict player potential, grouping splits by nationality to evaluate on unseen nations.
POTENTIAL_STUDY = studies.StudySpec(
    target="potential",
    group="nationality_id",
    populations={"youth": "age <= 23", "senior": "true"},
    features={
        "youth": ("age", "overall", FOOT, "movement_reactions", "mentality_composure"),
        "senior": ("age", "overall", "height_cm"),
    },
    fault=TRAINING_REJECT_REASON,
)


def _flatten_trial_entry(entry: dict) -> dict:
    """Flatten a trial entry from a result document into a single row."""
    return {
        **entry["configuration"],
        **entry,
        **entry["early_stopping"],
        **{f"val_{name}": value for name, value in entry["validation"].items()},
        **{f"test_{name}": value for name, value in (entry["test"] or {}).items()},
        **{
            f"{split}_rows": size
            for split, size in zip(SPLITS, entry.get("split_sizes", {}).values())
        },
        "epoch_cap": entry["configuration"]["epochs"],
    }


def _train(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Sequence[Settings],
    name: str,
) -> DataFrame:
    dataset = inputs.load_player_dataset(spark, data_dir)
    models_dir = f"{folder}/{MODELS_FOLDER}"
    record = training.train_models(
        dataset, settings, models_dir, folder, project_root=folder, record_name=name
    )
    schema = f"""population string, learning_rate double, batch_size int, feature_count int,
        {_SPLIT_SIZE_FIELDS}, {_EARLY_STOPPING_FIELDS}, {_VAL_METRIC_FIELDS}, {_TEST_METRIC_FIELDS}"""
    return create_local_table(
        spark,
        [_flatten_trial_entry(record[config.population]) for config in settings],
        schema,
    )


def train_final_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each population's production network with its tuned settings; save checkpoints and the training record."""
    return _train(
        spark,
        data_dir,
        inputs.output(spark, output_dir),
        final_settings(),
        TRAINING_RECORD,
    )


def train_baseline_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both populations with the default settings as a baseline for tuning."""
    return _train(
        spark,
        data_dir,
        inputs.output(spark, output_dir),
        baseline_settings(),
        BASELINE_RECORD,
    )


def run_experiment(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, **changes
) -> DataFrame:
    """Train each population without test evaluation and return the history. ``changes`` overrides the settings."""
    settings, rows = baseline_settings(**changes), []
    for checkpoint in training.run_experiments(
        inputs.players(spark, data_dir), settings, models_dir
    ):
        trial = checkpoint.trial
        for index, epoch in enumerate(trial.history):
            improved = all(
                epoch.val_mae < previous.val_mae for previous in trial.history[:index]
            )
            extra_fields = {
                "population": trial.settings.population,
                "improved": improved,
                "kept": epoch is trial.best,
            }
            rows.append(epoch._asdict() | extra_fields)
    schema = f"population string, epoch int, train_loss double, val_loss double, {_VAL_METRIC_FIELDS}, improved boolean, kept boolean"
    return create_local_table(spark, rows, schema)


def resume_interrupted_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 6,
    stop_after: int = 3,
) -> DataFrame:
    """Interrupt training, resume from the checkpoint, and compare the saved history with an uninterrupted run."""
    players = inputs.players(spark, data_dir)
    models_dir = f"{inputs.output(spark, output_dir)}/{MODELS_FOLDER}"
    settings = baseline_settings(epochs=epochs, patience=None)

    def pause_and_resume() -> None:
        training.run_experiments(players, settings, models_dir, pause_after=stop_after)
        training.run_experiments(players, settings, models_dir, resume=True)

    uninterrupted_runs, _ = run_concurrently(
        spark, lambda: training.run_experiments(players, settings), pause_and_resume
    )
    rows = []
    for config, uninterrupted in zip(settings, uninterrupted_runs):
        resumed = load_checkpoint(
            spark, checkpoint_path(models_dir, config.experiment_name)
        )
        for epoch, reference in zip(
            resumed.trial.history, uninterrupted.trial.history, strict=True
        ):
            reference_metrics = {
                "unbroken_train_loss": reference.train_loss,
                "unbroken_val_mae": reference.val_mae,
            }
            extra_fields = {
                "population": config.population,
                "after_restart": epoch.epoch > stop_after,
            }
            rows.append(epoch._asdict() | reference_metrics | extra_fields)
    schema = """population string, epoch int, after_restart boolean, train_loss double, val_mae double,
        unbroken_train_loss double, unbroken_val_mae double"""
    return create_local_table(spark, rows, schema)


def continue_stored_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Continue training the saved baseline networks with exact full-batch updates, and save the best as new models."""
    players = inputs.players(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    updates = training.continue_training(players, inputs.models_path(data_dir), folder)
    rows = [
        {"population": name, **update._asdict()}
        for name, history in updates.items()
        for update in history
    ]
    return create_local_table(
        spark,
        rows,
        "population string, epoch int, train_loss double, val_mae double, val_rmse double",
    )


def search_learning_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a coarse-to-fine learning-rate search on validation MAE, and test only the best trial."""
    players = inputs.players(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    record = tuning.run_search(players, RateSearch(), baseline_settings(), folder)
    schema = f"""population string, trial_index int, stage string, learning_rate double, best_epoch int,
        val_mae double, selected boolean, {_TEST_METRIC_FIELDS}"""
    return create_local_table(
        spark, map(_flatten_trial_entry, record["trials"]), schema
    )


def search_batch_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare every batch size on validation MAE at the tuned learning rate, and test only the best trial."""
    players = inputs.players(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    record = tuning.run_search(players, BatchSearch(), final_settings(), folder)
    schema = f"""population string, batch_size int, learning_rate double, best_epoch int, {_VAL_METRIC_FIELDS},
        selected boolean, {_TEST_METRIC_FIELDS}"""
    return create_local_table(
        spark, map(_flatten_trial_entry, record["trials"]), schema
    )


def compare_training_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare budgets of 30 and 50 epochs using the tuned settings."""
    players = inputs.players(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    record = tuning.compare_epoch_limits(players, final_settings(), folder)
    schema = f"population string, epoch_cap int, {_EARLY_STOPPING_FIELDS}, val_mae double, {_TEST_METRIC_FIELDS}"
    return create_local_table(
        spark, map(_flatten_trial_entry, record["trials"]), schema
    )


def tune_and_train_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the learning rate, batch size and epoch limit sequentially, and save the best trials as final models."""
    dataset = inputs.load_player_dataset(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    report = tuning.tune_and_train(
        dataset, f"{folder}/{MODELS_FOLDER}", folder, project_root=folder
    )
    schema = f"""population string, search string, trial_index int, learning_rate double, batch_size int,
        epoch_cap int, best_epoch int, val_mae double, winner boolean, {_TEST_METRIC_FIELDS}"""
    return create_local_table(
        spark,
        [
            _flatten_trial_entry(entry) | {"winner": entry["selected"]}
            for entry in report["trials"]
        ],
        schema,
    )


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    **changes,
) -> DataFrame:
    """Cross-validate the final settings, grouped by player, to measure how accuracy varies across held-out splits."""
    players = inputs.players(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    results = studies.cross_validate(players, final_settings(**changes), folder, folds)
    schema = f"population string, fold int, {_SPLIT_SIZE_FIELDS}, mean_predictor_mae double, best_epoch int, {_TEST_METRIC_FIELDS}"
    population_window = "OVER (PARTITION BY population)"
    pooled_mae_expr = f"sum(test_mae * test_rows) {population_window} / sum(test_rows) {population_window} AS pooled_mae"
    mae_std_expr = f"stddev_samp(test_mae) {population_window} AS mae_std"
    return create_local_table(
        spark, map(_flatten_trial_entry, results), schema
    ).selectExpr("*", pooled_mae_expr, mae_std_expr)


def train_from_specification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: studies.StudySpec = POTENTIAL_STUDY,
) -> DataFrame:
    """Preprocess, train and test with a custom target, group column, populations and features."""
    document = studies.train_study(
        inputs.players(spark, data_dir), study, inputs.output(spark, output_dir)
    )
    rows = [
        _flatten_trial_entry(entry) | entry["preprocessing"]
        for entry in document["populations"].values()
    ]
    schema = f"""population string, {_SPLIT_SIZE_FIELDS}, fills array<double>, means array<double>, scales array<double>,
        mean_predictor_mae double, epochs_completed int, best_epoch int, val_mae double, {_TEST_METRIC_FIELDS}"""
    return create_local_table(spark, rows, schema)


def regenerate_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a release, then back it up, retrain, evaluate and validate it to verify reproducibility."""
    dataset = inputs.load_player_dataset(spark, data_dir)
    folder = inputs.output(spark, output_dir)
    release.train_release(dataset, final_settings(), folder)
    return release.regenerate(dataset, final_settings(), folder).comparison


def fit_simple_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mean predictor and a linear model on the same splits as baselines for the networks."""
    return tuning.evaluate_simple_baselines(inputs.players(spark, data_dir))
