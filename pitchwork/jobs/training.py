"""Jobs that run experiments, train the official models and continue training stored models."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import DOCUMENT_VERSION, SPLITS, TARGET
from pitchwork.errors import ModelError, SettingsError, require_above, require_integer
from pitchwork.functions.sql import aliased_columns
from pitchwork.jobs.evaluation import split_and_load_models
from pitchwork.jobs.ingestion import Dataset
from pitchwork.jobs.preparation import PreparedData, prepare, validate_and_quarantine
from pitchwork.operators.documents import SCORES, select_fields
from pitchwork.operators.error_analysis import regression_metrics
from pitchwork.operators.preprocessing import scaled_features
from pitchwork.operators.scoring import Model, with_errors
from pitchwork.operators.splitting import SplitRule
from pitchwork.session import run_concurrently
from pitchwork.sources.checkpoints import (
    Checkpoint,
    CheckpointWriter,
    checkpoint_path,
    has_checkpoint,
    load_checkpoint,
)
from pitchwork.sources.files import recorded_path, write_document
from pitchwork.sources.models import write_models
from pitchwork.sources.run_folders import TRAINING_RECORD
from pitchwork.training.blocks import Blocks, compute_split_stats
from pitchwork.training.full_batch import Update, train_full_batch
from pitchwork.training.settings import Settings
from pitchwork.training.trainer import Trial, train


def run_trials(
    prepared: PreparedData,
    settings: Sequence[Settings],
    models_dir: str | None = None,
    saved: Sequence[Checkpoint] = (),
    pause_after: int | None = None,
    shards: int | None = None,
) -> list[Checkpoint]:
    """Train one model per entry in ``settings``, resuming from any matching ``saved`` checkpoint.

    If ``models_dir`` is set, a checkpoint is written after every epoch.
    """
    if len({config.experiment_name for config in settings}) != len(settings):
        raise SettingsError("every experiment needs a name of its own")
    saved_trials = {checkpoint.trial.settings: checkpoint.trial for checkpoint in saved}
    with prepared.blocks(shards) as blocks:
        for checkpoint in saved:
            if checkpoint.shards != (
                current_shards := blocks.shards[checkpoint.state.population, "train"]
            ):
                name = checkpoint.trial.settings.experiment_name
                raise ModelError(
                    f"{name} began on {checkpoint.shards} shards and cannot go on with {current_shards}"
                )

        def build_checkpoint(trial: Trial) -> Checkpoint:
            population = trial.settings.population
            return Checkpoint(
                trial,
                prepared.states[population],
                prepared.rule,
                blocks.shards[population, "train"],
            )

        trials = [
            saved_trials.get(config) or Trial.start(config, blocks)
            for config in settings
        ]
        if models_dir is None:
            train(blocks, trials, pause_after=pause_after)
        else:
            with CheckpointWriter(prepared.records.sparkSession, models_dir) as writer:
                train(
                    blocks,
                    trials,
                    lambda trial: writer.save(build_checkpoint(trial)),
                    pause_after,
                )
        return [build_checkpoint(trial) for trial in trials]


def run_experiments(
    players: DataFrame,
    settings: Sequence[Settings],
    models_dir: str | None = None,
    resume: bool = False,
    pause_after: int | None = None,
    rule: SplitRule = SplitRule(),
    shards: int | None = None,
) -> list[Checkpoint]:
    """Train models from raw records without scoring the test split.

    With ``resume``, experiments that have a checkpoint in ``models_dir`` resume from it, reuse its preprocessing
    state, and produce exactly the same result as an uninterrupted run. Resuming with different settings or a different
    number of ``shards`` raises ``ModelError``. ``pause_after`` stops training after the given epoch.
    """
    if pause_after is not None:
        require_integer("pause_after", pause_after)
    if resume and models_dir is None:
        raise SettingsError("resuming needs the folder that holds the checkpoints")
    checkpoints = (
        _load_resumable_checkpoints(players.sparkSession, settings, rule, models_dir)
        if resume
        else []
    )
    states = {
        checkpoint.state.population: checkpoint.state for checkpoint in checkpoints
    }
    prepared = prepare(
        players, [config.population for config in settings], rule, states
    )
    return run_trials(prepared, settings, models_dir, checkpoints, pause_after, shards)


def _load_resumable_checkpoints(
    spark: SparkSession, settings: Sequence[Settings], rule: SplitRule, models_dir: str
) -> list[Checkpoint]:
    checkpoints = []
    for config in settings:
        path = checkpoint_path(models_dir, config.experiment_name)
        if has_checkpoint(spark, path):
            checkpoint = load_checkpoint(spark, path)
            if (saved_config := (checkpoint.trial.settings, checkpoint.rule)) != (
                config,
                rule,
            ):
                raise ModelError(
                    f"the checkpoint at {path} was made with other settings: {saved_config}"
                )
            checkpoints.append(checkpoint)
    return checkpoints


def score_test_rows(prepared: PreparedData, trials: Sequence[Trial]) -> dict[str, dict]:
    """Return test MAE, RMSE and R2 for each trial's best weights. Expects one trial per population."""
    best_networks = {trial.settings.population: trial.best_network for trial in trials}
    models = {
        population: Model(prepared.states[population], network)
        for population, network in best_networks.items()
    }
    scored = with_errors(prepared.records.filter("split = 'test'"), models)
    return {
        row.population: select_fields(row, *SCORES)
        for row in regression_metrics(scored, ["population"]).collect()
    }


def build_trial_record(trial: Trial) -> dict:
    """Summarise a trial's validation metrics and training progress for the result documents."""
    best = trial.best
    return {
        "best_epoch": best.epoch,
        "best_validation_mae": best.val_mae,
        "validation": {"mae": best.val_mae, "rmse": best.val_rmse, "r2": best.val_r2},
        "epochs_completed": trial.epochs_completed,
        "early_stopping": {
            "stopped_early": trial.stopped_early,
            "patience": trial.settings.patience,
        },
        "training_duration_seconds": trial.seconds,
    }


def get_populations(settings: Sequence[Settings]) -> list[str]:
    """Return the populations in ``settings``. Raise ``SettingsError`` if there are none or any are duplicated."""
    populations = [config.population for config in settings]
    if not 0 < len(populations) == len(set(populations)):
        raise SettingsError("give one set of settings for each population to train")
    return populations


def train_models(
    dataset: Dataset,
    settings: Sequence[Settings],
    models_dir: str,
    output_dir: str,
    strict: bool = False,
    rule: SplitRule = SplitRule(),
    project_root: str = ".",
    record_name: str = TRAINING_RECORD,
    shards: int | None = None,
) -> dict:
    """Validate the dataset, train and test one model per population, then write and return the training record.

    Each model is checkpointed in ``models_dir`` under its experiment name, so other experiments are not overwritten.
    Invalid rows are written to ``quarantine``; with ``strict``, they fail the job before training starts.
    """
    start_time = time.perf_counter()
    populations = get_populations(settings)
    validation_summary, prepared = run_concurrently(
        dataset.spark,
        lambda: validate_and_quarantine(dataset, output_dir, strict),
        lambda: prepare(dataset.rows, populations, rule),
    )
    checkpoints = run_trials(prepared, settings, models_dir, shards=shards)
    record = build_training_record(
        dataset, validation_summary, prepared, checkpoints, models_dir, project_root
    )
    record["runtime_seconds"] = time.perf_counter() - start_time
    write_document(dataset.spark, f"{output_dir}/{record_name}", record)
    return record


def build_training_record(
    dataset: Dataset,
    validation_summary: dict,
    prepared: PreparedData,
    checkpoints: Sequence[Checkpoint],
    models_dir: str,
    project_root: str,
) -> dict:
    """Evaluate one checkpoint per population and return the test metrics with dataset and model metadata."""
    test_metrics = score_test_rows(
        prepared, [checkpoint.trial for checkpoint in checkpoints]
    )
    format_path = partial(recorded_path, dataset.spark, project_root=project_root)
    record = {
        "schema_version": DOCUMENT_VERSION,
        "dataset": {"path": format_path(dataset.path), **validation_summary},
    }
    for checkpoint in checkpoints:
        config = checkpoint.trial.settings
        record[config.population] = {
            "configuration": checkpoint.configuration,
            "checkpoint_path": format_path(
                checkpoint_path(models_dir, config.experiment_name)
            ),
            "feature_names": checkpoint.state.feature_names,
            "feature_count": len(checkpoint.state.feature_names),
            "split_sizes": {
                f"{split}_size": prepared.rows(config.population, split)
                for split in SPLITS
            },
            **build_trial_record(checkpoint.trial),
            "test": test_metrics[config.population],
        }
    return record


def continue_training(
    players: DataFrame,
    models_path: str,
    output_dir: str,
    stage: str = "baseline",
    epochs: int = 10,
    learning_rate: float = 0.001,
    rule: SplitRule = SplitRule(),
) -> dict[str, list[Update]]:
    """Continue training stored models with their saved feature scaling and one exact full-batch update per epoch.

    The weights with the lowest validation MAE (or the final weights if there are no validation rows) are written to
    a new model table, ``continued_models``, as stage 'continued'. The original models are not modified.
    """
    require_integer("epochs", epochs)
    require_above("learning_rate", learning_rate)
    records, models = split_and_load_models(players, models_path, stage, rule)
    features = scaled_features(
        {population: model.state for population, model in models.items()}
    )
    model_inputs = records.select(
        "population",
        "split",
        *aliased_columns(features=features, target=f"double({TARGET})"),
    )
    with Blocks(model_inputs, compute_split_stats(records)) as blocks:
        updates = train_full_batch(
            blocks,
            {name: model.network for name, model in models.items()},
            epochs,
            learning_rate,
        )

    best_models = {}
    for population, history in updates.items():
        best = (
            history[-1]
            if history[-1].val_mae is None
            else min(history, key=lambda update: update.val_mae)
        )
        best_models[population] = Model(models[population].state, best.network)
    write_models(
        players.sparkSession, f"{output_dir}/continued_models", "continued", best_models
    )
    return updates
