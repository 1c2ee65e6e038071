"""Queries on past tuning ``trials`` and their ``epoch_logs`` and ``batch_logs``."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import bookkeeping
from pitchwork.operators import trial_logs
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def _load_trials_and_epoch_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return inputs.tables(spark, data_dir, "trials", "epoch_logs")


def epoch_train_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mini-batch losses into a sample-weighted training loss per epoch."""
    return trial_logs.epoch_train_loss(read_table(spark, data_dir, "batch_logs"))


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the early-stopping rule to each trial and return the metrics at its best epoch."""
    return trial_logs.replay_early_stopping(
        *_load_trials_and_epoch_logs(spark, data_dir)
    )


def select_search_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial per search by validation MAE, breaking ties by the earliest trial."""
    return trial_logs.select_best_trials(*_load_trials_and_epoch_logs(spark, data_dir))


def fine_learning_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fine grid for each learning-rate search from its coarse results."""
    return trial_logs.fine_rate_grid(*_load_trials_and_epoch_logs(spark, data_dir))


def epoch_budget_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budgets of 30 and 50 epochs for each trial using its logged history."""
    return trial_logs.replay_epoch_budgets(
        *_load_trials_and_epoch_logs(spark, data_dir)
    )


def patience_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training cost and accuracy for several early-stopping patience values across all trials."""
    return trial_logs.sweep_patience(*_load_trials_and_epoch_logs(spark, data_dir))


def assemble_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one complete record per trial with its settings, history and best epoch, and return the main fields."""
    logs = inputs.tables(spark, data_dir, "trials", "epoch_logs", "batch_logs")
    records = bookkeeping.store_run_records(*logs, inputs.output(spark, output_dir))
    history_columns = (
        f"history.{name}"
        for name in ("epoch_numbers", "train_loss", "val_loss", "val_mae")
    )
    outcome_columns = ("best_epoch", "best_val_mae", "stopped_early")
    return records.select(
        "trial_id", "settings.experiment_name", *history_columns, *outcome_columns
    )
