"""Queries that backfill a streaming job from a stored table and return the job's output table.

Rerunning a query with the same ``output_dir`` reads only new files. ``state`` accepts the state store configuration
returned by ``state_settings``; if it is omitted, the session's configuration applies.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchwork.plans import inputs
from pitchwork.sources.models import load_models
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.tables import read_table, table_path
from pitchwork.streaming import monitors
from pitchwork.streaming.feeds import Destination, backfill, wait_for

StateSettings = Mapping[str, str] | None


def _prepare_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    output_dir: str | None,
    state: StateSettings = None,
) -> tuple[DataFrame, Destination]:
    output_path = inputs.output(spark, output_dir)
    return backfill(
        spark, table_path(data_dir, table), schema, output_path
    ), Destination(output_path, settings=state or {})


def stream_score_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score player records as they arrive and append the predictions to a table."""
    stream_df, sink = _prepare_backfill(
        spark, data_dir, "players", monitors.SCORING_INPUT_SCHEMA, output_dir
    )
    wait_for(
        *monitors.score_arrivals(
            stream_df, sink, load_models(spark, inputs.models_path(data_dir), "final")
        )
    )
    return spark.read.schema(monitors.SCORES_OUTPUT_SCHEMA).parquet(
        f"{sink.folder}/scores"
    )


def stream_dataset_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: StateSettings = None,
) -> DataFrame:
    """Update each edition's validation counts and quality gate result as records arrive."""
    stream_df, sink = _prepare_backfill(
        spark, data_dir, "players", monitors.QUALITY_INPUT_SCHEMA, output_dir, state
    )
    wait_for(*monitors.track_quality(stream_df, sink))
    return SnapshotTable(spark, f"{sink.folder}/quality").read()


def stream_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: StateSettings = None,
) -> DataFrame:
    """Update each run's error metrics and under- and overprediction counts as predictions arrive."""
    stream_df, sink = _prepare_backfill(
        spark, data_dir, "predictions", monitors.METRICS_INPUT_SCHEMA, output_dir, state
    )
    wait_for(*monitors.track_run_metrics(stream_df, sink))
    return SnapshotTable(spark, f"{sink.folder}/run_metrics").read()


def stream_daily_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: StateSettings = None,
) -> DataFrame:
    """Aggregate errors by scoring date and rating band, assigning late rows to their event date."""
    stream_df, sink = _prepare_backfill(
        spark, data_dir, "predictions", monitors.DAILY_INPUT_SCHEMA, output_dir, state
    )
    wait_for(*monitors.track_daily_errors(stream_df, sink))
    return SnapshotTable(spark, f"{sink.folder}/daily_errors").read()


def stream_early_stop_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: StateSettings = None,
) -> DataFrame:
    """Monitor epoch logs and flag running trials for early stopping, handling late and duplicate rows."""
    stream_df, sink = _prepare_backfill(
        spark, data_dir, "epoch_logs", monitors.EPOCH_INPUT_SCHEMA, output_dir, state
    )
    wait_for(
        *monitors.track_trials(stream_df, sink, read_table(spark, data_dir, "trials"))
    )
    return SnapshotTable(spark, f"{sink.folder}/trial_status").read()
