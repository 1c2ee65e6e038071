"""Streaming jobs. Each takes a stream and a destination, and returns its running queries.

No job uses a watermark, so late data is never dropped and the output always matches the batch operator's
result on the rows seen so far. Unless noted otherwise, state holds one entry per output row.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from pitchwork.domain import (
    FOOT,
    FRACTIONAL_FEATURE,
    PREDICTION_COLUMNS,
    RECORD_KEY,
    TARGET,
)
from pitchwork.functions.players import (
    INFINITE_FEATURE,
    SCORING_REJECT_REASON,
    TARGET_MISSING,
    TARGET_OUT_OF_RANGE,
    UNEXPECTED_FOOT,
)
from pitchwork.functions.sql import aliased_columns
from pitchwork.operators.error_analysis import (
    RUN_POPULATION_KEYS,
    band_errors,
    error_summary,
    filter_valid_predictions,
)
from pitchwork.operators.populations import (
    MODEL_COLUMNS,
    get_invalid_records,
    filter_scorable_records,
)
from pitchwork.operators.scoring import Models, with_errors
from pitchwork.operators.trial_logs import trial_status, filter_to_max_epochs
from pitchwork.sources.run_folders import QUARANTINE_FOLDER
from pitchwork.sources.schemas import EPOCH_LOGS, PLAYERS, PREDICTIONS, select_fields
from pitchwork.streaming.feeds import Destination

# The columns that each job reads.
SCORING_INPUT_SCHEMA = select_fields(PLAYERS, *MODEL_COLUMNS)
QUALITY_INPUT_SCHEMA = select_fields(
    PLAYERS, *RECORD_KEY, TARGET, FOOT, FRACTIONAL_FEATURE
)
METRICS_INPUT_SCHEMA = select_fields(PREDICTIONS, "run_id", *PREDICTION_COLUMNS)
DAILY_INPUT_SCHEMA = select_fields(PREDICTIONS, "scored_at", *PREDICTION_COLUMNS)
EPOCH_INPUT_SCHEMA = select_fields(EPOCH_LOGS, "trial_id", "epoch", "val_mae")

SCORES_OUTPUT_SCHEMA = select_fields(
    PREDICTIONS, "population", *RECORD_KEY, "predicted_overall", "error"
)


def score_arrivals(
    players: DataFrame, into: Destination, models: Models
) -> list[StreamingQuery]:
    """Append predictions to ``scores`` and invalid records to ``quarantine``. This job is stateless."""
    scores_df = with_errors(filter_scorable_records(players), models).select(
        *SCORES_OUTPUT_SCHEMA.names
    )
    return [
        into.append(scores_df, "scores"),
        into.append(
            get_invalid_records(players, SCORING_REJECT_REASON), QUARANTINE_FOLDER
        ),
    ]


def track_quality(players: DataFrame, into: Destination) -> list[StreamingQuery]:
    """Maintain violation counts and the quality gate result per game version in ``quality``.

    Detecting duplicates requires every record key seen so far. That state grows with the table, so configure
    the destination with ``ROCKSDB_STATE_SETTINGS`` for large tables.
    """
    violations = {
        "missing_targets": TARGET_MISSING,
        "out_of_range_targets": TARGET_OUT_OF_RANGE,
        "unexpected_feet": UNEXPECTED_FOOT,
        "infinite_rows": INFINITE_FEATURE,
    }
    flagged_df = players.select(
        "game_version", *aliased_columns(arrival="true", **violations)
    )
    keys_df = players.select(*RECORD_KEY)
    deduplicated_df = (
        keys_df.mapInArrow(_deduplicate_locally, keys_df.schema)
        .dropDuplicates()
        .select("game_version")
    )
    report_df = (
        flagged_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("game_version")
        .agg(
            *aliased_columns(
                row_count="count(arrival)",
                duplicate_rows="count(arrival) - count_if(arrival IS NULL)",
                **{name: f"count_if({name})" for name in violations},
            )
        )
        .selectExpr("*", "out_of_range_targets = 0 AS passes_gate")
    )
    return [into.keep_current(report_df, ["game_version"], "quality")]


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew, since streaming deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def track_run_metrics(
    predictions: DataFrame, into: Destination
) -> list[StreamingQuery]:
    """Maintain accuracy and bias metrics per run and population in ``run_metrics``."""
    metric_cols = (
        "samples",
        "mae",
        "rmse",
        "r2",
        "mean_error",
        "under_count",
        "over_count",
    )
    metrics_df = error_summary(filter_valid_predictions(predictions)).select(
        *RUN_POPULATION_KEYS, *metric_cols
    )
    return [into.keep_current(metrics_df, RUN_POPULATION_KEYS, "run_metrics")]


def track_daily_errors(
    predictions: DataFrame, into: Destination
) -> list[StreamingQuery]:
    """Maintain error metrics per scoring date, population and rating band in ``daily_errors``."""
    dated_df = filter_valid_predictions(predictions).withColumn(
        "scored_on", to_date("scored_at")
    )
    keys = ["scored_on", "population", "rating_range"]
    errors_df = band_errors(dated_df, keys[:2]).select(
        *keys, "samples", "mean_error", "mae", "rmse"
    )
    return [into.keep_current(errors_df, keys, "daily_errors")]


def track_trials(
    epoch_logs: DataFrame, into: Destination, trials: DataFrame
) -> list[StreamingQuery]:
    """Maintain each trial's status (should stop, finished or running) in ``trial_status``.

    A late epoch can change any earlier status, so the state holds the set of each trial's epochs, and the status is
    recomputed for every trial in a micro-batch. The largest epoch limit bounds the size of that set.
    """
    history_aggs = aliased_columns(
        logged="collect_set(struct(epoch, nanvl(val_mae, NULL) AS val_mae))"
    )
    histories_df = (
        filter_to_max_epochs(epoch_logs, trials).groupBy("trial_id").agg(*history_aggs)
    )

    def compute_status(batch_df: DataFrame) -> DataFrame:
        return trial_status(trials, batch_df.selectExpr("trial_id", "inline(logged)"))

    return [
        into.keep_current(histories_df, ["trial_id"], "trial_status", compute_status)
    ]
