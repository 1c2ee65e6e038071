"""Check that streaming jobs match the batch result exactly after a restart."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from pitchwork.plans import streams
from pitchwork.plans.streams_sql import (
    ARRIVAL_SCORES_SQL,
    DAILY_ERRORS_SQL,
    EDITION_QUALITY_SQL,
    RUN_METRICS_SQL,
)
from pitchwork.sources.models import load_models
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.streaming import monitors
from pitchwork.streaming.feeds import (
    Destination,
    state_settings,
    wait_for,
    watch_folder,
)
from tests import made_up
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import assert_matches_sql, assert_same_rows


def delete_last_commit(output_dir):
    """Delete the latest commit log entries to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_commit = max(
            (file for file in commits_dir.iterdir() if file.name.isdigit()),
            key=lambda file: int(file.name),
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, tmp_path, table_name, rows, schema, job):
    (tmp_path / "in").mkdir()
    for run_index in range(2):
        made_up.write_file(
            tmp_path / "in" / f"{run_index}.parquet", table_name, rows[run_index::2]
        )
        delete_last_commit(tmp_path)
        wait_for(
            *job(
                watch_folder(spark, tmp_path / "in", schema, files_per_batch=1),
                Destination(tmp_path),
            )
        )


@pytest.mark.parametrize(
    ("job", "name", "schema", "kept", "sql"),
    [
        (
            monitors.track_quality,
            "players",
            monitors.QUALITY_INPUT_SCHEMA,
            "quality",
            EDITION_QUALITY_SQL,
        ),
        (
            monitors.track_run_metrics,
            "predictions",
            monitors.METRICS_INPUT_SCHEMA,
            "run_metrics",
            RUN_METRICS_SQL,
        ),
        (
            monitors.track_daily_errors,
            "predictions",
            monitors.DAILY_INPUT_SCHEMA,
            "daily_errors",
            DAILY_ERRORS_SQL,
        ),
    ],
    ids=["quality", "run_metrics", "daily_errors"],
)
def test_aggregates_match_batch_result_after_restart(
    spark, odd_dir, tmp_path, job, name, schema, kept, sql
):
    rows = (
        made_up.make_edge_case_players()
        if name == "players"
        else made_up.make_edge_case_predictions()
    )
    run_with_restart(spark, tmp_path, name, rows, schema, job)
    assert_matches_sql(SnapshotTable(spark, tmp_path / kept).read(), sql, odd_dir)


def test_scores_are_appended_exactly_once(spark, odd_dir, tmp_path):
    rows = made_up.make_edge_case_players()
    models = load_models(spark, f"{odd_dir}/official_models.parquet", "final")
    job = partial(monitors.score_arrivals, models=models)
    run_with_restart(
        spark, tmp_path, "players", rows, monitors.SCORING_INPUT_SCHEMA, job
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_matches_sql(scores_df, ARRIVAL_SCORES_SQL, odd_dir)
    assert scores_df.count() + spark.read.parquet(
        f"{tmp_path}/quarantine"
    ).count() == len(rows)


def test_late_arriving_epoch_reverts_early_stop(spark, table, tmp_path):
    trials_df = table("trials", [made_up.trial(1, patience=2)])
    logs = made_up.epoch_logs(1, [3.0, 4.0, 2.0, 4.0])
    (tmp_path / "in").mkdir()
    steps = [
        ([logs[0], logs[1], logs[3]], ("stop", 4, 1, 3.0)),
        ([logs[2], logs[1]], ("running", 4, 3, 2.0)),
    ]
    for batch_index, (batch_rows, expected) in enumerate(steps):
        made_up.write_file(
            tmp_path / "in" / f"{batch_index}.parquet", "epoch_logs", batch_rows
        )
        stream_df = watch_folder(spark, tmp_path / "in", monitors.EPOCH_INPUT_SCHEMA)
        wait_for(*monitors.track_trials(stream_df, Destination(tmp_path), trials_df))
        assert_same_rows(
            SnapshotTable(spark, tmp_path / "trial_status").read(), [(1, *expected)]
        )


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = streams.stream_daily_errors(
        spark, odd_dir, tmp_path, state_settings(4, on_disk=False)
    ).collect()
    assert_same_rows(
        streams.stream_daily_errors(spark, odd_dir, tmp_path), first_run_rows
    )
    assert len(list(tmp_path.glob("progress/daily_errors/commits/[0-9]*"))) == 3
    assert len(list(tmp_path.glob("progress/daily_errors/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (streams.stream_score_players, "players"),
        (streams.stream_dataset_quality, "players"),
        (streams.stream_prediction_metrics, "predictions"),
        (streams.stream_daily_errors, "predictions"),
        (streams.stream_early_stop_monitor, "epoch_logs"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_backfill_processes_new_files_incrementally(
    spark, odd_dir, tmp_path, query, name
):
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "tables", ignore=shutil.ignore_patterns(f"{name}.parquet")
    )
    full_table = pq.read_table(f"{odd_dir}/{name}.parquet")
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir()
    for new_file_indices in ([0], [1], [2, 3]):
        for file_index in new_file_indices:
            pq.write_table(
                full_table.take(list(range(file_index, len(full_table), 4))),
                table_dir / f"{file_index}.parquet",
            )
        result_df = query(spark, str(data_dir), str(tmp_path / "out"))
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    checkpoint_dirs = [
        path
        for path in (tmp_path / "out/progress").iterdir()
        if path.name != "arrivals"
    ]
    assert min(len(list(path.glob("commits/[0-9]*"))) for path in checkpoint_dirs) >= 5
