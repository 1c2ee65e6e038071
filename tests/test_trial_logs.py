import json

from pitchwork.functions.paths import to_portable_path
from pitchwork.jobs import bookkeeping
from pitchwork.operators import trial_logs
from pitchwork.operators.checkpoint_saves import relativize_paths
from pitchwork.plans import checkpoints, trials
from tests import made_up
from tests.made_up import INF, NAN, epoch_logs, trial
from tests.support import assert_same_rows, index_by_key


def test_epoch_loss_is_weighted_by_samples(table):
    batches = [(0, 2, 2.0), (0, 2, 2.0), (1, 1, 16.0), (2, 0, NAN)]
    rows = [
        {"trial_id": 1, "epoch": 1, "batch_index": i, "sample_count": n, "loss": loss}
        for i, n, loss in batches
    ]
    assert_same_rows(
        trial_logs.epoch_train_loss(table("batch_logs", rows)),
        [(1, 1, 2, 3, 0, 20 / 3)],
    )


def test_early_stopping_replay_matches_expected_outcomes(table):
    cases = {
        1: ({"patience": 2, "epochs": 20}, [1.0] * 20, (3, True, 1)),
        2: ({"patience": 5, "epochs": 4}, [1.0] * 20, (4, False, 1)),
        3: ({"patience": 0}, [2.0, 2.0, 1.0], (2, True, 1)),
        4: ({"patience": None}, [2.0, *[3.0] * 20, 1.0], (22, False, 22)),
        5: ({"patience": 3}, [NAN, None, -INF, 1.0], (3, True, None)),
        6: ({"patience": 1, "epochs": 2}, [1.0, 1.0], (2, True, 1)),
        7: ({}, [], (0, False, None)),
    }
    trials_df = table(
        "trials", [trial(trial_id, **case[0]) for trial_id, case in cases.items()]
    )
    logs_df = table(
        "epoch_logs",
        [
            row
            for trial_id, case in cases.items()
            for row in epoch_logs(trial_id, case[1]) * 2
        ],
    )
    replayed = index_by_key(
        trial_logs.replay_early_stopping(trials_df, logs_df), "trial_id"
    )
    assert {trial_id: row[1:4] for trial_id, row in replayed.items()} == {
        trial_id: case[2] for trial_id, case in cases.items()
    }


def test_run_records_json_export_is_complete_and_idempotent(spark, odd_dir, tmp_path):
    count = trials.assemble_run_records(spark, odd_dir, tmp_path).count()
    trials.assemble_run_records(spark, odd_dir, tmp_path)
    files = tmp_path.glob("run_records/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(records) == count > 0
    for record in records:
        assert tuple(record["settings"]) == trial_logs.SETTING_COLUMNS
        assert (
            len(record["history"]) == 6
            and len({len(series) for series in record["history"].values()}) == 1
        )


def test_checkpoint_validation_covers_all_verdicts_and_reports_missing_fields(
    spark, table, odd_dir, tmp_path
):
    assert (
        len(
            {
                row.verdict
                for row in checkpoints.validate_checkpoints(spark, odd_dir).collect()
            }
        )
        == 10
    )
    incomplete_save = made_up.replace_at_path(
        made_up.save(1, optimizer_steps=None), "metadata.target_col", None
    )
    verdicts_df = bookkeeping.vet_checkpoints(
        table("checkpoint_saves", [incomplete_save, incomplete_save]), tmp_path
    )
    assert_same_rows(
        verdicts_df, [(1, 1, "incomplete", ["optimizer_steps", "metadata.target_col"])]
    )


def test_registry_ignores_late_and_duplicate_saves(table, tmp_path):
    latest_save = made_up.save(
        1, best_epoch=None, saved_at=made_up.START_TIME.replace(day=2)
    )
    for batch in ([latest_save], [made_up.save(2)], [latest_save, latest_save]):
        registry = bookkeeping.register_saves(
            table("checkpoint_saves", batch), tmp_path
        )
        assert_same_rows(registry.read().select("save_id", "best_epoch"), [(1, None)])


def test_portable_paths_are_relative_to_root_or_fall_back_to_basename(table):
    expected = {
        "/srv/lab/models/../a.ckpt": "a.ckpt",
        "/srv/lab//x/./y": "x/y",
        "/srv/lab": ".",
        "/srv/lab2/deep/x": "x",
        "/SRV/lab/deep/x": "x",
        "/": "",
    }
    saves = [
        made_up.save(save_id, checkpoint_path=path)
        for save_id, path in enumerate(expected)
    ]
    rows = sorted(relativize_paths(table("checkpoint_saves", saves)).collect())
    assert [row.portable_path for row in rows] == [
        to_portable_path(path, "/srv/lab") for path in expected
    ]
    assert [row.portable_path for row in rows] == list(expected.values())
    assert (
        to_portable_path("hdfs://cluster/lab/models/a", "hdfs://cluster/lab")
        == "models/a"
    )
    assert (
        to_portable_path("hdfs://other/lab/x/a", "hdfs://cluster/lab")
        == to_portable_path("hdfs:///lab/x/a", "file:/lab")
        == "a"
    )
    assert (
        to_portable_path("file:///lab/x/a", "file:/lab")
        == to_portable_path("s3a://bucket/x/a", "s3a://bucket")
        == "x/a"
    )
