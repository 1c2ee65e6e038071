"""Tests for the run archive. All documents and files are synthetic, and some are intentionally malformed."""

import csv
import json
import random

import pytest

from pitchwork.domain import PREDICTION_COLUMNS
from pitchwork.errors import DataError, SettingsError
from pitchwork.jobs import run_archive
from pitchwork.operators.filters import filter_predictions
from pitchwork.operators.release_checks import summarise_problems
from pitchwork.plans import consistency, explorer
from pitchwork.plans.consistency_sql import RUN_PROBLEM_COUNTS_SQL
from pitchwork.sources.prediction_files import MULTI_RUN_SCHEMA, read_predictions
from pitchwork.sources.run_folders import RunFiles
from tests import made_up
from tests.made_up import (
    replace_at_path,
    make_evaluation_document,
    make_prediction,
    run,
    make_valid_predictions,
    make_training_record,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    session_settings,
)

GOALKEEPER_JSON_PATH = "populations.goalkeeper"


def test_each_defect_violates_only_its_own_rule(table, tmp_path):
    def corrupt_evaluation(path, value):
        return {"evaluation": replace_at_path(make_evaluation_document(), path, value)}

    mismatched_training = replace_at_path(
        make_training_record(), "outfield.best_validation_mae", 1
    )
    document_overrides = {
        "unreadable": {"training_json": "{} trailing"},
        "absolute_path": corrupt_evaluation(
            "evaluation.dataset_path", "C:\\data\\a.csv"
        ),
        "history_length": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.training_history.validation_r2", [1]
        ),
        "best_epoch_range": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.training_history.best_epoch", 2.0
        ),
        "best_mae": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.training_history.best_validation_mae", 0.50000001
        ),
        "stopped_early": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.training_history.stopped_early", 0
        ),
        "recorded_metric": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.metrics.mae", 0.500002
        ),
        "not_reproduced": {"reference_run_id": 0, "training": mismatched_training},
        "feature_order": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.checkpoint_metadata.feature_names.0", "Age"
        ),
        "feature_count": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.checkpoint_metadata.input_feature_count", "12"
        ),
        "goalkeeper_count": corrupt_evaluation(
            f"{GOALKEEPER_JSON_PATH}.metrics.test_samples", 3
        ),
        "header": {"prediction_header": None},
    }
    row_overrides = {
        "not_finite": {"error": made_up.NAN},
        "error_mismatch": {"error": 9.0},
        "absolute_mismatch": {"absolute_error": 9.0},
        "population_overlap": {"player_id": 1},
    }
    rule_by_run_id = dict(
        enumerate([None, *document_overrides, *row_overrides, "unknown_population"])
    )
    runs = [
        run(run_id, **document_overrides.get(rule, {}))
        for run_id, rule in rule_by_run_id.items()
    ]
    rows = [make_prediction(max(rule_by_run_id), 9, 60, 60, None)]
    for run_id, rule in rule_by_run_id.items():
        first_row, *other_rows = make_valid_predictions(run_id)
        rows += [first_row | row_overrides.get(rule, {}), *other_rows]

    findings = run_archive.check_runs(
        table("eval_runs", runs), table("predictions", rows), tmp_path
    )
    assert_same_rows(
        findings.problems.select("run_id", "rule"), list(rule_by_run_id.items())[1:]
    )
    assert all(row.detail for row in findings.problems.collect())
    assert [row.run_id for row in findings.summary.filter("consistent").collect()] == [
        0
    ]


def test_listed_problems_match_per_run_counts(spark, odd_dir):
    runs_df = spark.read.parquet(f"{odd_dir}/eval_runs.parquet")
    problems_df = consistency.list_run_problems(spark, odd_dir)
    assert_matches_sql(
        summarise_problems(runs_df, problems_df), RUN_PROBLEM_COUNTS_SQL, odd_dir
    )


def test_edge_case_runs_cover_every_document_status(spark, odd_dir):
    statuses = {
        row.status
        for row in consistency.validate_evaluation_documents(spark, odd_dir).collect()
    }
    unreadable_statuses = {"missing", "not_json", "not_object"}
    assert statuses == {
        *unreadable_statuses,
        "bad_version",
        "missing_section",
        "bad_samples",
        "missing_list",
        "ok",
    }


def test_absolute_path_check_detects_escaped_values_and_ignores_keys(spark, tmp_path):
    training_json = (
        r'{"/k": [["\u002fy", "\u0064:/", "///z", "/\u00a0", "x/", "\\\\host"]]}'
    )
    data_dir = made_up.write_tables(
        tmp_path, eval_runs=[run(1, training_json=training_json)]
    )
    paths_df = consistency.find_absolute_paths(spark, data_dir).select(
        "location", "path_text"
    )
    assert_same_rows(
        paths_df,
        [("$./k[0][0]", "/y"), ("$./k[0][1]", "d:/"), ("$./k[0][5]", "\\\\host")],
    )


def test_explorer_data_excludes_invalid_run_folders(spark, tmp_path):
    made_up.write_run_folder(tmp_path / "sound one")
    made_up.write_run_folder(
        tmp_path / "reordered", header=",".join(reversed(PREDICTION_COLUMNS))
    )
    made_up.write_run_folder(tmp_path / "short", rows=make_valid_predictions(1)[1:])
    made_up.write_run_folder(
        tmp_path / "textual",
        rows=[row | {"error": "x"} for row in make_valid_predictions(1)],
    )
    made_up.write_run_folder(tmp_path / "cut")
    (tmp_path / "cut/evaluation.json").write_text(
        json.dumps(make_evaluation_document())[:-1]
    )

    explorer_data = run_archive.ExplorerData.from_folders(spark, f"{tmp_path}/*")
    statuses = {
        row.run_id.split("/")[-1]: row.status for row in explorer_data.status.collect()
    }
    expected_failures = {
        "reordered": "bad_header",
        "short": "count_mismatch",
        "textual": "not_finite",
        "cut": "bad_document",
    }
    assert statuses == {"sound one": "ok", **expected_failures}
    assert [row.run_id for row in explorer_data.predictions().collect()] == [
        f"{tmp_path}/sound one"
    ] * 4
    assert explorer_data.documents().count() == 1
    with pytest.raises(DataError, match="does not exist"):
        run_archive.ExplorerData.from_folders(spark, tmp_path / "absent")


def test_exported_files_are_sorted_by_request_and_row_number(
    spark, odd_dir, tmp_path, large_plans
):
    matches_df = explorer.export_filtered_predictions(spark, odd_dir, tmp_path)
    rows_per_file = [
        list(csv.DictReader(file.read_text().splitlines()))
        for file in sorted(tmp_path.glob("matches/*.csv"))
    ]
    exported_keys = [
        (int(row["request_id"]), int(row["row_no"]))
        for rows in rows_per_file
        for row in rows
    ]
    assert len(rows_per_file) > 1 and exported_keys == sorted(
        index_by_key(matches_df, "request_id", "row_no")
    )
    reasons = {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/refused_requests").collect()
    }
    unknown_value_reasons = {"unknown_population", "unknown_direction"}
    assert reasons == {
        *unknown_value_reasons,
        "bad_rating_range",
        "bad_error_range",
        "bad_player_id",
    }


def test_under_and_over_filters_exclude_zero_error(table, tmp_path):
    predictions_df = table(
        "predictions",
        [
            make_prediction(1, 1, 60, 61),
            make_prediction(1, 2, 70, 68),
            make_prediction(1, 3, 80, 80),
        ],
    )
    filters = [
        {"direction": "under"},
        {"direction": "over"},
        {"direction": "all"},
        {"player_id_text": " +3\t"},
    ]
    requests_df = table(
        "filter_requests",
        [
            {"request_id": request_id, "run_id": 1, **criteria}
            for request_id, criteria in enumerate(filters)
        ],
    )
    matches_df = run_archive.export_matches(
        requests_df, predictions_df, tmp_path, folder_per_request=True
    )
    expected = [(0, 1, 2), (1, 1, 1), (2, 1, 2), (2, 2, 1), (2, 3, 3), (3, 1, 3)]
    assert_same_rows(matches_df.select("request_id", "row_no", "player_id"), expected)
    assert len(list(tmp_path.glob("matches/request_id=*"))) == 4


def test_filter_predictions_applies_and_validates_criteria(table):
    predictions_df = table(
        "predictions",
        [
            make_prediction(1, 1, 60, 61),
            make_prediction(1, 2, 70, 68),
            make_prediction(1, 3, 80, 80),
        ],
    )

    def get_player_ids(**criteria):
        return [
            row.player_id
            for row in filter_predictions(predictions_df, **criteria).collect()
        ]

    assert (
        get_player_ids()
        == get_player_ids(player_id=" ")
        == get_player_ids(population="outfield")
        == [2, 1, 3]
    )
    assert (
        get_player_ids(rating_range=(70, 80), error_range=(0, 1))
        == get_player_ids(player_id=3)
        == get_player_ids(player_id=" 3 ")
        == [3]
    )
    assert (
        get_player_ids(direction="under") == [2]
        and get_player_ids(player_id=10**30) == []
    )
    for invalid_criteria in (
        {"player_id": 12.5},
        {"player_id": True},
        {"rating_range": (80, 70)},
        {"population": "both"},
    ):
        with pytest.raises(SettingsError):
            get_player_ids(**invalid_criteria)


def test_published_doubles_round_trip_without_precision_loss(spark, table, tmp_path):
    rng = random.Random(0)
    values = [5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    values += [rng.random() * 10.0 ** rng.randint(-30, 30) for _ in range(300)]
    valid_rows = [
        make_prediction(1, player_id, 60, 60, error=value)
        for player_id, value in enumerate(values)
    ]
    invalid_rows = [
        make_prediction(1, None, 60, 60),
        make_prediction(1, 1, 60, made_up.INF),
        make_prediction(1, 1, 60, 60, "Outfield"),
    ]
    run_archive.publish(table("predictions", valid_rows), tmp_path)
    published_df = run_archive.publish(
        table("predictions", valid_rows + invalid_rows), tmp_path
    )
    assert_same_rows(
        published_df,
        [[row[name] for name in MULTI_RUN_SCHEMA.names] for row in valid_rows],
        tolerance=0,
    )
    reasons = sorted(
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )
    assert reasons == ["missing_player", "not_finite", "unknown_population"]


def test_read_predictions_rejects_reordered_columns(spark, tmp_path):
    reordered_header = (
        "player_id,actual_overall,predicted_overall,absolute_error,error,population"
    )
    made_up.write_run_folder(tmp_path, header=reordered_header)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_predictions(spark, f"{tmp_path}/predictions").select("player_id").collect()


def test_prediction_file_can_share_parent_folder_name(spark, tmp_path):
    made_up.write_run_folder(tmp_path / "r1")
    (tmp_path / "r1/predictions/part.csv").rename(
        tmp_path / "r1/predictions/predictions.csv"
    )
    status_df = run_archive.ExplorerData.from_folders(spark, f"{tmp_path}/*").status
    assert_same_rows(status_df.select("run_id", "status"), [(f"{tmp_path}/r1", "ok")])


def test_release_check_supports_custom_file_names_and_tolerance(spark, tmp_path):
    made_up.write_run_folder(tmp_path / "new")
    (tmp_path / "new/evaluation.json").rename(tmp_path / "new/final (1).json")
    reference_training = made_up.make_training_record()
    reference_training["outfield"]["best_validation_mae"] += 1e-4
    (tmp_path / "training.json").write_text(json.dumps(reference_training))
    run_files = RunFiles(
        evaluation="final (1).json", predictions="predictions/part.csv"
    )
    for tolerance, expected_rules in ((1e-9, {"not_reproduced"}), (1e-3, set())):
        findings = run_archive.check_run_folders(
            spark, tmp_path / "new", tmp_path / "out", tmp_path, tolerance, run_files
        )
        assert {row.rule for row in findings.problems.collect()} == expected_rules


def test_small_exports_are_sorted_by_request_and_row_number(spark, odd_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        explorer.export_filtered_predictions(spark, odd_dir, tmp_path)
    rows_per_file = [
        list(csv.DictReader(file.read_text().splitlines()))
        for file in sorted(tmp_path.glob("matches/*.csv"))
    ]
    exported_keys = [
        (int(row["request_id"]), int(row["row_no"]))
        for rows in rows_per_file
        for row in rows
    ]
    assert len(rows_per_file) > 1 and exported_keys == sorted(exported_keys)


def test_register_release_upserts_valid_run_and_rejects_invalid_run(spark, tmp_path):
    existing_predictions = (
        made_up.make_valid_predictions(1) * 2 + made_up.make_valid_predictions(7)[:1]
    )
    input_dir = made_up.write_tables(
        tmp_path / "given",
        eval_runs=[made_up.run(1), made_up.run(7)],
        predictions=existing_predictions,
    )
    made_up.write_run_folder(tmp_path / "sound")
    made_up.write_run_folder(
        tmp_path / "short", rows=made_up.make_valid_predictions(1)[1:]
    )
    for _ in range(2):
        run_archive.register_release(
            spark, tmp_path / "sound", 7, input_dir, tmp_path / "out"
        )
    runs_df, predictions_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name in ("eval_runs", "predictions")
    )
    assert (
        predictions_df.dtypes
        == spark.read.parquet(f"{input_dir}/predictions.parquet").dtypes
    )
    assert_same_rows(
        predictions_df.groupBy("run_id").agg({"scored_at": "count"}), [(1, 8), (7, 4)]
    )
    assert_same_rows(
        runs_df.selectExpr("run_id", "training_json IS NULL"), [(1, False), (7, False)]
    )
    with pytest.raises(DataError, match="count_mismatch"):
        run_archive.register_release(
            spark, tmp_path / "short", 8, input_dir, tmp_path / "out"
        )
    with pytest.raises(DataError, match="an input of this job"):
        run_archive.register_release(
            spark, tmp_path / "sound", 8, tmp_path / "out", tmp_path / "out"
        )
