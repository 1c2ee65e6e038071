"""Tests for the CLI commands, run against synthetic files."""

import csv
import json
from functools import partial

import pytest

from pitchwork.cli import main
from pitchwork.plans.catalog import named_queries
from pitchwork.session import run_concurrently
from tests import made_up

pytestmark = pytest.mark.usefixtures("spark")


def run(*words) -> int:
    return main([str(arg) for arg in words])


def run_all(spark, *commands) -> list[int]:
    return run_concurrently(spark, *(partial(run, *args) for args in commands))


@pytest.fixture
def delivery(tmp_path):
    rows = made_up.make_clean_players(60, versions=2)
    (tmp_path / "in").mkdir()
    with (tmp_path / "in/players.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return tmp_path / "in"


def test_every_query_is_listed_with_a_description(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
    assert all(query.__doc__ for query in named_queries().values())


def test_validation_commands_set_exit_code(spark, delivery, odd_dir, tmp_path, capsys):
    new_run, matching_run, differing_run = (
        tmp_path / name for name in ("new", "same", "other")
    )
    for folder in (new_run, matching_run, differing_run):
        made_up.write_run_folder(folder)
    modified_record = made_up.replace_at_path(
        made_up.make_training_record(), "outfield.best_epoch", 1
    )
    (differing_run / "training.json").write_text(json.dumps(modified_record))
    (tmp_path / "empty.csv").touch()
    expected = {
        ("gate", "--csv", delivery): 0,
        ("gate", "--csv", tmp_path / "empty.csv"): 1,
        ("validate", "--data", delivery / "players.csv"): 0,
        ("validate", "--data", f"{odd_dir}/players.parquet", "--keyed"): 1,
        ("profile", "--data", tmp_path / "absent", "--output", tmp_path): 2,
        (
            "check",
            "--runs",
            new_run,
            "--reproduces",
            matching_run,
            "--output",
            tmp_path / "first",
        ): 0,
        (
            "check",
            "--runs",
            new_run,
            "--reproduces",
            differing_run,
            "--output",
            tmp_path / "second",
        ): 1,
        ("check", "--tables", odd_dir, "--output", tmp_path / "third"): 1,
        ("check", "--output", tmp_path): 2,
    }
    assert dict(zip(expected, run_all(spark, *expected))) == expected
    assert "does not exist" in capsys.readouterr().err


def test_filter_writes_matching_predictions_for_single_run(tmp_path):
    made_up.write_run_folder(tmp_path)
    path_args = ["--predictions", tmp_path / "predictions", "--output", tmp_path]
    assert run("filter", *path_args, "--direction", "under", "--error-range", 1, 9) == 0
    files = sorted(tmp_path.glob("matches/*.csv"))
    assert [
        row["player_id"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == ["4", "2"]
    assert run("filter", *path_args, "--player-id", "12.5") == 2


def test_end_to_end_from_ingestion_to_validated_release(spark, delivery, tmp_path):
    release = tmp_path / "release"
    path_args = [
        "--data",
        tmp_path / "records",
        "--models",
        release / "models",
        "--output",
        release,
    ]
    assert run("ingest", "--csv", delivery, "--output", tmp_path) == 0
    assert run("train", *path_args, "--epochs", 2, "--patience", "none") == 0
    assert run("evaluate", *path_args) == 0
    assert run("check", "--runs", release, "--output", release) == 0
    assert (
        run("score", *path_args) == 0
        and spark.read.parquet(f"{release}/scores").count() == 120
    )
    assert (
        run(
            "regenerate",
            "--data",
            tmp_path / "records",
            "--release",
            release,
            "--epochs",
            1,
        )
        == 1
    )


def test_remaining_commands_write_outputs(spark, delivery, odd_dir, tmp_path):
    data_args = ["--data", f"{odd_dir}/players.parquet"]
    model_args = ["--models", f"{odd_dir}/official_models.parquet"]
    prediction_args = ["--predictions", f"{odd_dir}/predictions.parquet"]
    stream_input_dir = made_up.write_tables(
        tmp_path / "arrivals", players=made_up.make_clean_players(5)
    )
    commands = {
        "result": ["query", "regression_metrics", "--tables", odd_dir],
        "players": ["merge", *data_args, "--csv", delivery],
        "profile.json": ["profile", *data_args],
        "splits": ["preprocess", *data_args, "--test-share", 0.2],
        "search.json": ["search", "batch-size", *data_args, "--epochs", 1],
        "continued_models": ["continue", *data_args, *model_args],
        "associations": ["analyse", *data_args, *model_args],
        "matches": [
            "export",
            "--requests",
            f"{odd_dir}/filter_requests.parquet",
            *prediction_args,
        ],
        "predictions": ["publish", *prediction_args],
        "scores": ["stream", "scores", "--input", stream_input_dir, *model_args],
        "quality": ["stream", "quality", "--input", stream_input_dir],
    }
    commands_with_output = [
        [*args, "--output", tmp_path / name] for name, args in commands.items()
    ]
    assert (
        run_all(spark, *commands_with_output, ["experiment", *data_args, "--epochs", 1])
        == [0] * 12
    )
    assert [name for name in commands if not (tmp_path / name / name).exists()] == []
