"""Small synthetic tables for the tests. All names, paths and documents are fictional, and invalid data is intentional."""

import copy
import json
import random
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchwork.domain import (
    ALL_FEATURES,
    FEATURES,
    OUTFIELD_SKILLS,
    GOALKEEPER_SKILLS,
    POPULATIONS,
    PREDICTION_HEADER,
)
from pitchwork.operators.checkpoint_saves import SAVE_FIELDS
from pitchwork.operators.documents import METRICS_SCHEMA, SERIES
from pitchwork.operators.filters import REQUEST_SCHEMA
from pitchwork.sources import schemas
from pitchwork.sources.models import MODEL_TABLE_SCHEMA
from pitchwork.training.network import Network
from pitchwork.training.settings import Settings

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 4, 1, 23, 30)

SCHEMAS = {
    "players": schemas.PLAYERS,
    "predictions": schemas.PREDICTIONS,
    "epoch_logs": schemas.EPOCH_LOGS,
    "official_models": MODEL_TABLE_SCHEMA,
    "player_lines": "file_name string, line_no bigint, line string",
    "eval_runs": """run_id bigint, reference_run_id bigint, prediction_header string, evaluation_json string,
        training_json string""",
    "filter_requests": REQUEST_SCHEMA,
    "trials": """trial_id bigint, search_id bigint, search_kind string, trial_index int, experiment_name string,
        population string, random_state int, batch_size int, learning_rate double, epochs int, patience int,
        device string, num_workers int, hidden_size1 int, hidden_size2 int""",
    "batch_logs": "trial_id bigint, epoch int, batch_index int, sample_count int, loss double",
    "checkpoint_saves": "save_id bigint, run_id bigint, checkpoint_path string, project_root string, "
    + "saved_at timestamp_ntz, "
    + ", ".join(f"{name} {data_type}" for name, data_type in SAVE_FIELDS.items()),
}


def _to_arrow(name: str, rows: list[dict]) -> tuple[pa.Table, StructType]:
    schema = (
        SCHEMAS[name]
        if isinstance(SCHEMAS[name], StructType)
        else StructType.fromDDL(SCHEMAS[name])
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(*_to_arrow(name, rows))


def write_tables(folder, **tables: list[dict]) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_file(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def write_file(path, name: str, rows: list[dict]) -> None:
    pq.write_table(_to_arrow(name, rows)[0], path)


def make_player(
    player_id: int, version: int = 1, keeper: bool = False, **overrides
) -> dict:
    """Return a valid player record whose rating is close to the mean of a few skills."""
    rng = random.Random(f"{player_id}/{version}")
    base_rating = rng.randint(50, 88)
    skills = {
        name: base_rating + rng.randint(-9, 9)
        for name in (*OUTFIELD_SKILLS, *GOALKEEPER_SKILLS)
    }
    rating_skills = GOALKEEPER_SKILLS if keeper else OUTFIELD_SKILLS[:5]
    return {
        "player_id": player_id,
        "game_version": version,
        "game_update": 1,
        "long_name": f"Invented Náme {player_id}",
        "player_positions": "GK" if keeper else rng.choice(["CB, RB", "ST", "CM"]),
        "club_position": "GK" if keeper else "SUB",
        "overall": sum(skills[name] for name in rating_skills) // 5,
        "potential": base_rating + 5,
        "age": rng.randint(17, 38),
        "height_cm": rng.randint(165, 200),
        "weight_kg": rng.randint(60, 95),
        "preferred_foot": rng.choice(["Right", "Right", "Left"]),
        "weak_foot": rng.randint(1, 5),
        "skill_moves": 2,
        **skills,
        **overrides,
    }


def make_clean_players(count: int = 160, versions: int = 3) -> list[dict]:
    return [
        make_player(i, version, keeper=i % 4 == 0)
        for i in range(count)
        for version in range(1, versions + 1)
    ]


def make_edge_case_players() -> list[dict]:
    rng, rows = random.Random(1), make_clean_players()
    edge_values = {
        "overall": [None, -1, 0, 100, 101, 250],
        "preferred_foot": [None, "", "right", "Both", " Left"],
        "mentality_composure": [None, NAN, INF, -INF, 61.25, -0.0],
        "player_positions": [
            None,
            "",
            "gk",
            " GK",
            "CB, GK",
            "GK, CB",
            ", ST",
            " LW , ST",
        ],
        "age": [None],
        "power_stamina": [None],
        "goalkeeping_diving": [None],
        "long_name": [None, "", "NaN"],
        "value_eur": [NAN, INF, 1e15],
    }
    for column, values in edge_values.items():
        for value in values * 5:
            rng.choice(rows)[column] = value
    rows += [make_player(-7), make_player(2**62, keeper=True)]
    rows += [make_player(5, version) for version in range(4, 40)]
    return rows + rng.sample(rows, 20) + [make_player(9, 9)] * 250


def models() -> list[dict]:
    rows = []
    for seed, (stage, population) in enumerate(
        (s, p) for s in ("final", "baseline") for p in POPULATIONS
    ):
        rng = np.random.default_rng(seed)
        num_features = len(FEATURES[population])
        state = {
            "feature_names": list(FEATURES[population]),
            "fills": rng.uniform(0, 60, num_features).tolist(),
            "means": rng.uniform(40, 70, num_features).tolist(),
            "scales": rng.uniform(20, 40, num_features).tolist(),
        }
        metadata = {
            "model_name": f"{population}_{stage}",
            "stage": stage,
            "population": population,
            "schema_version": 1,
        }
        rows.append(
            metadata
            | state
            | Network.seeded((num_features, 64, 32), seed, 66.0, 20.0).to_lists()
        )
    return rows


def make_prediction(
    run_id: int,
    player_id: int,
    actual: float,
    predicted: float,
    population="outfield",
    **overrides,
) -> dict:
    return {
        "run_id": run_id,
        "player_id": player_id,
        "game_version": 1,
        "game_update": 1,
        "actual_overall": float(actual),
        "predicted_overall": float(predicted),
        "error": float(predicted - actual),
        "absolute_error": float(abs(predicted - actual)),
        "population": population,
        "scored_at": START_TIME,
        **overrides,
    }


def make_valid_predictions(run_id: int) -> list[dict]:
    """Return predictions for two goalkeepers and two outfield players, matching :func:`make_evaluation_document`."""
    return [
        make_prediction(run_id, i, 60 + i, 60.5, "outfield" if i % 4 else "goalkeeper")
        for i in (0, 1, 2, 4)
    ]


def make_edge_case_predictions() -> list[dict]:
    rng, rows = random.Random(2), []
    for run_id, size in {1: 900, 2: 120, 3: 120, 4: 40, 99999: 5}.items():
        for _ in range(size):
            player_id = rng.choice([9, rng.randrange(170), rng.randrange(170)])
            actual = rng.choice([rng.randint(45, 95)] * 5 + [59.999, 59.9995, 89.999])
            error = rng.choice([0, rng.randint(-8, 8) / 4, rng.gauss(0, 1)])
            overrides = {
                "game_version": rng.randint(1, 4),
                "scored_at": START_TIME + timedelta(minutes=rng.randrange(5000)),
            }
            rows.append(
                make_prediction(
                    run_id,
                    player_id,
                    actual,
                    actual + error,
                    POPULATIONS[player_id % 4 > 0],
                    **overrides,
                )
            )
    edge_values = {
        "player_id": [None],
        "game_version": [None],
        "game_update": [None],
        "population": [None, "", "Outfield", "goalkeeper"],
        "actual_overall": [None, NAN],
        "predicted_overall": [INF],
        "error": [-INF, 0.123, -0.0],
        "absolute_error": [NAN, 7.0],
    }
    for column, values in edge_values.items():
        for value in values * 3:
            rng.choice(rows[800:1020])[column] = value
    rows += [row | {"run_id": 5} for row in rows if row["run_id"] == 2]
    rows += [row | {"run_id": 6, "predicted_overall": 70.0} for row in rows[1020:1060]]
    rows += [make_prediction(7, i, 70.1, 70.1) for i in range(1, 4)] + [
        make_prediction(8, 1, 70.1, 71)
    ] * 3
    return rows + [
        row for run_id in range(100, 400) for row in make_valid_predictions(run_id)
    ]


def make_edge_case_requests() -> list[dict]:
    rng = random.Random(3)
    rating_ranges = (
        [(None, None)] * 6
        + [(60.0, 75.0), (59.999, 59.999), (0.0, 100.0)] * 3
        + [(80.0, 70.0), (None, 70.0)]
    )
    error_ranges = (
        [(None, None)] * 6
        + [(0.0, 0.0), (0.25, 1.0), (1.0, 9.0)] * 3
        + [(0.0, INF), (NAN, NAN), (1.0, None)]
    )
    ids = [None, "", "  "] * 9 + [
        "9",
        "+009",
        "\u00a09\t",
        "0",
        "-4",
        "9" * 25,
        "9.0",
        "1e3",
        "9 9",
        "٩",
        "+",
        "9\n",
    ]
    return [
        {
            "request_id": request_id,
            "run_id": rng.choice([1, 1, 1, 2, 7, 8, 12345]),
            "population": rng.choice([None, *POPULATIONS] * 6 + ["", "both"]),
            **dict(zip(("rating_low", "rating_high"), rng.choice(rating_ranges))),
            **dict(zip(("error_low", "error_high"), rng.choice(error_ranges))),
            "direction": rng.choice([None, "all", "under", "over"] * 5 + ["Over"]),
            "player_id_text": rng.choice(ids),
        }
        for request_id in range(300)
    ]


def make_evaluation_document() -> dict:
    def make_section(population: str) -> dict:
        largest_error = {
            key: value
            for key, value in make_prediction(1, 3, 70, 72, population).items()
            if key != "scored_at"
        }
        band = {
            "rating_range": "60-69",
            "samples": 2,
            "actual_mean": 62.0,
            "mean_error": 0,
            "mae": 0.5,
            "rmse": 0.75,
        }
        summary = {
            "best_epoch": 2,
            "best_validation_mae": 0.5,
            "epochs_completed": 3,
            "stopped_early": False,
        }
        feature_names = list(FEATURES[population])
        return {
            "checkpoint_path": f"models/{population}.ckpt",
            "split_sizes": {"train_size": 10, "validation_size": 2, "test_size": 2},
            "checkpoint_metadata": {
                "input_feature_count": len(feature_names),
                "feature_names": feature_names,
            },
            "metrics": {
                key: 2 if data_type == "bigint" else 0.5
                for key, data_type in METRICS_SCHEMA.items()
            },
            "error_analysis": {
                "rating_ranges": [band, band | {"samples": 30}],
                "largest_absolute_errors": [largest_error],
            },
            "training_history": {
                **{name: [2.0, 0.5, 0.75] for name in SERIES},
                **summary,
            },
        }

    return {
        "schema_version": 1,
        "evaluation": {
            "dataset_path": "a.csv",
            "dataset_rows": 28,
            "test_size": 0.15,
            "split_random_state": 42,
        },
        "populations": {
            population: make_section(population) for population in POPULATIONS
        },
        "comparison": {
            name: {"mae": 0.5, "rmse": 0.5, "r2": 0.5, "test_samples": 2}
            for name in POPULATIONS
        },
    }


def make_training_record() -> dict:
    entry = {
        "best_epoch": 2,
        "best_validation_mae": 0.5,
        "epochs_completed": 3,
        "early_stopping": {"stopped_early": False},
        "test": {"mae": 0.5, "rmse": 0.5, "r2": 0.5},
    }
    return {
        "schema_version": 1,
        **{population: copy.deepcopy(entry) for population in POPULATIONS},
    }


def run(run_id: int, evaluation=None, training=None, **overrides) -> dict:
    return {
        "run_id": run_id,
        "prediction_header": PREDICTION_HEADER,
        "evaluation_json": json.dumps(
            evaluation or make_evaluation_document(), indent=run_id % 2 or None
        ),
        "training_json": json.dumps(training or make_training_record()),
        **overrides,
    }


def write_run_folder(
    folder: Path, header: str = PREDICTION_HEADER, rows: list[dict] | None = None
) -> None:
    lines = [
        ",".join(str(row[name]) for name in PREDICTION_HEADER.split(","))
        for row in rows or make_valid_predictions(1)
    ]
    (folder / "predictions").mkdir(parents=True)
    (folder / "predictions" / "part.csv").write_text("\n".join([header, *lines]))
    (folder / "evaluation.json").write_text(
        json.dumps(make_evaluation_document(), indent=2)
    )
    (folder / "training.json").write_text(json.dumps(make_training_record()))


def replace_at_path(document: dict, path: str, value: object) -> dict:
    """Return a copy of the document with the value at a dotted path replaced. Pass ``...`` to remove it."""
    node = document = copy.deepcopy(document)
    *parent_keys, leaf_key = [
        int(key) if key.isdigit() else key for key in path.split(".")
    ]
    for key in parent_keys:
        node = node[key]
    if value is ...:
        del node[leaf_key]
    else:
        node[leaf_key] = value
    return document


def _list_dotted_paths(node: object, prefix: str = "") -> list[str]:
    children = (
        node.items()
        if isinstance(node, dict)
        else enumerate(node[:2]) if isinstance(node, list) else ()
    )
    return [
        path
        for key, child in children
        for path in (f"{prefix}{key}", *_list_dotted_paths(child, f"{prefix}{key}."))
    ]


def make_edge_case_runs() -> list[dict]:
    """Return valid runs, runs with malformed documents, and one run per document path with that value corrupted."""
    rng = random.Random(4)
    edge_values = [
        ...,
        None,
        True,
        "2",
        2.0,
        0,
        -1,
        0.5000001,
        0.51,
        [],
        {},
        [None],
        "/srv/x",
        "C:\\x",
        "\\\\host\\x",
        "/ x",
    ]
    valid = json.dumps(make_evaluation_document())
    payloads = [
        None,
        "",
        valid[:-9],
        valid + "x",
        valid + "]",
        f"{valid},{valid}",
        f"[{valid}]",
        '"/abs"',
        "null",
        "{}",
    ]
    cases = [{"evaluation_json": payload} for payload in payloads] + [
        {"training_json": payload} for payload in payloads
    ]
    cases += [
        {
            "training_json": r'{"a.b": [["\/x", "\u002fy", "d\u003a/", "///z", "/", "/\u00a0", "x/"]], "/k": 1}'
        }
    ]
    cases += [
        {"prediction_header": header} for header in (None, PREDICTION_HEADER.upper())
    ]
    for name, document in (
        ("evaluation", make_evaluation_document()),
        ("training", make_training_record()),
    ):
        cases += [
            {name: replace_at_path(document, path, rng.choice(edge_values))}
            for path in _list_dotted_paths(document)
        ]
    ids = range(100, 100 + len(cases))
    ref_ids = [rng.choice([None, 1, rng.choice(ids)]) for _ in ids]
    rows = [
        run(run_id, reference_run_id=ref_id, **overrides)
        for run_id, ref_id, overrides in zip(ids, ref_ids, cases)
    ]
    ref_id_by_run = {1: None, 2: 2, 3: 1, 4: 777, 5: 2, 6: 3, 7: None, 8: None, 9: 1}
    return rows + [
        run(run_id, reference_run_id=ref_id) for run_id, ref_id in ref_id_by_run.items()
    ]


def save(save_id: int, **overrides) -> dict:
    feature_names = ["a", "b"]
    metadata = {
        "checkpoint_schema_version": 2,
        "population": "outfield",
        "model_class": "RatingNet",
        "experiment_config": {"experiment_name": "x"},
        "input_features": 2,
        "input_feature_count": 2,
        "feature_names": list(feature_names),
        "target_col": "overall",
        "group_col": "player_id",
        "preprocessing_schema_version": 1,
        "preprocessing_state": {
            "schema_version": 1,
            "feature_names": list(feature_names),
        },
        "model_config": {
            "model_class": "RatingNet",
            "input_size": 2,
            "hidden_size1": 4,
            "hidden_size2": 3,
        },
    }
    save_info = {
        "run_id": 1,
        "checkpoint_path": "m.ckpt",
        "project_root": "/srv/lab",
        "saved_at": START_TIME,
    }
    stats = {
        "best_epoch": 3,
        "best_val_mae": 0.5,
        "optimizer_steps": 9,
        "layer_shapes": [[4, 2], [3, 4], [1, 3]],
    }
    return {"save_id": save_id, **save_info, **stats, "metadata": metadata, **overrides}


EDGE_CASE_PATHS = ["m.ckpt", "", "/", ".", "..", "../../../..", "a/../../lab/b"]
EDGE_CASE_PATHS += ["/srv/lab", "//srv//lab/./é x", "/srv/lab2/x"]
EDGE_CASE_ROOTS = ["/srv/lab", "/srv/lab/", "srv/x/../lab", "/", "", "/SRV/lab"]


def make_edge_case_checkpoint_saves() -> list[dict]:
    rng, rows = random.Random(5), [save(0)] * 40
    for path in _list_dotted_paths({name: save(0)[name] for name in SAVE_FIELDS}):
        node = save(0)
        for key in path.split("."):
            node = node[int(key) if key.isdigit() else key]
        edge_values = {int: [0, 7], str: ["", "Other"], list: [[]]}.get(type(node), [])
        rows += [
            replace_at_path(save(0), path, value) for value in (None, *edge_values)
        ]
    choices = {
        "checkpoint_path": EDGE_CASE_PATHS,
        "project_root": EDGE_CASE_ROOTS,
        "saved_at": [START_TIME, START_TIME + timedelta(1)],
    }
    rows = [
        row
        | {"save_id": save_id, "run_id": save_id % 3}
        | {name: rng.choice(values) for name, values in choices.items()}
        for save_id, row in enumerate(rows)
    ]
    return rows + rng.sample(rows, 15)


def trial(trial_id: int, **overrides) -> dict:
    metadata = {
        "trial_id": trial_id,
        "search_id": 1,
        "search_kind": "learning_rate",
        "trial_index": trial_id,
    }
    return (
        metadata
        | asdict(Settings(f"trial {trial_id}", "outfield"))
        | {"device": "cpu", "num_workers": 0}
        | overrides
    )


def epoch_logs(trial_id: int, maes: list) -> list[dict]:
    return [
        {
            "trial_id": trial_id,
            "epoch": epoch,
            "val_loss": mae,
            "val_mae": mae,
            "val_rmse": float(epoch),
            "val_r2": mae,
        }
        for epoch, mae in enumerate(maes, start=1)
    ]


def make_edge_case_trial_tables() -> dict[str, list[dict]]:
    rng = random.Random(6)
    trials = []
    epochs = []
    batches = []
    for trial_id in range(1, 91):
        settings = {
            "search_id": rng.choice([1, rng.randrange(25), rng.randrange(25)]),
            "search_kind": rng.choice(["learning_rate"] * 3 + ["batch_size"]),
            "population": rng.choice(POPULATIONS),
            "learning_rate": rng.choice([0.0001, 0.0002, 0.001, 0.003, 0.01, 0.05]),
            "epochs": rng.choice([1, 4, 30, 50, 60]),
            "patience": rng.choice([None, 0, 1, 2, 7, 20]),
        }
        trials += [trial(trial_id, **settings)] if trial_id < 88 else []
        num_epochs = rng.choice([0, 3, 30, 65, 65])
        mae_choices = [
            [max(0.5, 4 - step // 3 / 4), rng.randint(2, 20) / 4]
            for step in range(num_epochs)
        ]
        logs = epoch_logs(
            trial_id,
            [rng.choice(values * 6 + [None, NAN, INF, -INF]) for values in mae_choices],
        )
        epochs += [
            row for row in logs for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
        for epoch, index in (
            (epoch, index) for epoch in range(1, 4) for index in range(3)
        ):
            loss = rng.choice([None, NAN] + [rng.random()] * 20)
            batch = {
                "batch_index": index,
                "sample_count": rng.choice([0, -1, 7, 64, 64]),
                "loss": loss,
            }
            batches += [{"trial_id": trial_id, "epoch": epoch, **batch}] * rng.choice(
                [1, 1, 2]
            )
    rng.shuffle(epochs)
    return {"trials": trials, "epoch_logs": epochs, "batch_logs": batches}


def make_file_lines(file_name: str, *lines: str, start: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start)
    ]


def make_edge_case_lines() -> list[dict]:
    rng = random.Random(7)
    key_columns = "player_id,game_version,game_update"
    header = f"{key_columns},overall,preferred_foot,player_positions," + ",".join(
        ALL_FEATURES
    )
    files = {
        "ok": [
            header,
            "1,1,1,70,Left,GK",
            "",
            '9000,1,1," 71.5 ",NA,"CB, GK"',
            "1,1,1,1e2,,",
            "1,1,1,1e2,,",
        ],
        "é later": [
            f"overall,{key_columns}",
            "55,2,1,1",
            "NULL,1,1,1",
            "56,,1,1",
            "57,3,1.0,1",
            "58,3,99999999999,1",
        ],
        "quotes": [
            '"long_name",club_name,long_name',
            '"a ""b"", c"d"e,f"g,h',
            '"","NA", ',
            '"N"A,""""',
            ",,",
        ],
        "club only": [
            f"{key_columns},overall,club_position",
            "4,1,1,60,GK",
            "4,2,1,60,GKx",
            "4,3,1",
        ],
        "text": [
            header,
            "1,2,1,high",
            "1,2,1,0x10",
            "1,2,1,7d",
            "1,2,1,Infinity",
            "1,2,1,\t7",
            "1,2,1,٧",
        ],
        "range": [header, "+7,01,1,100.5"],
        "no values": [header, "8,1,1,n/a"],
        "foot": [header, "8,2,1,60,Left "],
        "miscased": ["Overall,player_positions", "60,GK"],
        "long line": ["a,b", "1,2", "1,2,"],
        "cut off": ["a,b", '1,"open""'],
        "open header": ['a,"b', "1,2"],
        "header only": [header, ""],
        "empty": [""],
        "blank header": ["", "1,2"],
        "long field": ["long_name,overall", '"' + 'x"",' * 20_000 + '",60'],
    }
    rows = [
        row for name, lines in files.items() for row in make_file_lines(name, *lines)
    ]
    for i in range(150):
        random_line = "".join(
            rng.choices(['"', '"', ",", ",", "1", "NA", " "], k=rng.randint(1, 8))
        )
        rows += make_file_lines(
            f"noise {i}", "long_name,club_name,overall,player_positions", random_line
        )
    return rows + make_file_lines("headless", "1,2", start=2)


def write_edge_case_tables(folder) -> str:
    return write_tables(
        folder,
        players=make_edge_case_players(),
        player_lines=make_edge_case_lines(),
        official_models=models(),
        predictions=make_edge_case_predictions(),
        eval_runs=make_edge_case_runs(),
        filter_requests=make_edge_case_requests(),
        checkpoint_saves=make_edge_case_checkpoint_saves(),
        **make_edge_case_trial_tables(),
    )
