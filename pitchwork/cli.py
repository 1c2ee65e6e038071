"""Command-line interface: ``python -m pitchwork <command> --help``.

The exit status is 0 on success, 1 if a quality gate or check fails, and 2 if a job cannot run on its input.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import POPULATIONS
from pitchwork.errors import PitchworkError, SettingsError
from pitchwork.jobs import (
    audit,
    evaluation,
    inference,
    ingestion,
    preparation,
    release,
    run_archive,
    studies,
    training,
    tuning,
)
from pitchwork.operators.deliveries import validate_files
from pitchwork.operators.document_checks import EXACT_TOLERANCE
from pitchwork.operators.error_analysis import filter_valid_predictions
from pitchwork.operators.filters import DIRECTIONS, filter_predictions
from pitchwork.operators.splitting import SplitRule
from pitchwork.operators.validation import validation_report
from pitchwork.plans.catalog import named_queries
from pitchwork.session import checkpointed, start_session
from pitchwork.sources.csv_tables import read_csv_table
from pitchwork.sources.files import read_text
from pitchwork.sources.models import load_models
from pitchwork.sources.prediction_files import read_predictions, write_csv
from pitchwork.sources.run_folders import BASELINE_RECORD, TRAINING_RECORD, RunFiles
from pitchwork.sources.tables import read_parquet, read_table, staging, write_table
from pitchwork.sources.text_files import read_csv_lines
from pitchwork.streaming import monitors
from pitchwork.streaming.feeds import (
    Destination,
    state_settings,
    wait_for,
    watch_folder,
)
from pitchwork.training.search import BatchSearch, RateSearch
from pitchwork.training.settings import Settings, baseline_settings, final_settings

Args = argparse.Namespace

STAGES = {
    "final": (final_settings, TRAINING_RECORD),
    "baseline": (baseline_settings, BASELINE_RECORD),
}
STREAMS = {
    "scores": (monitors.score_arrivals, monitors.SCORING_INPUT_SCHEMA),
    "quality": (monitors.track_quality, monitors.QUALITY_INPUT_SCHEMA),
    "run-metrics": (monitors.track_run_metrics, monitors.METRICS_INPUT_SCHEMA),
    "daily-errors": (monitors.track_daily_errors, monitors.DAILY_INPUT_SCHEMA),
    "trial-status": (monitors.track_trials, monitors.EPOCH_INPUT_SCHEMA),
}


def _option(*flags: str, **kwargs) -> list[tuple]:
    return [(flags, kwargs)]


def _path(flag: str, text: str, required: bool = True) -> list[tuple]:
    return _option(flag, required=required, metavar="PATH", help=text)


def _flag_option(flag: str, text: str) -> list[tuple]:
    return _option(flag, action="store_true", help=text)


def _parse_patience(text: str) -> int | None:
    return None if text == "none" else int(text)


HYPERPARAMETER_TYPES = {
    "learning_rate": float,
    "patience": _parse_patience,
} | dict.fromkeys(
    ("batch_size", "epochs", "random_state", "hidden_size1", "hidden_size2"), int
)

DATA = _path(
    "--data",
    "player records: a Parquet table, a merged table, a CSV file or a folder of them",
)
KEYED = _flag_option(
    "--keyed",
    "rows with the same record key are copies, so duplicates can be found by key",
)
CSV = _path("--csv", "a delivered CSV file, or a folder of them")
OUTPUT = _path("--output", "folder for the results")
MODELS = _path(
    "--models", "a folder of checkpoints or, for reading, a Parquet model table"
)
PREDICTIONS = _path("--predictions", "Parquet table of stored predictions")
STRICT = _flag_option("--strict", "stop at unusable rows instead of setting them aside")
ROOT = _option(
    "--project-root",
    default=".",
    metavar="PATH",
    help="recorded paths are relative to this folder",
)
SHOW = _option(
    "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
)
SHARDS = _option(
    "--shards",
    type=int,
    help="parts of the train rows that learn side by side (default: by their size)",
)
SPLIT = [
    *_option(
        "--test-share",
        type=float,
        default=SplitRule.test_share,
        help="share of players held out for testing",
    ),
    *_option(
        "--val-share",
        type=float,
        default=SplitRule.val_share,
        help="share of players held out for validation",
    ),
    *_option(
        "--split-seed", type=int, default=SplitRule.seed, help="seed of the split"
    ),
]
HYPERPARAMETER_OPTIONS = [
    option
    for name, arg_type in HYPERPARAMETER_TYPES.items()
    for option in _option(
        f"--{name.replace('_', '-')}",
        type=arg_type,
        default=argparse.SUPPRESS,
        help="training setting",
    )
]

COMMANDS: dict[str, tuple[Callable, list[tuple]]] = {}


def _stage_option(default: str) -> list[tuple]:
    return _option(
        "--stage", default=default, help=f"which models (default: {default})"
    )


def command(name: str, *options: list[tuple]) -> Callable:
    """Register a function as a subcommand. Its docstring is the help text and its return value is the exit status."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, [option for group in options for option in group]
        return handler

    return register


def _load_dataset(spark: SparkSession, args: Args) -> ingestion.Dataset:
    return ingestion.load_dataset(spark, args.data, getattr(args, "keyed", False))


def _build_split_rule(args: Args) -> SplitRule:
    return SplitRule(args.test_share, args.val_share, args.split_seed)


def _build_settings(args: Args, stage: str) -> list[Settings]:
    if stage not in STAGES:
        raise SettingsError(
            f"there are settings only for the stages {', '.join(STAGES)}"
        )
    return STAGES[stage][0](**_get_overrides(args))


def _get_overrides(args: Args) -> dict:
    return {
        name: value
        for name, value in vars(args).items()
        if name in HYPERPARAMETER_TYPES
    }


def _print_json(document: object) -> None:
    print(json.dumps(document, indent=2))


def _report_failures(failures: DataFrame, label: str, args: Args) -> int:
    count = failures.count()
    if count:
        failures.show(args.show, truncate=False)
    print(f"{label}: {count}")
    return int(count > 0)


@command(
    "query",
    _option(
        "name",
        choices=list(named_queries()),
        metavar="NAME",
        help="see the list command",
    ),
    _path("--tables", "folder of Parquet tables"),
    _path(
        "--output",
        "folder for the table 'result' and whatever the query stores",
        required=False,
    ),
    SHOW,
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a directory of tables."""
    query = named_queries()[args.name]
    output_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.tables, **output_kwargs)
    (write_table(result, f"{args.output}/result") if args.output else result).show(
        args.show, truncate=False
    )


@command("gate", CSV, SHOW)
def _gate(spark: SparkSession, args: Args) -> int:
    """Report input files that are invalid for training; fail if there are any."""
    validation_results = checkpointed(validate_files(read_csv_lines(spark, args.csv)))
    return _report_failures(
        validation_results.filter("verdict != 'ok'"), "files not fit for training", args
    )


@command("ingest", CSV, OUTPUT)
def _ingest(spark: SparkSession, args: Args) -> None:
    """Ingest input files into a typed table and quarantine the unparsable ones."""
    print(
        "records:",
        ingestion.ingest_files(read_csv_lines(spark, args.csv), args.output).count(),
    )


@command("load", CSV, OUTPUT)
def _load(spark: SparkSession, args: Args) -> None:
    """Load arbitrary CSV files with headers into one table, inferring the schema from all rows."""
    write_table(read_csv_table(spark, args.csv), f"{args.output}/records").printSchema()


@command("merge", DATA, CSV, OUTPUT)
def _merge(spark: SparkSession, args: Args) -> None:
    """Upsert input files into the player table by record key."""
    merged = ingestion.merge_files(
        _load_dataset(spark, args).rows, read_csv_lines(spark, args.csv), args.output
    )
    merged.groupBy("action").count().show()


@command("profile", DATA, KEYED, OUTPUT)
def _profile(spark: SparkSession, args: Args) -> None:
    """Write the data profiling report."""
    _print_json(audit.profile(_load_dataset(spark, args), args.output)["integrity"])


@command("validate", DATA, KEYED)
def _validate(spark: SparkSession, args: Args) -> int:
    """Print the validation report; fail if the data does not pass the quality gate."""
    dataset = _load_dataset(spark, args)
    report = validation_report(dataset.rows, dataset.identity)
    _print_json(report)
    return int(not report["passes_gate"])


@command("preprocess", DATA, OUTPUT, STRICT, SPLIT)
def _preprocess(spark: SparkSession, args: Args) -> None:
    """Write the preprocessed train, validation and test splits and the fitted preprocessing state."""
    splits = preparation.preprocess(
        _load_dataset(spark, args).rows,
        args.output,
        _build_split_rule(args),
        args.strict,
    )
    splits.groupBy("population", "split").count().orderBy("population", "split").show()


@command(
    "train",
    DATA,
    KEYED,
    MODELS,
    OUTPUT,
    _stage_option("final"),
    STRICT,
    ROOT,
    SPLIT,
    SHARDS,
    HYPERPARAMETER_OPTIONS,
)
def _train(spark: SparkSession, args: Args) -> None:
    """Train and test the final or baseline models; save checkpoints and the training record."""
    settings = _build_settings(args, args.stage)
    options = {
        "rule": _build_split_rule(args),
        "project_root": args.project_root,
        "record_name": STAGES[args.stage][1],
    }
    options["shards"] = args.shards
    record = training.train_models(
        _load_dataset(spark, args),
        settings,
        args.models,
        args.output,
        args.strict,
        **options,
    )
    _print_json(
        {config.population: record[config.population]["test"] for config in settings}
    )


@command(
    "experiment",
    DATA,
    _path(
        "--models",
        "folder for checkpoints; none are written without it",
        required=False,
    ),
    _flag_option("--resume", "go on from the checkpoints in that folder"),
    _stage_option("baseline"),
    SPLIT,
    SHARDS,
    HYPERPARAMETER_OPTIONS,
)
def _experiment(spark: SparkSession, args: Args) -> None:
    """Train with custom hyperparameters, without scoring the test split, and print the best epochs."""
    settings = _build_settings(args, args.stage)
    players = _load_dataset(spark, args).rows
    options = {"rule": _build_split_rule(args), "shards": args.shards}
    checkpoints = training.run_experiments(
        players, settings, args.models, args.resume, **options
    )
    _print_json(
        {
            checkpoint.state.population: checkpoint.trial.best._asdict()
            for checkpoint in checkpoints
        }
    )


@command(
    "search",
    _option("setting", choices=["learning-rate", "batch-size", "epochs"]),
    DATA,
    OUTPUT,
    SPLIT,
    HYPERPARAMETER_OPTIONS,
)
def _search(spark: SparkSession, args: Args) -> None:
    """Search over the values of one hyperparameter."""
    base_settings = _build_settings(
        args, "baseline" if args.setting == "learning-rate" else "final"
    )
    players = _load_dataset(spark, args).rows
    if args.setting == "epochs":
        record = tuning.compare_epoch_limits(
            players, base_settings, args.output, rule=_build_split_rule(args)
        )
    else:
        search = RateSearch() if args.setting == "learning-rate" else BatchSearch()
        record = tuning.run_search(
            players, search, base_settings, args.output, _build_split_rule(args)
        )
    _print_json([trial for trial in record["trials"] if trial["test"]])


@command("tune", DATA, KEYED, MODELS, OUTPUT, ROOT, SPLIT)
def _tune(spark: SparkSession, args: Args) -> None:
    """Run all three hyperparameter searches in sequence and save the best models as final."""
    options = {"rule": _build_split_rule(args), "project_root": args.project_root}
    report = tuning.tune_and_train(
        _load_dataset(spark, args), args.models, args.output, **options
    )
    _print_json([trial for trial in report["trials"] if trial["test"]])


@command(
    "cross-validate",
    DATA,
    OUTPUT,
    _option("--folds", type=int, default=5),
    _stage_option("final"),
    HYPERPARAMETER_OPTIONS,
)
def _cross_validate(spark: SparkSession, args: Args) -> None:
    """Run k-fold cross-validation grouped by player and write each row's out-of-fold prediction."""
    results = studies.cross_validate(
        _load_dataset(spark, args).rows,
        _build_settings(args, args.stage),
        args.output,
        args.folds,
    )
    _print_json(
        [
            {name: result[name] for name in ("population", "fold", "test")}
            for result in results
        ]
    )


@command(
    "study",
    DATA,
    _path("--specification", "JSON with target, group, populations and features"),
    OUTPUT,
    HYPERPARAMETER_OPTIONS,
)
def _study(spark: SparkSession, args: Args) -> None:
    """Train and test models with a custom target, group, populations and features."""
    try:
        specification = studies.StudySpec(
            **json.loads(read_text(spark, args.specification))
        )
    except (TypeError, json.JSONDecodeError) as error:
        raise SettingsError(
            f"{args.specification} is no specification: {error}"
        ) from error
    report = studies.train_study(
        _load_dataset(spark, args).rows,
        specification,
        args.output,
        **_get_overrides(args),
    )
    _print_json(
        {
            population: entry["test"]
            for population, entry in report["populations"].items()
        }
    )


@command("continue", DATA, MODELS, OUTPUT, _stage_option("baseline"), SPLIT)
def _continue(spark: SparkSession, args: Args) -> None:
    """Continue training saved models with exact full-batch updates."""
    players = _load_dataset(spark, args).rows
    updates = training.continue_training(
        players, args.models, args.output, args.stage, rule=_build_split_rule(args)
    )
    _print_json(
        {
            population: {"val_mae": [update.val_mae for update in history]}
            for population, history in updates.items()
        }
    )


@command("score", DATA, MODELS, OUTPUT, _stage_option("final"))
def _score(spark: SparkSession, args: Args) -> None:
    """Predict the rating of every record."""
    scores = inference.score(
        _load_dataset(spark, args).rows, args.models, args.output, args.stage
    )
    print("records scored:", write_table(scores, f"{args.output}/scores").count())


@command("evaluate", DATA, KEYED, MODELS, OUTPUT, _stage_option("final"), ROOT, SPLIT)
def _evaluate(spark: SparkSession, args: Args) -> None:
    """Score the held-out rows; store the predictions and the evaluation document."""
    dataset = _load_dataset(spark, args)
    report = evaluation.evaluate(
        dataset,
        args.models,
        args.output,
        args.stage,
        _build_split_rule(args),
        args.project_root,
    )
    _print_json(report["comparison"])


@command("analyse", DATA, MODELS, OUTPUT, _stage_option("baseline"), SPLIT)
def _analyse(spark: SparkSession, args: Args) -> None:
    """Write the error analysis report for the held-out rows."""
    reports = evaluation.analyse_errors(
        _load_dataset(spark, args).rows,
        args.models,
        args.output,
        args.stage,
        _build_split_rule(args),
    )
    reports["metrics"].show()


@command(
    "regenerate",
    DATA,
    KEYED,
    _path("--release", "folder with 'models' and the training record"),
    HYPERPARAMETER_OPTIONS,
    SHOW,
)
def _regenerate(spark: SparkSession, args: Args) -> int:
    """Back up, retrain, evaluate and validate a release; fail if any problem is found."""
    result = release.regenerate(
        _load_dataset(spark, args), _build_settings(args, "final"), args.release
    )
    result.comparison.show(truncate=False)
    return _report_failures(result.problems, "problems", args)


@command(
    "check",
    _path("--runs", "a run folder, or a glob of them", required=False),
    _path(
        "--reproduces",
        "folder with the training record that those runs should reproduce",
        required=False,
    ),
    _option(
        "--tolerance",
        type=float,
        default=EXACT_TOLERANCE,
        help="by how much a reproduced result may differ",
    ),
    *(
        _option(
            f"--{file_type}-file",
            default=name,
            metavar="PATH",
            help=f"within a run folder (default: {name})",
        )
        for file_type, name in RunFiles()._asdict().items()
    ),
    _path(
        "--tables",
        "instead of run folders: a folder with the tables eval_runs and predictions",
        required=False,
    ),
    OUTPUT,
    SHOW,
)
def _check(spark: SparkSession, args: Args) -> int:
    """Run all consistency checks on saved runs; fail if any problem is found."""
    if bool(args.runs) == bool(args.tables) or (args.tables and args.reproduces):
        raise SettingsError(
            "give either --runs, optionally with --reproduces, or --tables"
        )
    if args.runs:
        run_files = RunFiles(
            args.evaluation_file, args.training_file, args.predictions_file
        )
        findings = run_archive.check_run_folders(
            spark, args.runs, args.output, args.reproduces, args.tolerance, run_files
        )
    else:
        runs, predictions = (
            read_table(spark, args.tables, name)
            for name in ("eval_runs", "predictions")
        )
        findings = run_archive.check_runs(
            runs, predictions, args.output, tolerance=args.tolerance
        )
    return _report_failures(findings.problems, "problems", args)


@command(
    "register",
    _path("--release", "folder that the evaluate command wrote"),
    _option("--run-id", type=int, required=True, help="the id that the release gets"),
    _path("--tables", "folder with the tables eval_runs and predictions"),
    OUTPUT,
)
def _register(spark: SparkSession, args: Args) -> None:
    """Write the run tables with a release added, so the explorer can query it."""
    run_archive.register_release(
        spark, args.release, args.run_id, args.tables, args.output
    )


@command("admit", _path("--runs", "a run folder, or a glob of them"), SHOW)
def _admit(spark: SparkSession, args: Args) -> None:
    """Report which saved runs are eligible for display in the explorer."""
    run_archive.ExplorerData.from_folders(spark, args.runs).status.show(
        args.show, truncate=False
    )


@command(
    "export",
    _path("--requests", "Parquet table of filter requests"),
    PREDICTIONS,
    OUTPUT,
    _flag_option("--folder-per-request", "write each answer to a folder of its own"),
)
def _export(spark: SparkSession, args: Args) -> None:
    """Export the predictions matching each filter request as CSV, largest error first."""
    requests = read_parquet(spark, args.requests)
    predictions = read_parquet(spark, args.predictions)
    run_archive.export_matches(
        requests, predictions, args.output, args.folder_per_request
    )


@command(
    "filter",
    _path("--predictions", "prediction CSV files, as the evaluate command writes them"),
    OUTPUT,
    _option("--population", choices=POPULATIONS),
    _option(
        "--rating-range",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="of the actual rating",
    ),
    _option(
        "--error-range",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="of the absolute error",
    ),
    _option("--direction", choices=list(DIRECTIONS), default="all"),
    _option("--player-id"),
    SHOW,
)
def _filter(spark: SparkSession, args: Args) -> None:
    """Filter one run's predictions and write the matches as CSV, largest error first."""
    valid_predictions = filter_valid_predictions(
        read_predictions(spark, args.predictions)
    )
    ranges = args.rating_range, args.error_range
    matches = filter_predictions(
        valid_predictions, args.population, *ranges, args.direction, args.player_id
    )
    write_csv(matches, f"{args.output}/matches")
    matches.show(args.show)


@command("publish", PREDICTIONS, OUTPUT)
def _publish(spark: SparkSession, args: Args) -> None:
    """Write valid predictions as CSV and quarantine invalid ones."""
    print(
        "rows published:",
        run_archive.publish(read_parquet(spark, args.predictions), args.output).count(),
    )


@command(
    "stream",
    _option("job", choices=list(STREAMS)),
    _path("--input", "folder in which Parquet files arrive"),
    OUTPUT,
    _path("--models", "for scores: the stored models", required=False),
    _path(
        "--trials", "for trial-status: Parquet table of trial settings", required=False
    ),
    _flag_option("--follow", "keep running instead of ending when caught up"),
    _option(
        "--state-partitions",
        type=int,
        help="fixed by the first start (default: the shuffle partitions)",
    ),
    _flag_option(
        "--state-on-heap", "keep the state in memory instead of on the executors' disks"
    ),
)
def _stream(spark: SparkSession, args: Args) -> None:
    """Incrementally update a table from incoming files. A restart resumes from the last checkpoint."""
    job, schema = STREAMS[args.job]
    required_option = {"scores": "models", "trial-status": "trials"}.get(args.job)
    if required_option and not getattr(args, required_option):
        raise SettingsError(f"the job {args.job} needs --{required_option}")
    static_inputs = {}
    if required_option == "models":
        static_inputs["models"] = load_models(spark, args.models, "final")
    if required_option == "trials":
        static_inputs["trials"] = read_parquet(spark, args.trials)
    destination = Destination(
        args.output,
        args.follow,
        state_settings(args.state_partitions, not args.state_on_heap),
    )
    wait_for(
        *job(watch_folder(spark, args.input, schema), destination, **static_inputs)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchwork", description=__doc__.split("\n\n")[1]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pitchwork").setLevel(logging.INFO)
    spark = start_session()
    try:
        with staging(spark):
            return COMMANDS[args.command][0](spark, args) or 0
    except PitchworkError as error:
        print(f"pitchwork {args.command}: {error}", file=sys.stderr)
        return 2
