"""Jobs that tune hyperparameters on the validation split and evaluate simple baseline models."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchwork.domain import POPULATIONS, TARGET
from pitchwork.errors import SettingsError
from pitchwork.functions.sql import case_when, literal, without_codegen
from pitchwork.jobs.ingestion import Dataset
from pitchwork.jobs.preparation import prepare, validate_and_quarantine
from pitchwork.jobs.training import (
    get_populations,
    score_test_rows,
    build_training_record,
    build_trial_record,
)
from pitchwork.operators.preprocessing import build_model_inputs
from pitchwork.operators.scoring import compare_predictors
from pitchwork.operators.splitting import SplitRule
from pitchwork.session import run_concurrently
from pitchwork.sources.checkpoints import Checkpoint, CheckpointWriter
from pitchwork.sources.files import write_document
from pitchwork.sources.run_folders import TRAINING_RECORD
from pitchwork.training.linear import fit_least_squares
from pitchwork.training.search import (
    EPOCH_CAPS,
    BatchSearch,
    Candidates,
    DurationSearch,
    RateSearch,
    select_best_candidate,
)
from pitchwork.training.settings import Settings, baseline_settings
from pitchwork.training.trainer import Trial, train


def run_search(
    players: DataFrame,
    search: RateSearch | BatchSearch,
    base_settings: Sequence[Settings],
    output_dir: str,
    rule: SplitRule = SplitRule(),
) -> dict:
    """Run a hyperparameter search from each population's base settings; write and return ``search.json``.

    The report lists every trial. All trials share the same split and preprocessing. The test split is scored only
    once, for the best trial, after model selection.
    """
    start_time = time.perf_counter()
    prepared = prepare(players, get_populations(base_settings), rule)
    with prepared.blocks() as blocks:
        search_results = search.run(blocks, base_settings)
    test_metrics = score_test_rows(
        prepared,
        [
            select_best_candidate(candidates).trial
            for candidates in search_results.values()
        ],
    )
    trials = _build_trial_entries(search_results, test_metrics)
    record = {
        "search": asdict(search),
        "trials": trials,
        "runtime_seconds": time.perf_counter() - start_time,
    }
    write_document(players.sparkSession, f"{output_dir}/search.json", record)
    return record


def _build_trial_entries(
    tried: Candidates, test_metrics: Mapping[str, dict]
) -> list[dict]:
    return [
        {
            "trial_index": candidate.trial_index,
            "stage": candidate.stage,
            "configuration": asdict(candidate.trial.settings),
            **build_trial_record(candidate.trial),
            "selected": candidate is select_best_candidate(candidates),
            "test": (
                test_metrics.get(population)
                if candidate is select_best_candidate(candidates)
                else None
            ),
        }
        for population, candidates in tried.items()
        for candidate in candidates
    ]


def tune_and_train(
    dataset: Dataset,
    models_dir: str,
    output_dir: str,
    learning_rates: RateSearch = RateSearch(),
    batches: BatchSearch = BatchSearch(),
    durations: DurationSearch = DurationSearch(),
    rule: SplitRule = SplitRule(),
    project_root: str = ".",
) -> dict:
    """Tune the learning rate, batch size and epoch limit in order, starting each search from the previous best settings.

    The best trials of the last search are saved and tested as the final models, with a training record in the same
    format as ``train_models``. Writes and returns ``tuning.json``, which lists every trial.
    """
    spark = dataset.spark
    start_time = time.perf_counter()
    searches = {
        "learning_rate": learning_rates,
        "batch_size": batches,
        "duration": durations,
    }
    validation_summary, prepared = run_concurrently(
        spark,
        lambda: validate_and_quarantine(dataset, output_dir),
        lambda: prepare(dataset.rows, POPULATIONS, rule),
    )
    base_settings = baseline_settings()
    search_results = {}
    with prepared.blocks() as blocks:
        for name, search in searches.items():
            search_results[name] = search.run(blocks, base_settings)
            base_settings = [
                select_best_candidate(candidates).trial.settings
                for candidates in search_results[name].values()
            ]

    checkpoints = []
    with CheckpointWriter(spark, models_dir) as writer:
        for population, candidates in search_results["duration"].items():
            best_trial = select_best_candidate(candidates).trial
            final_trial = replace(
                best_trial,
                settings=replace(
                    best_trial.settings, experiment_name=f"{population}_final"
                ),
            )
            checkpoints.append(
                Checkpoint(
                    final_trial,
                    prepared.states[population],
                    rule,
                    blocks.shards[population, "train"],
                )
            )
            writer.save(checkpoints[-1])
    record = build_training_record(
        dataset, validation_summary, prepared, checkpoints, models_dir, project_root
    )
    runtime = {"runtime_seconds": time.perf_counter() - start_time}
    write_document(spark, f"{output_dir}/{TRAINING_RECORD}", record | runtime)

    test_metrics = {
        "duration": {
            population: record[population]["test"] for population in POPULATIONS
        }
    }
    trials = [
        {"search": name} | entry
        for name in search_results
        for entry in _build_trial_entries(
            search_results[name], test_metrics.get(name, {})
        )
    ]
    report = {
        "searches": {name: asdict(search) for name, search in searches.items()},
        "trials": trials,
        **runtime,
    }
    write_document(spark, f"{output_dir}/tuning.json", report)
    return report


def compare_epoch_limits(
    players: DataFrame,
    base_settings: Sequence[Settings],
    output_dir: str,
    caps: Sequence[int] = EPOCH_CAPS,
    rule: SplitRule = SplitRule(),
) -> dict:
    """Train and test each population under several epoch caps; write and return ``durations.json``.

    Training is repeatable, so a longer run starts with the shorter one. It goes on from there instead of redoing it.
    """
    if not caps:
        raise SettingsError("give at least one epoch cap")
    start_time = time.perf_counter()
    settings_per_cap = [
        [replace(base, epochs=cap) for base in base_settings]
        for cap in sorted(set(caps))
    ]
    prepared = prepare(players, get_populations(base_settings), rule)
    results = []
    with prepared.blocks() as blocks:
        trials = [Trial.start(base, blocks) for base in base_settings]
        for cap_settings in settings_per_cap:
            trials = [
                replace(trial, settings=settings)
                for trial, settings in zip(trials, cap_settings)
            ]
            train(blocks, trials)
            test_metrics = score_test_rows(prepared, trials)
            results += [
                {
                    "configuration": asdict(settings),
                    **build_trial_record(trial),
                    "test": test_metrics[settings.population],
                }
                for trial, settings in zip(trials, cap_settings)
            ]
    record = {"trials": results, "runtime_seconds": time.perf_counter() - start_time}
    write_document(players.sparkSession, f"{output_dir}/durations.json", record)
    return record


def evaluate_simple_baselines(
    players: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Return validation and test metrics for the training-mean and least-squares baselines.

    The least-squares model uses the same features as the networks.
    """
    prepared = prepare(players, rule=rule)
    linear_fits = fit_least_squares(
        build_model_inputs(prepared.records.filter("split = 'train'"), prepared.states)
    )
    mean_exprs, linear_exprs = {}, {}
    for population, (intercept, coefficients, _) in linear_fits.items():
        mean_exprs[population] = literal(
            prepared.sizes[population, "train"].target_mean
        )
        terms = (
            f"{literal(coefficient)} * features[{index}]"
            for index, coefficient in enumerate(coefficients)
        )
        linear_exprs[population] = " + ".join([literal(intercept), *terms])
    held_out = build_model_inputs(
        prepared.records.filter("split != 'train'"), prepared.states, TARGET
    )
    predictors = {
        "mean": expr(case_when("population", mean_exprs)),
        "linear": expr(case_when(without_codegen("population"), linear_exprs)),
    }
    return compare_predictors(held_out, predictors, "model", "split").drop("loss")
