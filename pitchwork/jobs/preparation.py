"""Data preparation shared by all training and evaluation jobs: convert raw records into model-ready splits."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchwork.domain import ALL_FEATURES, GROUP, RECORD_KEY, TARGET
from pitchwork.errors import DataError, require_columns, require_numeric
from pitchwork.functions.players import TRAINING_REJECT_REASON
from pitchwork.functions.sql import aliased_columns, is_in
from pitchwork.jobs.ingestion import Dataset
from pitchwork.operators.populations import (
    get_invalid_records,
    filter_usable_records,
    with_population,
)
from pitchwork.operators.preprocessing import (
    ScalerStates,
    fit_state_table,
    build_model_inputs,
    states_from_table,
)
from pitchwork.operators.splitting import SplitAssignment, SplitRule, exact_split
from pitchwork.operators.validation import validation_report
from pitchwork.session import run_concurrently
from pitchwork.sources.files import write_document
from pitchwork.sources.models import write_states
from pitchwork.sources.run_folders import QUARANTINE_FOLDER
from pitchwork.sources.tables import write_table
from pitchwork.training.blocks import Blocks, SplitSizes, compute_split_stats

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedData:
    """Usable records with their population and split, the split sizes, and scaler states fitted on the train split."""

    records: DataFrame
    rule: SplitRule
    sizes: SplitSizes
    states: ScalerStates

    def blocks(self, shards: int | None = None) -> Blocks:
        return Blocks(build_model_inputs(self.records, self.states), self.sizes, shards)

    def rows(self, population: str, split: str) -> int:
        return self.sizes[population, split].rows


def require_model_columns(players: DataFrame, *extra_columns: str) -> None:
    require_columns(players, [GROUP, TARGET, *ALL_FEATURES, *extra_columns])
    require_numeric(players, [TARGET])


def prepare(
    players: DataFrame,
    populations: Iterable[str] = (),
    rule: SplitRule = SplitRule(),
    saved_states: ScalerStates | None = None,
) -> PreparedData:
    """Split the records and fit preprocessing for populations missing from ``saved_states``.

    If ``populations`` is given, only those are prepared and each must have data. An empty split raises an error.
    """
    require_model_columns(players)
    populations, saved_states = sorted(set(populations)), dict(saved_states or {})
    usable = filter_usable_records(players)
    if populations:
        usable = usable.filter(is_in("population", populations))
    assignment = exact_split(usable, rule)
    assignment.require_filled(populations)
    records = assignment.apply(usable)
    all_saved = all(population in saved_states for population, _ in assignment.groups)
    sizes, fitted_states = run_concurrently(
        players.sparkSession,
        lambda: compute_split_stats(records),
        lambda: {} if all_saved else states_from_table(fit_state_table(records)),
    )
    return PreparedData(records, rule, sizes, fitted_states | saved_states)


def quarantine_invalid_rows(
    players: DataFrame, output_dir: str, strict: bool = False
) -> dict:
    """Write invalid rows to ``quarantine`` with the reason, and return row counts by population and by reason.

    Rows with a missing target are expected, so they are only counted. With ``strict``, any other invalid row raises.
    """
    require_model_columns(players)
    grouped_counts = (
        with_population(players)
        .groupBy("population", *aliased_columns(reason=TRAINING_REJECT_REASON))
        .count()
    )
    counts: dict = {"population_rows": {}, "dropped_rows": {"missing_target": 0}}
    for population, reason, row_count in sorted(grouped_counts.collect(), key=str):
        counts["population_rows"][population] = (
            counts["population_rows"].get(population, 0) + row_count
        )
        if reason:
            counts["dropped_rows"][reason] = (
                counts["dropped_rows"].get(reason, 0) + row_count
            )
    if strict and len(counts["dropped_rows"]) > 1:
        raise DataError(f"the data set has unusable rows: {counts['dropped_rows']}")
    log.info("rows left out: %s", counts["dropped_rows"])
    rejected = get_invalid_records(players, TRAINING_REJECT_REASON).filter(
        "reason != 'missing_target'"
    )
    write_table(rejected, f"{output_dir}/{QUARANTINE_FOLDER}")
    return counts


def validate_and_quarantine(
    dataset: Dataset, output_dir: str, strict: bool = False
) -> dict:
    """Validate a dataset, quarantine its invalid rows, and return a summary for result documents."""
    report, counts = run_concurrently(
        dataset.spark,
        lambda: validation_report(dataset.rows, dataset.identity, strict),
        lambda: quarantine_invalid_rows(dataset.rows, output_dir, strict),
    )
    return {"rows": report["rows"], **counts, "validation": report}


def fit_state(
    players: DataFrame, output_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Fit preprocessing for every population with usable rows, then write and return the ``state`` table."""
    require_model_columns(players)
    usable = filter_usable_records(players)
    assignment = exact_split(usable, rule)
    states = states_from_table(fit_state_table(assignment.apply(usable)))
    if unfitted := sorted(
        {population for population, _ in assignment.groups} - set(states)
    ):
        raise DataError(
            f"features without any train value: all of {', '.join(unfitted)}"
        )
    return write_states(players.sparkSession, f"{output_dir}/state", states)


def preprocess(
    players: DataFrame,
    output_dir: str,
    rule: SplitRule = SplitRule(),
    strict: bool = False,
) -> DataFrame:
    """Write model-ready ``splits``, the fitted ``state``, the ``quarantine`` and ``report.json``; return the splits."""
    spark = players.sparkSession
    require_model_columns(players, *RECORD_KEY)
    usable = filter_usable_records(players)

    def split_and_fit() -> tuple[SplitAssignment, ScalerStates]:
        assignment = exact_split(usable, rule)
        assignment.require_filled()
        return assignment, states_from_table(fit_state_table(assignment.apply(usable)))

    counts, (assignment, states) = run_concurrently(
        spark,
        lambda: quarantine_invalid_rows(players, output_dir, strict),
        split_and_fit,
    )
    model_inputs = build_model_inputs(assignment.apply(usable), states, *RECORD_KEY)
    splits, _ = run_concurrently(
        spark,
        lambda: write_table(
            model_inputs, f"{output_dir}/splits", ["population", "split"]
        ),
        lambda: write_states(spark, f"{output_dir}/state", states),
    )
    counts["splits"] = [
        {
            "population": population,
            "split": split,
            "rows": assignment.rows[population, split],
            "players": group_count,
        }
        for (population, split), group_count in sorted(assignment.groups.items())
    ]
    write_document(spark, f"{output_dir}/report.json", counts)
    return splits
