"""Experimental models: studies with a user-defined target, group and features, and cross-validation."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index

from pitchwork.domain import (
    ALL_FEATURES,
    FEATURES,
    FOOT,
    GROUP,
    PREDICTION_COLUMNS,
    SPLITS,
    TARGET,
    TARGET_RANGE,
)
from pitchwork.errors import (
    DataError,
    SettingsError,
    require_columns,
    require_integer,
    require_numeric,
)
from pitchwork.functions.numeric import is_infinite, is_missing
from pitchwork.functions.players import UNEXPECTED_FOOT
from pitchwork.functions.predictions import accuracy
from pitchwork.functions.sql import (
    any_of,
    case_when,
    first_match,
    literal,
    aliased_columns,
    quoted,
)
from pitchwork.jobs.preparation import require_model_columns
from pitchwork.jobs.training import get_populations, build_trial_record
from pitchwork.operators.documents import SCORES, select_fields
from pitchwork.operators.error_analysis import regression_metrics
from pitchwork.operators.populations import filter_usable_records
from pitchwork.operators.preprocessing import (
    ScalerState,
    fit_state_table,
    build_model_inputs,
    states_from_table,
)
from pitchwork.operators.scoring import Model, prediction, with_errors
from pitchwork.operators.splitting import SplitRule, exact_split, with_folds
from pitchwork.sources.files import read_text, write_document
from pitchwork.sources.tables import stage_table, staging, write_table
from pitchwork.training.blocks import Blocks, SplitSizes, compute_split_stats
from pitchwork.training.network import Network
from pitchwork.training.settings import CustomSettings, Settings
from pitchwork.training.trainer import Trial, train

log = logging.getLogger(__name__)

MODELS_DOCUMENT = "models.json"


@dataclass(frozen=True)
class StudySpec:
    """The target, populations and features of a study.

    ``populations`` maps each name to a SQL predicate, and a row is assigned to the first match. ``features`` lists
    each population's inputs: numeric columns, or the preferred foot. A ``group`` never spans splits. Rows are dropped
    if their target is outside ``target_range``, or if the SQL expression ``fault`` returns a rejection reason.
    """

    target: str
    group: str
    populations: Mapping[str, str]
    features: Mapping[str, Sequence[str]]
    target_range: Sequence[float] = TARGET_RANGE
    fault: str = "NULL"

    def __post_init__(self):
        if not self.populations or set(self.populations) != set(self.features):
            raise SettingsError(
                "give one or more populations, and a list of features for each"
            )
        for population, names in self.features.items():
            if not 0 < len(names) == len(set(names)) or {self.target, self.group} & set(
                names
            ):
                raise SettingsError(
                    f"{population} needs different features, none of them the target or the group"
                )

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for names in self.features.values() for name in names)
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``population`` and rejection ``reason`` (null for usable rows)."""
        require_columns(rows, [self.target, self.group, *self.columns])
        numeric_columns = [
            self.target,
            *(name for name in self.columns if name != FOOT),
        ]
        require_numeric(rows, numeric_columns)
        low, high = map(literal, self.target_range)
        reject_conditions = {
            "no_population": "population IS NULL",
            "missing_group": f"{quoted(self.group)} IS NULL",
            "missing_target": is_missing(quoted(self.target)),
            "target_out_of_range": f"{quoted(self.target)} NOT BETWEEN {low} AND {high}",
            "unexpected_foot": UNEXPECTED_FOOT if FOOT in self.columns else "false",
            "infinite_feature": any_of(
                is_infinite(quoted(name)) for name in numeric_columns
            ),
        }
        labelled = rows.withColumn("population", expr(first_match(self.populations)))
        return labelled.withColumn(
            "reason", expr(f"coalesce({self.fault}, {first_match(reject_conditions)})")
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Return the usable rows with their ``population`` and ``split``."""
        usable = self.label(rows).filter("reason IS NULL")
        return exact_split(usable, SplitRule(group=self.group)).apply(usable)


class FitResult(NamedTuple):
    """The trial and best model for each population, plus the sizes of all splits."""

    trials: dict[str, Trial]
    models: dict[str, Model]
    sizes: SplitSizes


def train_study(
    rows: DataFrame, specification: StudySpec, output_dir: str, **overrides
) -> dict:
    """Split and preprocess the rows, then train and test one network per population.

    ``overrides`` replace default settings. Writes and returns ``models.json``: the specification, dropped row counts,
    and each population's results, preprocessing state and weights.
    """
    settings = [
        CustomSettings(population, population, features=tuple(names), **overrides)
        for population, names in specification.features.items()
    ]
    dropped_counts = dict(
        specification.label(rows)
        .filter("reason IS NOT NULL")
        .groupBy("reason")
        .count()
        .collect()
    )
    log.info("rows left out: %s", dropped_counts)
    with staging(rows.sparkSession):
        records = specification.split(rows)
        target = quoted(specification.target)
        fit = _fit_models(
            records,
            settings,
            target,
            lambda: fit_state_table(records, specification.features),
        )
        results = _summarise_results(
            fit, _score_test_rows(records, fit.models, specification.target)
        )
    populations = {
        population: {
            **results[population],
            "preprocessing": asdict(model.state),
            "weights": model.network.to_lists(),
        }
        for population, model in fit.models.items()
    }
    document = {
        "specification": asdict(specification),
        "left_out": dropped_counts,
        "populations": populations,
    }
    write_document(rows.sparkSession, f"{output_dir}/{MODELS_DOCUMENT}", document)
    return document


def load_study(spark: SparkSession, folder: str) -> tuple[StudySpec, dict[str, Model]]:
    """Load the specification and models that :func:`train_study` wrote to ``folder``."""
    document = json.loads(read_text(spark, f"{folder}/{MODELS_DOCUMENT}"))
    models = {
        population: Model(
            ScalerState(**entry["preprocessing"]), Network.from_lists(entry["weights"])
        )
        for population, entry in document["populations"].items()
    }
    return StudySpec(**document["specification"]), models


def evaluate_study(rows: DataFrame, folder: str) -> DataFrame:
    """Compute test metrics for each stored model using the study's target, group and populations."""
    specification, models = load_study(rows.sparkSession, folder)
    return regression_metrics(
        _score_test_rows(specification.split(rows), models, specification.target),
        ["population"],
    )


def cross_validate(
    players: DataFrame, settings: Sequence[Settings], output_dir: str, folds: int = 5
) -> list[dict]:
    """Run k-fold cross-validation grouped by player and return one result per population and fold.

    Each trial tests on one fold, validates on the next and trains on the rest. Trials fit their own preprocessing and
    train from scratch, but share the same passes over the data. The ``held_out_predictions`` table gets one prediction
    for each usable row, with its fold.
    """
    require_integer("folds", folds, minimum=3)
    require_model_columns(players)
    usable = filter_usable_records(players).filter(
        col("population").isin(get_populations(settings))
    )
    trial_specs = {
        f"{config.population}#{fold}": (config, fold)
        for config in settings
        for fold in range(1, folds + 1)
    }
    trial_settings = [
        CustomSettings(
            **asdict(config) | {"population": name, "experiment_name": name},
            features=FEATURES[config.population],
        )
        for name, (config, _) in trial_specs.items()
    ]
    split_expr = first_match(
        {"test": "fold = turn", "val": f"fold = turn % {folds} + 1"}, otherwise="train"
    )
    fold_ids = range(1, folds + 1)
    train_iterations = {
        fold: [i for i in fold_ids if fold not in (i, i % folds + 1)]
        for fold in fold_ids
    }
    trial_name = expr("population || '#' || turn")
    with staging(players.sparkSession):
        fold_records = stage_table(
            with_folds(usable.select("population", GROUP, TARGET, *ALL_FEATURES), folds)
        )

        def build_state_table() -> DataFrame:
            return fit_state_table(fold_records, turns=train_iterations).withColumn(
                "population", trial_name
            )

        exploded = fold_records.selectExpr(
            "*", f"explode(sequence(1, {folds})) AS turn"
        )
        records = exploded.withColumns(
            {"split": expr(split_expr), "population": trial_name}
        )
        fit = _fit_models(records, trial_settings, TARGET, build_state_table)
        scored = with_errors(records.filter("split = 'test'"), fit.models).select(
            *PREDICTION_COLUMNS, "fold"
        )
        predictions = scored.withColumn(
            "population", substring_index("population", "#", 1)
        )
        saved_predictions = write_table(
            predictions, f"{output_dir}/held_out_predictions"
        )
    results = _summarise_results(
        fit,
        saved_predictions.withColumn("population", expr("population || '#' || fold")),
    )
    return [
        {**results[name], "population": config.population, "fold": fold}
        for name, (config, fold) in trial_specs.items()
    ]


def _fit_models(
    records: DataFrame,
    settings: Sequence[CustomSettings],
    target: str,
    build_state_table: Callable[[], DataFrame],
) -> FitResult:
    features = {config.population: config.features for config in settings}
    sizes = compute_split_stats(records, target)
    if empty_splits := [
        f"{name} {split}"
        for name in features
        for split in SPLITS
        if (name, split) not in sizes
    ]:
        raise DataError(
            f"too few groups; these splits are empty: {', '.join(empty_splits)}"
        )
    states = states_from_table(build_state_table(), features, ScalerState)
    with Blocks(build_model_inputs(records, states, target=target), sizes) as blocks:
        trials = {config.population: Trial.start(config, blocks) for config in settings}
        train(blocks, list(trials.values()))
    return FitResult(
        trials,
        {
            name: Model(states[name], trial.best_network)
            for name, trial in trials.items()
        },
        sizes,
    )


def _score_test_rows(
    records: DataFrame, models: Mapping[str, Model], target: str
) -> DataFrame:
    actual = aliased_columns(actual_overall=f"double({quoted(target)})")
    return records.filter("split = 'test'").select(
        "population", *actual, prediction(models).alias("predicted_overall")
    )


def _summarise_results(fit: FitResult, scored: DataFrame) -> dict[str, dict]:
    """Return each trial's training summary and test metrics, with the baseline MAE of predicting the train mean."""
    train_mean = case_when(
        "population",
        {name: literal(fit.sizes[name, "train"].target_mean) for name in fit.trials},
    )
    aggregations = aliased_columns(
        mean_predictor_mae=f"avg(abs(actual_overall - {train_mean}))", **accuracy()
    )
    return {
        row.population: {
            "configuration": asdict(fit.trials[row.population].settings),
            "split_sizes": {
                f"{split}_size": fit.sizes[row.population, split].rows
                for split in SPLITS
            },
            **build_trial_record(fit.trials[row.population]),
            "mean_predictor_mae": row.mean_predictor_mae,
            "test": select_fields(row, *SCORES),
        }
        for row in scored.groupBy("population").agg(*aggregations).collect()
    }
