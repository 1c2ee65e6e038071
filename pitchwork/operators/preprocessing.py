"""Imputation, encoding and scaling: fitted on training rows only, then applied as a plain projection."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchwork.domain import (
    FEATURES,
    FOOT,
    NUMERIC_FEATURES,
    RECORD_KEY,
    STATE_VERSION,
    TARGET,
)
from pitchwork.errors import DataError, ModelError
from pitchwork.functions.numeric import is_finite
from pitchwork.functions.players import feature_name, feature_value
from pitchwork.functions.sql import (
    all_of,
    array_of,
    case_when,
    literal,
    aliased_columns,
    without_codegen,
)
from pitchwork.operators.populations import filter_scorable_records
from pitchwork.operators.statistics import (
    FoldIterations,
    unpivot_features,
    summarise_features,
)


@dataclass(frozen=True)
class ScalerState:
    """Fitted preprocessing parameters for one population: a fill value, mean and scale per feature."""

    population: str
    feature_names: list[str]
    fills: list[float]
    means: list[float]
    scales: list[float]
    schema_version: int = STATE_VERSION

    def __post_init__(self):
        if self.schema_version != STATE_VERSION:
            raise ModelError(
                f"preprocessing state has schema version {self.schema_version}, not {STATE_VERSION}"
            )
        for values in (self.fills, self.means, self.scales):
            all_finite = all(
                value is not None and math.isfinite(value) for value in values
            )
            if len(values) != len(self.feature_names) or not all_finite:
                raise ModelError(
                    f"{self.population} state needs one finite fill, mean and scale per feature"
                )
        if min(self.scales) <= 0:
            raise ModelError(
                f"{self.population} state has a scale that is not positive"
            )

    def scaled(self, precision: str = "double") -> str:
        """Return a SQL expression for the array of imputed and scaled features, in ``feature_names`` order."""
        return array_of(
            f"{precision}((coalesce({feature_value(name)}, {literal(fill)}) - {literal(mean)}) / {literal(scale)})"
            for name, fill, mean, scale in zip(
                self.feature_names, self.fills, self.means, self.scales
            )
        )


@dataclass(frozen=True)
class FeatureState(ScalerState):
    """Preprocessing state of a rating model. Its features must exactly match those of its population."""

    def __post_init__(self):
        if self.population not in FEATURES:
            raise ModelError(
                f"preprocessing state is for the unknown population {self.population!r}"
            )
        expected = FEATURES[self.population]
        if sorted(self.feature_names) != sorted(expected):
            missing = [name for name in expected if name not in self.feature_names]
            extra = [
                name
                for name in self.feature_names
                if name not in expected or self.feature_names.count(name) > 1
            ]
            raise ModelError(
                f"wrong {self.population} features: missing {missing}, extra {extra}"
            )
        super().__post_init__()


ScalerStates = Mapping[str, ScalerState]
FeatureLists = Mapping[str, Sequence[str]]


def scaled_features(states: ScalerStates, precision: str = "double") -> str:
    """Return a SQL expression that scales each row's features with its population's state, cast to ``precision``."""
    array_exprs = {
        population: state.scaled(precision) for population, state in states.items()
    }
    return case_when(
        without_codegen("population"),
        array_exprs,
        otherwise=f"cast(NULL AS array<{precision}>)",
    )


def fit_state_table(
    records: DataFrame,
    features: FeatureLists = FEATURES,
    turns: FoldIterations | None = None,
) -> DataFrame:
    """Compute the fill value, mean and scale per population and feature from the train split of ``records``.

    Mean and scale describe the column after imputation. They are derived from the non-missing values' statistics
    and the missing count, so one pass is enough. The foot feature is encoded as 0/1, so the floor of its median is
    its mode, with ties resolved to 0.

    For cross-validation, records may have a ``fold`` instead of a split. ``turns`` then gives the iterations that
    train on each fold, and each iteration (``turn``) is fitted on its own training folds only.
    """
    train_df, keys = (
        (records.filter("split = 'train'"), [])
        if turns is None
        else (records, ["turn"])
    )
    stats_df = summarise_features(train_df, features, turns)
    fill_stats_df = stats_df.select(
        "*",
        *aliased_columns(
            fill=f"if(feature = '{FOOT}', double(floor(median_value)), median_value)",
            gap_share="missing_count / (missing_count + infinite_count + finite_count)",
        ),
    )
    delta = "(fill - mean_value)"
    variance = f"(1 - gap_share) * (try_divide(squared_deviations, finite_count) + gap_share * {delta} * {delta})"
    return fill_stats_df.select(
        "population",
        *keys,
        "feature",
        *aliased_columns(
            feature_index="position + 1",
            fill="fill",
            mean=f"mean_value + gap_share * {delta}",
            scale=f"if(min_value = max_value, 1D, sqrt({variance}))",
            schema_version=literal(STATE_VERSION),
        ),
    )


def states_from_table(
    table: DataFrame,
    features: FeatureLists = FEATURES,
    kind: type[ScalerState] = FeatureState,
) -> dict:
    """Load the preprocessing states from a table with one row per population and feature."""
    max_rows = sum(map(len, features.values()))
    rows = table.orderBy("population", "feature_index").take(max_rows + 1)
    if len(rows) > max_rows:
        raise ModelError(f"a preprocessing state table has at most {max_rows} rows")
    if unsupported_versions := {row.schema_version for row in rows} - {STATE_VERSION}:
        raise ModelError(
            f"preprocessing state has schema version {unsupported_versions.pop()}, not {STATE_VERSION}"
        )
    if unfitted_features := [
        f"{row.population}.{row.feature}" for row in rows if row.fill is None
    ]:
        raise DataError(
            f"features without any train value: {', '.join(unfitted_features)}"
        )
    states = {}
    for population in dict.fromkeys(row.population for row in rows):
        columns = zip(
            *(
                (row.feature, row.fill, row.mean, row.scale)
                for row in rows
                if row.population == population
            )
        )
        states[population] = kind(population, *map(list, columns))
    return states


def _with_features(
    df: DataFrame, states: ScalerStates, *kept: str, **extra_exprs: str
) -> DataFrame:
    """Select ``kept``, single-precision ``features`` and ``extra_exprs``. A non-finite feature fails the query."""
    scaled_df = df.select(
        *kept,
        *aliased_columns(features=scaled_features(states, "float"), **extra_exprs),
    )
    all_finite = all_of(
        is_finite(f"{func}(features)") for func in ("array_min", "array_max")
    )
    return scaled_df.withColumn(
        "features",
        expr(f"if({all_finite}, features, raise_error('a feature is not finite'))"),
    )


def build_model_inputs(
    records: DataFrame, states: ScalerStates, *kept: str, target: str = TARGET
) -> DataFrame:
    """Convert records with a ``split`` column to network inputs: single-precision ``features`` and ``target``."""
    return _with_features(
        records, states, "population", "split", *kept, target=f"float({target})"
    )


def apply_preprocessing(players: DataFrame, states: ScalerStates) -> DataFrame:
    """Return the scaled features and imputed value count of each scorable record, without refitting."""
    null_count_exprs = {
        population: " + ".join(
            f"int({feature_value(name)} IS NULL)" for name in state.feature_names
        )
        for population, state in states.items()
    }
    records = filter_scorable_records(players)
    return _with_features(
        records,
        states,
        "population",
        *RECORD_KEY,
        filled_count=case_when("population", null_count_exprs),
    )


def approximate_fill_values(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the training medians with a relative rank error of ``1 / accuracy``. Only sketches are shuffled."""
    values_df = unpivot_features(records.filter("split = 'train'"), NUMERIC_FEATURES)
    stats_df = values_df.groupBy("population", "position").agg(
        *aliased_columns(
            present_count="count(value)",
            missing_count="count(*) - count(value)",
            approx_fill=f"percentile_approx(value, 0.5, {accuracy})",
        )
    )
    feature_expr = f"{feature_name(NUMERIC_FEATURES)} AS feature"
    return stats_df.selectExpr(
        "population", feature_expr, "present_count", "missing_count", "approx_fill"
    )
