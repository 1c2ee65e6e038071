"""Predicting ratings with stored models."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, create_map, explode, expr, lit

from pitchwork.domain import ALL_FEATURES, TARGET
from pitchwork.errors import ModelError, require_columns
from pitchwork.functions.predictions import RESIDUAL, accuracy
from pitchwork.functions.sql import aliased_columns
from pitchwork.operators.preprocessing import FeatureState, scaled_features
from pitchwork.training.network import Network

ACTUAL_RATING = f"double({TARGET}) AS actual_overall"


@dataclass(frozen=True)
class Model:
    """A network and the preprocessing state it was trained with."""

    state: FeatureState
    network: Network

    def __post_init__(self):
        num_inputs = self.network.sizes[0]
        num_features = len(self.state.feature_names)
        if num_inputs != num_features:
            raise ModelError(
                f"the {self.state.population} network takes {num_inputs} inputs but has {num_features} features"
            )


Models = Mapping[str, Model]


def prediction(models: Models) -> Column:
    """Return a double-precision column of ratings, predicted by the model for each row's population.

    Imputation and scaling run in the JVM. Only the preprocessed feature vectors are sent to NumPy, as Arrow batches,
    for matrix multiplication. The weights have a fixed size and are serialised in the task closure.
    """
    networks = {population: model.network for population, model in models.items()}

    def predict_rating(populations: pa.Array, features: pa.Array) -> pa.Array:
        ratings = np.full(len(populations), np.nan)
        for population, network in networks.items():
            mask = pc.equal(populations, population)
            values = features.filter(mask).flatten().to_numpy(zero_copy_only=False)
            ratings[mask.to_numpy(zero_copy_only=False)] = network.predict(
                values.reshape(-1, network.sizes[0])
            )
        if not np.isfinite(ratings).all():
            raise ValueError(
                "a prediction is not finite: a feature or weight overflows, or a model is missing"
            )
        return pa.array(ratings)

    features_expr = scaled_features(
        {population: model.state for population, model in models.items()}
    )
    return arrow_udf(predict_rating, "double")("population", expr(features_expr))


def with_errors(records: DataFrame, models: Models) -> DataFrame:
    """Score labelled records, adding ``actual_overall``, ``predicted_overall``, ``error`` and ``absolute_error``."""
    require_columns(records, [TARGET, *ALL_FEATURES])
    scored_df = records.select(
        "*", expr(ACTUAL_RATING), prediction(models).alias("predicted_overall")
    )
    return scored_df.select(
        "*", *aliased_columns(error=RESIDUAL, absolute_error=f"abs({RESIDUAL})")
    )


def compare_predictors(
    records: DataFrame, predictors: Mapping[str, Column], name_column: str, *keys: str
) -> DataFrame:
    """Compute accuracy metrics for several predictors in a single scan, with predictor names in ``name_column``."""
    prediction_map = create_map(
        *(
            col
            for name, predictor in predictors.items()
            for col in (lit(name), predictor)
        )
    )
    return (
        records.select(
            "population",
            *keys,
            expr(ACTUAL_RATING),
            explode(prediction_map).alias(name_column, "predicted_overall"),
        )
        .groupBy("population", name_column, *keys)
        .agg(
            *aliased_columns(
                samples="count(*)", loss=f"avg({RESIDUAL} * {RESIDUAL})", **accuracy()
            )
        )
    )


def compare_stages(records: DataFrame, stages: Mapping[str, Models]) -> DataFrame:
    """Evaluate each stage on the validation split and flag the lowest MAE as ``preferred``, breaking ties by name."""
    predictors = {stage: prediction(models) for stage, models in stages.items()}
    metrics_df = compare_predictors(
        records.filter("split = 'val'"), predictors, "stage"
    )
    preferred_expr = "row_number() OVER (PARTITION BY population ORDER BY mae, stage) = 1 AS preferred"
    return metrics_df.withColumnRenamed("loss", "val_loss").selectExpr(
        "*", preferred_expr
    )
