"""Compute permutation feature importance: the increase in model error when a feature is permuted across records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchwork.domain import RECORD_KEY, TARGET
from pitchwork.functions.sql import aliased_columns
from pitchwork.operators.preprocessing import scaled_features
from pitchwork.operators.ranking import with_running_totals
from pitchwork.operators.scoring import Model, Models

_SUMS_SCHEMA = (
    "population string, feature string, samples long, base double, growth double"
)


def permutation_importance(
    records: DataFrame, models: Models, seed: int = 42
) -> DataFrame:
    """Compute the baseline and permuted MAE on labelled ``records`` for each population and feature.

    Each population is sorted by a seeded hash of the record key, and each record takes the next one's value (a cyclic
    shift), so one sort and one join cover all features. Duplicates sort together and are collapsed into one weighted row.
    """
    digest = f"md5(concat_ws(':', {seed}, {', '.join(RECORD_KEY)}))"
    features = scaled_features(
        {population: model.state for population, model in models.items()}
    )
    rows = records.select(
        "population",
        *aliased_columns(digest=digest, features=features, target=f"double({TARGET})"),
    )
    deduplicated = rows.groupBy(*rows.columns).agg(
        *aliased_columns(copies="count(*)", places="1L")
    )
    ranked = with_running_totals(
        deduplicated, ["population"], ["digest", "features", "target"], "places"
    )
    shifted = ranked.select(
        "population",
        *aliased_columns(
            places_before="pmod(places_before - 1, places_total)", donor="features"
        ),
    )
    paired = ranked.join(shifted, ["population", "places_before"])

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for population in pc.unique(batch["population"]).to_pylist():
                yield _error_sums(
                    batch.filter(pc.equal(batch["population"], population)),
                    models[population],
                )

    partial_sums = paired.select(
        "population", "features", "donor", "target", "copies"
    ).mapInArrow(sum_errors, _SUMS_SCHEMA)
    return partial_sums.groupBy("population", "feature").agg(
        *aliased_columns(
            samples="sum(samples)",
            base_mae="sum(base) / sum(samples)",
            shuffled_mae="(sum(base) + sum(growth)) / sum(samples)",
            mae_ratio="try_divide(sum(base) + sum(growth), sum(base))",
        )
    )


def _error_sums(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    """Sum the baseline error and its increase per feature. The shift changes only the last of a record's duplicates."""
    features, shifted_features = (
        batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
        for name in ("features", "donor")
    )
    targets = batch["target"].to_numpy()
    weights = batch["copies"].to_numpy()
    baseline_errors = np.abs(model.network.predict(features) - targets)
    rows = []
    for index, feature_name in enumerate(model.state.feature_names):
        permuted = features.copy()
        permuted[:, index] = shifted_features[:, index]
        error_deltas = (
            np.abs(model.network.predict(permuted) - targets) - baseline_errors
        )
        totals = {
            "samples": weights.sum(),
            "base": baseline_errors @ weights,
            "growth": error_deltas.sum(),
        }
        rows.append(
            {"population": model.state.population, "feature": feature_name, **totals}
        )
    return pa.RecordBatch.from_pylist(rows)
