"""Analyze the magnitude, direction and distribution of prediction errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, struct

from pitchwork.domain import (
    BAND_EDGES,
    BAND_LABELS,
    GROUP,
    PREDICTION_COLUMNS,
    PREDICTION_VALUES,
    RECORD_KEY,
    SMALL_SAMPLE_THRESHOLD,
)
from pitchwork.errors import SettingsError, require_columns, require_numeric
from pitchwork.functions.numeric import is_close
from pitchwork.functions.predictions import (
    RESIDUAL,
    VALID_PREDICTION,
    accuracy,
    band_label,
    band_number,
    direction_counts,
    error_metrics,
)
from pitchwork.functions.sql import first_match, aliased_columns
from pitchwork.operators.ranking import top_k
from pitchwork.operators.skew import lookup_join
from pitchwork.session import checkpointed

RUN_POPULATION_KEYS = ("run_id", "population")
PHYSICAL_ATTRIBUTES = ("age", "height_cm", "weight_kg")
SMALL_SAMPLE_FLAG = f"samples < {SMALL_SAMPLE_THRESHOLD} AS small_sample"


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return rows with a known population, a player ID and finite values. Duplicates are preserved."""
    require_columns(predictions, PREDICTION_COLUMNS)
    require_numeric(predictions, [GROUP, *PREDICTION_VALUES])
    return predictions.filter(VALID_PREDICTION)


def join_player_attributes(
    predictions: DataFrame, players: DataFrame, *attributes: str
) -> DataFrame:
    """Join player attributes to predictions on the record key. Unmatched predictions are dropped."""
    return lookup_join(
        predictions, players.select(*RECORD_KEY, *attributes).distinct(), RECORD_KEY
    )


def regression_metrics(
    valid_predictions: DataFrame, keys: Sequence[str] = RUN_POPULATION_KEYS
) -> DataFrame:
    """Compute MAE, RMSE and R2 from the actual and predicted ratings rather than the stored errors."""
    return valid_predictions.groupBy(*keys).agg(
        *aliased_columns(samples="count(*)", **accuracy())
    )


def error_summary(
    valid_predictions: DataFrame, keys: Sequence[str] = RUN_POPULATION_KEYS
) -> DataFrame:
    """Compute regression metrics, mean error, and counts and rates by error direction. Supports streaming."""
    counts = direction_counts()
    rates = {
        name.replace("_count", "_rate"): f"{count} / count(*)"
        for name, count in counts.items()
    }
    aggregates = aliased_columns(
        samples="count(*)",
        **accuracy(),
        mean_error=f"avg({RESIDUAL})",
        **counts,
        **rates,
    )
    return valid_predictions.groupBy(*keys).agg(*aggregates)


def error_direction(
    valid_predictions: DataFrame, keys: Sequence[str] = RUN_POPULATION_KEYS
) -> DataFrame:
    """Compute the mean error and the counts and rates of under-, over- and exact predictions."""
    return error_summary(valid_predictions, keys).drop(*accuracy())


def band_errors(
    valid_predictions: DataFrame,
    keys: Sequence[str] = RUN_POPULATION_KEYS,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
) -> DataFrame:
    """Aggregate errors by actual rating band, omitting empty bands and flagging small samples. Supports streaming."""
    if len(labels) != len(edges) + 1 or not edges or list(edges) != sorted(set(edges)):
        raise SettingsError("bands need ascending edges and one label more than edges")
    bands = valid_predictions.groupBy(
        *keys, *aliased_columns(band_order=band_number(edges=edges))
    )
    aggregates = {
        "samples": "count(*)",
        "actual_mean": "avg(actual_overall)",
        **error_metrics(),
    }
    label = f"{band_label('band_order', labels)} AS rating_range"
    return bands.agg(*aliased_columns(**aggregates)).selectExpr(
        *keys, label, "band_order", *aggregates, SMALL_SAMPLE_FLAG
    )


def largest_error_order(*tiebreakers: str) -> list[Column | str]:
    """Return a deterministic sort order: absolute error descending, then ``tiebreakers``, then prediction values."""
    return [
        desc("absolute_error"),
        *tiebreakers,
        "actual_overall",
        "predicted_overall",
        "error",
    ]


def largest_errors(
    valid_predictions: DataFrame,
    keys: Sequence[str] = RUN_POPULATION_KEYS,
    limit: int = 10,
) -> DataFrame:
    """Return the top ``limit`` predictions by absolute error per group. Duplicate rows are ranked separately."""
    top_errors = top_k(
        valid_predictions, keys, largest_error_order(GROUP), limit, "error_rank"
    )
    return top_errors.select(*keys, "error_rank", GROUP, *PREDICTION_VALUES)


def anonymous_largest_errors(
    enriched_predictions: DataFrame,
    keys: Sequence[str] = RUN_POPULATION_KEYS,
    limit: int = 10,
) -> DataFrame:
    """Return the largest errors with player age, height and weight, omitting identifiers so they can be shared."""
    top_errors = top_k(
        enriched_predictions,
        keys,
        largest_error_order(*RECORD_KEY),
        limit,
        "error_rank",
    )
    return top_errors.select(
        *keys, "error_rank", *PREDICTION_VALUES, *PHYSICAL_ATTRIBUTES
    )


def errors_by_position(valid_predictions: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate errors across all runs by population, game version and first listed position.

    Predictions are pre-aggregated by record key, so a hot key contributes only one row to the join.
    """
    sums = aliased_columns(
        samples="count(*)",
        signed="sum(error)",
        absolute="sum(abs(error))",
        squared="sum(error * error)",
    )
    per_record = valid_predictions.groupBy("population", *RECORD_KEY).agg(*sums)
    position = "coalesce(nullif(trim(substring_index(player_positions, ',', 1)), ''), 'unknown')"
    positions = players.select(
        *RECORD_KEY, *aliased_columns(main_position=position)
    ).distinct()
    aggregates = aliased_columns(
        samples="sum(samples)",
        players=f"count(DISTINCT {GROUP})",
        mean_error="sum(signed) / sum(samples)",
        mae="sum(absolute) / sum(samples)",
        rmse="sqrt(sum(squared) / sum(samples))",
    )
    groups = per_record.join(positions, list(RECORD_KEY)).groupBy(
        "population", "game_version", "main_position"
    )
    return groups.agg(*aggregates).selectExpr("*", SMALL_SAMPLE_FLAG)


def player_error_profile(valid_predictions: DataFrame) -> DataFrame:
    """Summarize each player's errors across runs, with the run that had the largest error and any consistent bias."""
    per_run = valid_predictions.groupBy("population", GROUP, "run_id").agg(
        *aliased_columns(
            samples="count(*)",
            signed="sum(error)",
            absolute="sum(absolute_error)",
            worst="max(absolute_error)",
            lowest="min(error)",
            highest="max(error)",
        )
    )
    return per_run.groupBy("population", GROUP).agg(
        *aliased_columns(
            samples="sum(samples)",
            runs="count(*)",
            mean_error="sum(signed) / sum(samples)",
            mae="sum(absolute) / sum(samples)",
            max_absolute_error="max(worst)",
            worst_run_id="min(struct(-worst, run_id)).run_id",
            leaning=first_match(
                {"under": "max(highest) < 0", "over": "min(lowest) > 0"},
                otherwise="mixed",
            ),
        )
    )


def error_quantiles(
    valid_predictions: DataFrame,
    keys: Sequence[str] = RUN_POPULATION_KEYS,
    sketch_accuracy: int = 10_000,
) -> DataFrame:
    """Estimate absolute error quantiles with a mergeable sketch, to a relative rank error of ``1 / sketch_accuracy``."""
    aggregated = valid_predictions.groupBy(*keys).agg(
        *aliased_columns(
            samples="count(*)",
            quantiles=f"percentile_approx(absolute_error, array(0.5, 0.9, 0.99), {sketch_accuracy})",
            max_absolute_error="max(absolute_error)",
        )
    )
    quantiles = aliased_columns(
        p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    )
    return aggregated.select(*keys, "samples", *quantiles, "max_absolute_error")


def compare_reruns(
    runs: DataFrame, valid_predictions: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Count the shared, new, lost and changed records of each rerun relative to its reference run.

    Rerun records are joined to their reference records, and the lost count is derived by subtraction. This avoids
    replicating a reference run's records once per rerun when many reruns refer to it.
    """
    reruns = runs.filter("reference_run_id IS NOT NULL").select(
        "run_id", "reference_run_id"
    )
    run_ids = reruns.selectExpr(
        "explode(array(run_id, reference_run_id)) AS run_id"
    ).distinct()
    records = checkpointed(
        lookup_join(
            valid_predictions.select(
                "run_id", "population", *RECORD_KEY, "predicted_overall"
            ),
            run_ids,
            ["run_id"],
        )
        .groupBy("run_id", "population", *RECORD_KEY)
        .agg(*aliased_columns(value="max(predicted_overall)"))
        .select("run_id", struct("population", *RECORD_KEY).alias("record"), "value")
    )
    reference_records = records.toDF("reference_run_id", "record", "earlier_value")
    pairs = lookup_join(
        lookup_join(records, reruns, ["run_id"]),
        reference_records,
        ["reference_run_id", "record"],
    )
    overlap_stats = pairs.groupBy("run_id").agg(
        *aliased_columns(
            shared="count(*)",
            changed=f"count_if(NOT {is_close('value', 'earlier_value', tolerance)})",
            max_shift="max(abs(value - earlier_value))",
        )
    )
    record_counts = records.groupBy("run_id").agg(*aliased_columns(own="count(*)"))
    reference_counts = lookup_join(
        reruns,
        record_counts.toDF("reference_run_id", "theirs"),
        ["reference_run_id"],
        "left",
    )
    rerun_stats = reference_counts.join(record_counts, "run_id", "left").join(
        overlap_stats, "run_id", "left"
    )
    return rerun_stats.fillna(0, ["own", "theirs", "shared", "changed"]).select(
        "run_id",
        "reference_run_id",
        *aliased_columns(
            shared_records="shared",
            new_records="own - shared",
            lost_records="theirs - shared",
            changed_records="changed",
            max_shift="max_shift",
            reproduced="shared > 0 AND own = shared AND theirs = shared AND changed = 0",
        ),
    )
