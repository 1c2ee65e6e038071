"""Data mixing with source weights that vary over the course of training."""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    element_at,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from pitchwork.errors import (
    DataError,
    SettingsError,
    require_above,
    require_columns,
    require_integer,
)
from pitchwork.llm.queues import ShuffledQueues
from pitchwork.llm.rows import unique_column_name, with_lookup_columns
from pitchwork.sources.tables import create_local_table

# The quota table has one row per source and is built on the driver, then broadcast. More sources are rejected.
MAX_SOURCES = 100_000

RAMPS_TYPE = "array<struct<start: double, met: double, rate: double, slope: double>>"


@dataclass(frozen=True)
class Curriculum:
    """A schedule of source weights at ``times``, which increase from 0 (start of training) to 1 (end of training).

    At each of these times, a source's token share is its normalized weight. Shares are linearly interpolated in between.
    """

    times: Sequence[float]
    weights: Mapping[Hashable, Sequence[float]]

    def __post_init__(self):
        times = list(self.times)
        if (
            times[:1] != [0]
            or times[-1:] != [1]
            or not all(start < end for start, end in pairwise(times))
        ):
            raise SettingsError(f"times must rise from 0 to 1, got {times}")
        for source, weights in self.weights.items():
            if len(weights) != len(times) or not all(
                0 <= weight < math.inf for weight in weights
            ):
                raise SettingsError(
                    f"source {source!r} needs a finite weight of at least 0 for each time"
                )
        if not all(map(sum, zip(*self.weights.values()))):
            raise SettingsError("at each time, some source must have a weight above 0")

    @classmethod
    def sharpening(
        cls, weights: Mapping[Hashable, float], tilt: float = 0.5
    ) -> "Curriculum":
        """Build a schedule that starts ``tilt`` of the way towards a uniform mix and ends as far the opposite way.

        The schedule averages to ``weights``. The tilt is reduced if a final weight would otherwise be negative.
        """
        mean = sum(weights.values()) / max(len(weights), 1)
        tilt = min(
            [
                tilt,
                *(
                    weight / (mean - weight)
                    for weight in weights.values()
                    if weight < mean
                ),
            ]
        )
        endpoint_weights = {
            source: (
                weight + tilt * (mean - weight),
                max(0.0, weight - tilt * (mean - weight)),
            )
            for source, weight in weights.items()
        }
        return cls((0, 1), endpoint_weights)

    def demands(self) -> dict[Hashable, tuple[float, list[dict]]]:
        """Return each source's share integrated over training, and the linear ramps during which it is sampled.

        A ramp begins at time ``start`` with cumulative share ``met`` and share ``rate``, which changes by ``slope``.
        """
        totals = list(map(sum, zip(*self.weights.values())))
        demands = {}
        for source, weights in self.weights.items():
            shares = [weight / total for weight, total in zip(weights, totals)]
            cumulative_share, ramps = 0.0, []
            for (start, end), (rate, end_rate) in zip(
                pairwise(self.times), pairwise(shares)
            ):
                if rate or end_rate:
                    ramps.append(
                        {
                            "start": start,
                            "met": cumulative_share,
                            "rate": rate,
                            "slope": (end_rate - rate) / (end - start),
                        }
                    )
                    cumulative_share += (end - start) * (rate + end_rate) / 2
            demands[source] = (cumulative_share, ramps)
        return demands


def get_distinct_sources(docs: DataFrame, source_col: str = "source") -> list[Hashable]:
    """Return the distinct sources for building a curriculum. Raises ``DataError`` if ``MAX_SOURCES`` is exceeded."""
    return [
        source for (source,) in _collect_per_source(docs.select(source_col).distinct())
    ]


def allocate_budget(
    budget: float, shares: Mapping[Hashable, float], limits: Mapping[Hashable, float]
) -> dict:
    """Split ``budget`` by ``shares``, redistributing any excess over a source's limit proportionally to the others."""
    targets = dict.fromkeys(limits, 0.0)
    active_sources = sorted(
        (source for source in limits if shares.get(source)),
        key=lambda s: limits[s] / shares[s],
    )
    remaining_share = math.fsum(shares[source] for source in active_sources)
    for source in active_sources:
        allocation = budget * shares[source] / max(remaining_share, shares[source])
        targets[source] = float(min(limits[source], allocation))
        budget = budget - targets[source]
        remaining_share = remaining_share - shares[source]
    return targets


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Plan how many times, and at which points in training, each document is sampled.

    The token ``budget`` (default: the corpus size) is split by each source's integrated curriculum share, capped at
    ``max_epochs`` passes per source. Each source is read in shuffled order, repeating as needed. A document is
    sampled in full whenever its midpoint offset is below the source's target, so each source is within half a document
    of its target. A sample's position is the time at which the source's cumulative demand reaches that midpoint.

    Returns every row, adding or replacing ``source_size``, ``target`` (per source), ``taken`` (the row's tokens in the
    mix) and ``positions`` (one value in 0..1 per sample). Null is treated as a regular source.
    Sources without weights and documents with a null or non-positive size are never sampled. Duplicate rows count as
    separate documents. The result depends on ``seed`` but not on partitioning, except that rows with the same id,
    source and size may swap positions.
    """
    require_columns(docs, [id_col, source_col, size_col])
    require_integer("max_epochs", max_epochs)
    if budget is not None:
        require_above("budget", budget)
    size = greatest(col(size_col).cast("long"), lit(0))
    offset_col = unique_column_name(docs, "before")
    queues = ShuffledQueues(docs, [source_col], xxhash64(lit(seed), id_col, size), size)
    quotas = _compute_quotas(queues.totals(), curriculum, budget, max_epochs)
    docs_with_offsets = queues.with_weight_ahead(offset_col)

    def build_output_columns(quota: Column) -> dict[str, Column]:
        epochs = sequence(lit(0), lit(max_epochs - 1))
        midpoints = transform(
            epochs,
            lambda epoch: epoch * quota["source_size"] + col(offset_col) + size / 2,
        )
        sampled_midpoints = F.filter(
            midpoints, lambda midpoint: (size > 0) & (midpoint < quota["target"])
        )
        return {
            "source_size": quota["source_size"],
            "target": quota["target"],
            "taken": size * array_size(sampled_midpoints),
            "positions": transform(
                sampled_midpoints,
                lambda midpoint: _time_at_fraction(midpoint / quota["target"], quota),
            ),
        }

    join_key = struct(col(source_col).alias("source"))
    return with_lookup_columns(
        docs_with_offsets, join_key, quotas, build_output_columns, bounded=True
    ).drop(offset_col)


def training_order(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode a ``plan_mix`` result to one row per sample with ``epoch`` and ``position``, range-sorted by position."""
    samples = plan.drop("epoch", "position").select(
        "*", posexplode_outer("positions").alias("epoch", "position")
    )
    return (
        samples.drop("positions")
        .filter(col("position").isNotNull())
        .orderBy("position", id_col)
    )


def _collect_per_source(rows: DataFrame) -> list[tuple]:
    collected = rows.limit(MAX_SOURCES + 1).collect()
    if len(collected) > MAX_SOURCES:
        raise DataError(
            f"there are more than {MAX_SOURCES} sources; mix by a coarser column"
        )
    return list(map(tuple, collected))


def _compute_quotas(
    totals: DataFrame, curriculum: Curriculum, budget: float | None, max_epochs: int
) -> DataFrame:
    """Build a lookup table of each source's token target and demand schedule from the per-source size totals."""
    sizes = dict(_collect_per_source(totals))
    demands = dict.fromkeys(sizes, (0.0, [])) | curriculum.demands()
    # Sort the sources so that floating-point rounding of the targets is deterministic.
    limits = {source: max_epochs * sizes[source] for source in sorted(sizes, key=repr)}
    targets = allocate_budget(
        budget or sum(sizes.values()),
        {source: demands[source][0] for source in sizes},
        limits,
    )
    rows = [
        {
            "key": {"source": source},
            "source_size": size,
            "target": targets[source],
            "share": share,
            "ramps": ramps,
        }
        for source, size in sizes.items()
        for share, ramps in [demands[source]]
    ]
    key_type = f"struct<source: {totals.schema[0].dataType.simpleString()}>"
    schema = f"key {key_type}, source_size long, target double, share double, ramps {RAMPS_TYPE}"
    return create_local_table(totals.sparkSession, rows, schema)


def _time_at_fraction(fraction: Column, quota: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` of its target, by solving its ramp's quadratic integral."""
    demand = fraction * quota["share"]
    ramp = element_at(
        F.filter(quota["ramps"], lambda candidate: candidate["met"] < demand), -1
    )
    remaining_demand = demand - ramp["met"]
    rate_at_time = sqrt(
        greatest(
            ramp["rate"] * ramp["rate"] + 2 * ramp["slope"] * remaining_demand, lit(0.0)
        )
    )
    return ramp["start"] + 2 * remaining_demand / (ramp["rate"] + rate_at_time)
