"""Ranking and running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from pitchwork.errors import require_integer
from pitchwork.operators.skew import is_small
from pitchwork.session import checkpointed

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column named by ``rank``.

    Each input partition is first reduced to its local top rows, so a large group is never shuffled to one task in
    full. Spark does this automatically for small limits; larger limits need an explicit step.
    """
    require_integer("limit", limit)

    def rank_and_limit(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(f"{rank} <= {limit}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return rank_and_limit(df, *keys)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *weights: str,
    in_ranges: bool = False,
) -> DataFrame:
    """For each weight column add ``<weight>_before``, its sum over the group's preceding rows, and ``<weight>_total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, summed within each
    partition, and offset by the group's subtotals from other partitions. Only the first and last group of a
    partition can span partitions, so there are at most two offset rows per partition and they can be broadcast.

    Small inputs use a plain window, unless ``in_ranges`` requests output range-partitioned by the keys and sort order.
    """
    if not in_ranges and is_small(df):
        return df.withColumns(_sums(keys, order_by, weights))
    partitioned_df = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned_df.withColumns(_sums(keys, order_by, weights)).drop("_range")

    sum_columns = _sums(["_range", *keys], order_by, weights)
    local_sums_df = partitioned_df.repartitionById(
        num_partitions, "_range"
    ).withColumns(sum_columns)
    subtotals_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offset_columns = {}
    for weight in weights:
        offset_columns[f"{weight}_before"] = col(f"{weight}_before")
        offset_columns[f"{weight}_total"] = col(f"{weight}_total") - col(weight)
    join_key = struct("_range", *keys).alias("_place")
    offsets_df = (
        subtotals_df.withColumns(
            {
                **_sums(keys, ["_range"], weights),
                "_span": count("*").over(Window.partitionBy(*keys)),
            }
        )
        .filter("_span > 1")
        .select(
            join_key,
            struct(
                *(value.alias(name) for name, value in offset_columns.items())
            ).alias("_elsewhere"),
        )
    )
    return (
        local_sums_df.select("*", join_key)
        .join(broadcast(offsets_df), "_place", "left")
        .withColumns(
            {
                name: expr(f"{name} + coalesce(_elsewhere.{name}, 0)")
                for name in sum_columns
            }
        )
        .drop("_place", "_range", "_elsewhere")
    )


def _sums(
    keys: Sequence[str], order_by: SortOrder, weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_columns = {}
    for weight in weights:
        sum_columns[f"{weight}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        sum_columns[f"{weight}_total"] = F.sum(weight).over(full_window)
    return sum_columns
