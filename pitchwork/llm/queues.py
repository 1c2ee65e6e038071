"""Distributed running totals for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from pitchwork.llm.rows import hint_shuffle_hash, unique_column_name
from pitchwork.llm.storage import materialize


class ShuffledQueues:
    """Running totals of ``weight`` within each group, with rows ordered by the 64-bit ``sort_hash``.

    For n rows, each group is split into about sqrt(n) buckets by hash range, and bucket totals are computed in one
    pass. One window then runs over those totals and another within each bucket, so no window partition exceeds
    about sqrt(n) rows.
    """

    def __init__(
        self, df: DataFrame, groups: Sequence[str], sort_hash: Column, weight: Column
    ):
        self._lot = sort_hash
        self._weight = weight
        self._cell = unique_column_name(df, "cell")
        bucket_bits = df.count().bit_length() // 2 + 1
        bucket = struct(
            struct(*groups).alias("group"),
            shiftright(sort_hash, 64 - bucket_bits).alias("range"),
        )
        self._sums = materialize(
            df.groupBy(bucket.alias("cell")).agg(F.sum(weight).alias("weight"))
        )
        # Cast to the materialized key's exact type (all fields nullable) so the join and window can share a shuffle.
        self._rows = df.withColumn(
            self._cell, bucket.cast(self._sums.schema["cell"].dataType)
        )

    def totals(self) -> DataFrame:
        """Return one row per group with its total ``weight``."""
        return (
            self._sums.groupBy("cell.group")
            .agg(F.sum("weight").alias("weight"))
            .select("group.*", "weight")
        )

    def with_weight_ahead(self, output_col: str) -> DataFrame:
        """Return all rows with ``output_col`` set to the total weight of the preceding rows in the same group."""
        offsets = self._sums.select(
            "cell", _exclusive_running_sum(col("weight"), "cell.group", "cell.range")
        )
        joined = self._rows.join(
            hint_shuffle_hash(offsets.toDF(self._cell, output_col)), self._cell
        )
        return joined.withColumn(
            output_col,
            col(output_col)
            + _exclusive_running_sum(self._weight, self._cell, self._lot),
        ).drop(self._cell)


def _exclusive_running_sum(
    weight: Column, partition_col: str, order_col: Column | str
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
