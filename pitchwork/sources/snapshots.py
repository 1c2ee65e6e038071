"""A Parquet table versioned as full snapshots, for jobs that read and update the same table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from pitchwork.errors import DataError
from pitchwork.operators.skew import lookup_join
from pitchwork.sources.files import VersionedFolder, exists
from pitchwork.sources.tables import stage_table, staging


class SnapshotTable:
    """A table whose readers see the latest committed version, so an interrupted write leaves the previous one current.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, path)

    def current_path(self) -> str | None:
        committed_paths = (
            path
            for path in self._versions.newest_first()
            if exists(self.spark, f"{path}/_SUCCESS")
        )
        return next(committed_paths, None)

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise DataError(f"no complete table version in {self._versions.folder}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the current version, retaining the previous version for in-flight readers."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._versions.next_path())
        self._versions.prune(keep=2)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], newest: Sequence[str] = ()
    ) -> None:
        """Upsert rows, keeping the latest per key as ordered by the ``newest`` columns. Ties go to the incoming row.

        Without ``newest``, ``updates_df`` must have unique keys. Existing rows with other keys are copied without a
        shuffle, provided the set of updated keys is small enough to broadcast.
        """

        def get_latest_records(df: DataFrame) -> DataFrame:
            values = struct(*(name for name in updates_df.columns if name not in keys))
            latest_df = df.groupBy(*keys).agg(
                max_by(values, struct(*newest, "_changed")).alias("_values")
            )
            return latest_df.select(*keys, "_values.*").select(*updates_df.columns)

        path = self.current_path()
        if path is None:
            self.replace(
                get_latest_records(updates_df.withColumn("_changed", lit(True)))
                if newest
                else updates_df
            )
            return
        with staging(self.spark):
            # Wrap the join key in a struct to make the comparison null-safe.
            join_key, upserts_df = struct(*keys).alias("_key"), stage_table(updates_df)
            existing_df = (
                self.spark.read.schema(updates_df.schema)
                .parquet(path)
                .select("*", join_key)
            )
            unmatched_df = lookup_join(
                existing_df, upserts_df.select(join_key), ["_key"], "left_anti"
            ).drop("_key")
            if newest:
                matched_df = lookup_join(
                    existing_df, upserts_df.select(join_key), ["_key"], "left_semi"
                ).drop("_key")
                upserts_df = get_latest_records(
                    upserts_df.selectExpr("*", "true AS _changed").union(
                        matched_df.selectExpr("*", "false")
                    )
                )
            self.replace(unmatched_df.union(upserts_df))
