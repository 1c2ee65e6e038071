"""Read and write predictions as CSV with a header. Doubles are written at full precision, so they round-trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchwork.domain import PREDICTION_COLUMNS
from pitchwork.sources.files import require_path
from pitchwork.sources.schemas import PREDICTIONS, select_fields
from pitchwork.sources.tables import overwrite_writer

SINGLE_RUN_SCHEMA = select_fields(PREDICTIONS, *PREDICTION_COLUMNS)
MULTI_RUN_SCHEMA = select_fields(PREDICTIONS, "run_id", *PREDICTION_COLUMNS)


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV."""
    overwrite_writer(df, path).partitionBy(*partition_by).csv(
        path, header=True, encoding="UTF-8"
    )


def read_predictions(
    spark: SparkSession, path: str, schema: StructType = SINGLE_RUN_SCHEMA
) -> DataFrame:
    """Read prediction CSVs, failing on malformed lines or a header whose names or order differ from ``schema``."""
    require_path(spark, path)
    reader = spark.read.option("columnPruning", False)
    return reader.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
