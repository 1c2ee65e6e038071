import pytest

from tests.support import session_settings


@pytest.fixture
def many_tasks(spark):
    """Split small tables across several tasks and Arrow batches to simulate large inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
