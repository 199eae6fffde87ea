import pytest

from hourbook.session import configured


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so tasks process multiple batches even on small inputs."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        yield
