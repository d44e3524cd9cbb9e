import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce shuffle partitions: the test corpora are tiny, so more tasks only add overhead."""
    configure({"spark.sql.shuffle.partitions": "3"})
