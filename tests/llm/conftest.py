"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing, which would merge such small shuffles into a single partition."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.set(conf_key, original_value)
