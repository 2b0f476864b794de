"""Fixtures for the corpus operators."""

import pytest

from roadbook.operators.sizing import BROADCAST_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def both_joins(request, spark):
    """Run a test with broadcast joins, and again with the salted joins used for tables too large to broadcast."""
    if request.param == "shuffled":
        spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
