import pytest


@pytest.fixture
def many_tasks(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic plans at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
