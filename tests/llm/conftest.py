import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Use few shuffle partitions, since task startup dominates iterative jobs on tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
