"""Session settings that the jobs need."""

from dockwise import session


def test_tasks_read_shares_that_fit_in_memory(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, kept in [("128m", str(session.SPLIT_BYTES)), ("1m", "1m")]:
            spark.conf.set(key, given)
            session.prepare(spark)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)
