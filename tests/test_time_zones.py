"""Results do not depend on the session time zone: timestamps are clock readings without zone."""

from __future__ import annotations

import pytest
from orderlake.plans import  extract


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_readings_round_trip_and_whole_seconds(pacific):
    from pyspark.sql import functions as F

    from orderlake.functions.timeparts import epoch_seconds, instant_of, reading_of, whole_seconds_between

    df = pacific.sql(
        """SELECT explode(array(timestamp_ntz'2023-03-12 02:30:00.250001', timestamp_ntz'2023-11-05 01:30:00',
                                timestamp_ntz'1969-12-31 23:59:59.5', timestamp_ntz'2024-02-29 23:59:59.999999')) AS t"""
    )
    rows = df.select((reading_of(instant_of("t")) == F.col("t")).alias("same"), epoch_seconds("t").alias("s")).collect()
    assert all(r["same"] for r in rows)
    assert [r["s"] for r in rows] == [1678588200, 1699147800, -1, 1709251199]
    gap = pacific.sql("SELECT timestamp_ntz'2023-03-12 01:59:59.9' a, timestamp_ntz'2023-03-12 02:00:00.1' b")
    assert gap.select(whole_seconds_between("a", "b")).first()[0] == 1
