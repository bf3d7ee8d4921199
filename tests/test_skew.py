"""The salted join returns exactly the plain join's rows whatever keys are treated as hot."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import bag
from orderlake.operators.skew import hot_keys, salted_join


def built(spark):
    rows = [(1, i % 7) for i in range(600)] + [(2, 1), (2, 1), (3, 5), (None, 4), (None, 4)]
    per_key = [(1, "a"), (2, "b"), (2, "b2"), (4, "d"), (None, "n")]
    return spark.createDataFrame(rows, "k bigint, v int"), spark.createDataFrame(per_key, "k bigint, w string")


def test_hot_keys_are_bounded_and_find_the_hot_key(spark):
    rows, _ = built(spark)
    hot = [r[0] for r in hot_keys(rows, "k", hot_share=0.2, sample=1.0).collect()]
    assert hot == [1]


def test_salted_join_equals_plain_join(spark):
    rows, per_key = built(spark)
    plain = rows.join(per_key, "k")
    for hot in (hot_keys(rows, "k", hot_share=0.2, sample=1.0), spark.createDataFrame([], "k bigint"), rows.select("k").distinct()):
        got = salted_join(rows, per_key, "k", hot, salts=8)
        assert bag(tuple(r) for r in got.select("k", "v", "w").collect()) == bag(tuple(r) for r in plain.collect())


def test_null_safe_salted_join_matches_null_keys(spark):
    rows, per_key = built(spark)
    got = salted_join(rows, per_key, "k", hot_keys(rows, "k", 0.2, 1.0), salts=4, null_safe=True)
    assert got.where(F.col("k").isNull()).count() == 2


def test_hot_rows_spread_over_salts(spark):
    rows, per_key = built(spark)
    got = salted_join(rows, per_key, "k", hot_keys(rows, "k", 0.2, 1.0), salts=8)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "_salt" in plan


def test_null_key_can_be_hot_in_null_safe_joins(spark):
    rows = spark.createDataFrame([(None, i) for i in range(300)] + [(1, 0), (1, 1)], "k bigint, v int")
    per_key = spark.createDataFrame([(None, "n"), (1, "a")], "k bigint, w string")
    hot = hot_keys(rows, "k", 0.2, 1.0, include_null=True)
    assert [r[0] for r in hot.collect()] == [None]
    got = salted_join(rows, per_key, "k", hot, salts=8, null_safe=True)
    assert got.where(F.col("k").isNull()).count() == 300 and got.count() == 302
