"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When the many-rows side has a hot key
(a test chat with a tenth of all messages), that task dominates the stage. Here hot keys are
found from a small sample of the key column: a key holding at least ``hot_share`` of the
sampled rows is hot, so there are at most ``1 / hot_share`` of them, a bound that holds
whatever the data. That short list is broadcast to tag rows map-side. A hot key's rows are
spread over ``salts`` tasks by a hash of the row, and its few per-key rows are copied once per
salt; every other key keeps salt 0. One shuffle join on ``(key, salt)`` then handles hot and
ordinary keys alike. Which keys count as hot only changes the balance, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
DEFAULT_SAMPLE = 0.01
DEFAULT_SALTS = 32
_SEED = 20240101


def hot_keys(
    rows: DataFrame,
    key: str,
    hot_share: float = DEFAULT_HOT_SHARE,
    sample: float = DEFAULT_SAMPLE,
    include_null: bool = False,
) -> DataFrame:
    """Keys holding at least ``hot_share`` of a ``sample`` of the keys (and at least two
    sampled rows): at most ``1 / hot_share`` keys. NULL counts as a key with ``include_null``,
    for joins where NULL keys match each other."""
    keyed = rows.select(key)
    if not include_null:
        keyed = keyed.where(F.col(key).isNotNull())
    sampled = keyed.sample(withReplacement=False, fraction=sample, seed=_SEED) if sample < 1.0 else keyed
    total = sampled.select(F.count(F.lit(1))).scalar()
    return (
        sampled.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") >= F.lit(hot_share) * total) & (F.col("_n") >= 2))
        .select(key)
    )


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    hot: DataFrame | None = None,
    salts: int = DEFAULT_SALTS,
    null_safe: bool = False,
) -> DataFrame:
    """Inner equi-join of ``rows`` (many per key) with ``per_key`` (few per key) on ``key``.

    ``hot`` lists keys to spread (default: :func:`hot_keys` of ``rows``); it must be small, as
    it is broadcast. With ``null_safe`` NULL keys match each other; otherwise they never match.
    The result has the columns of both sides, the key once.
    """
    if hot is None:
        hot = hot_keys(rows, key)
    marks = F.broadcast(hot.select(F.col(key).alias("_hot_key")).distinct().withColumn("_hot", F.lit(True)))
    hit = F.col(key).eqNullSafe(F.col("_hot_key")) if null_safe else F.col(key) == F.col("_hot_key")

    tagged = (
        rows.join(marks, hit, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))).otherwise(F.lit(0)),
        )
        .drop("_hot", "_hot_key")
    )
    spread = (
        per_key.join(marks, hit, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot", "_hot_key")
        .withColumnRenamed(key, "_per_key")
        .withColumnRenamed("_salt", "_per_salt")
    )
    same_key = tagged[key].eqNullSafe(spread["_per_key"]) if null_safe else tagged[key] == spread["_per_key"]
    joined = tagged.join(spread, same_key & (tagged["_salt"] == spread["_per_salt"]))
    return joined.drop("_salt", "_per_salt", "_per_key")


def join_split_hot(rows: DataFrame, per_key: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Inner equi-join on ``key`` balanced against hot keys; NULL keys never match."""
    return salted_join(rows, per_key, key, hot_keys(rows, key, hot_share))
