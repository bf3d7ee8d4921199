"""Per-message sequence columns (previous, next, running values) that stay balanced under skew.

A plain ``Window.partitionBy("order_id")`` sorts a whole chat in one task. Here each chat is
cut into time buckets (days of the send time by default, hours for hot chats; NULL times form
the first bucket). Windows run per ``(order_id, bucket)``, and what crosses a bucket boundary (the last
stage so far, the previous and next message, running counts) is carried by a small table of
per-bucket summaries, windowed per order and joined back on ``(order_id, bucket)``. Messages
with equal times share a bucket, so ties never straddle a boundary. The summaries are aggregated
before their shuffle, and the join finds the windowed rows partitioned as it needs them, so each
message is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparts import epoch_micros
from orderlake.operators.conversations import DEFAULT_TIE_BREAKERS, classify_senders, sequence_key
from orderlake.operators.skew import hot_keys

BUCKET_DAY = "day"
BUCKET_HOUR = "hour"


def time_bucket(time_col: str = "message_sent_time", granularity: str = BUCKET_DAY) -> Column:
    """Bucket number of a message: whole days (or hours) since 1970 of its clock reading, so
    buckets rise with time; NULL for a NULL time."""
    unit_micros = {BUCKET_DAY: 86_400_000_000, BUCKET_HOUR: 3_600_000_000}[granularity]
    return F.floor(epoch_micros(time_col) / F.lit(unit_micros)).cast("long")


def with_buckets(
    rows: DataFrame, key: str, time_col: str, granularity: str = BUCKET_DAY, hot_granularity: str = BUCKET_HOUR
) -> DataFrame:
    """Add ``_bucket``: day buckets for ordinary chats, hour buckets for hot ones.

    Hot chats come from :func:`orderlake.operators.skew.hot_keys` (a bounded list, broadcast
    map-side), so a chat that holds a large share of all messages is cut finely even when its
    messages crowd into a single day. A chat uses one granularity throughout, so its buckets
    still rise with time.
    """
    marks = F.broadcast(hot_keys(rows, key).select(F.col(key).alias("_hot_key")).withColumn("_hot", F.lit(True)))
    bucket = F.when(F.col("_hot"), time_bucket(time_col, hot_granularity)).otherwise(time_bucket(time_col, granularity))
    return rows.join(marks, F.col(key) == F.col("_hot_key"), "left").withColumn("_bucket", bucket).drop("_hot", "_hot_key")


# Bucket of messages without a time: before all others, and equal to itself in a join.
UNTIMED_BUCKET = -(1 << 62)


def _bucketed(messages: DataFrame, key: str, time_col: str, tie_breakers: Sequence[str], granularity: str):
    df = (
        with_buckets(messages, key, time_col, granularity)
        .withColumn("_bucket", F.coalesce("_bucket", F.lit(UNTIMED_BUCKET)))
        .withColumn("_seq", sequence_key(time_col, tie_breakers))
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_seq")
    buckets = Window.partitionBy(key).orderBy("_bucket")
    return df, in_bucket, buckets


def message_window_columns(
    messages: DataFrame,
    key: str = "order_id",
    time_col: str = "message_sent_time",
    tie_breakers: Sequence[str] = DEFAULT_TIE_BREAKERS,
    granularity: str = BUCKET_DAY,
) -> DataFrame:
    """Per message with a non-NULL ``key``: the chat opener's role, the next message's time and
    the last non-NULL stage among messages up to this one or sent at the same instant."""
    classified = classify_senders(messages) if "user_type" not in messages.columns else messages
    classified = classified.where(F.col(key).isNotNull())
    df, in_bucket, buckets = _bucketed(classified, key, time_col, tie_breakers, granularity)
    staged = F.when(F.col("order_stage").isNotNull(), F.struct(F.col("_seq").alias("k"), F.col("order_stage").alias("s")))
    peers = (
        Window.partitionBy(key, "_bucket")
        .orderBy(F.col(time_col).asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.select(
        "*",
        F.max(staged).over(peers).alias("_stage_local"),
        F.lead(F.col(time_col)).over(in_bucket).alias("_next_local"),
        F.lead(F.lit(True)).over(in_bucket).isNull().alias("_last_in_bucket"),
    )
    summary = df.groupBy(key, "_bucket").agg(
        F.max(staged).alias("_bucket_stage"),
        F.min(F.struct(F.col("_seq").alias("k"), F.col("user_type").alias("r"))).alias("_bucket_first"),
        F.min(F.col(time_col)).alias("_bucket_min_time"),
    )
    before = buckets.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key,
        "_bucket",
        F.max("_bucket_stage").over(before).alias("_stage_carry"),
        F.min("_bucket_first").over(buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["r"].alias(
            "first_message_by"
        ),
        F.lead("_bucket_min_time").over(buckets).alias("_next_bucket_time"),
    )
    joined = local.join(carry, [key, "_bucket"])
    return joined.select(
        F.col(key),
        F.col(time_col),
        F.col("order_stage"),
        F.col("user_type"),
        F.col("first_message_by"),
        F.when(F.col("_last_in_bucket"), F.col("_next_bucket_time")).otherwise(F.col("_next_local")).alias(
            "next_message_time"
        ),
        F.coalesce(F.col("_stage_local"), F.col("_stage_carry"))["s"].alias("stage_so_far"),
    )


def stage_transitions(
    messages: DataFrame,
    key: str = "order_id",
    time_col: str = "message_sent_time",
    tie_breakers: Sequence[str] = DEFAULT_TIE_BREAKERS,
    granularity: str = BUCKET_DAY,
) -> DataFrame:
    """Consecutive pairs of messages with a stage, within a chat in sequence order, whose
    stages differ as exact text: one row per pair with ``from_stage`` and ``to_stage``."""
    classified = classify_senders(messages) if "user_type" not in messages.columns else messages
    staged_rows = classified.where(F.col(key).isNotNull() & F.col("order_stage").isNotNull())
    df, in_bucket, buckets = _bucketed(staged_rows, key, time_col, tie_breakers, granularity)
    local = df.select(
        key,
        "_bucket",
        "_seq",
        "order_stage",
        F.lag("order_stage").over(in_bucket).alias("_prev_local"),
        F.lag(F.lit(True)).over(in_bucket).isNull().alias("_first_in_bucket"),
    )
    summary = df.groupBy(key, "_bucket").agg(
        F.max(F.struct(F.col("_seq").alias("k"), F.col("order_stage").alias("s"))).alias("_bucket_last")
    )
    carry = summary.select(
        key,
        "_bucket",
        F.lag("_bucket_last").over(buckets)["s"].alias("_prev_bucket_stage"),
    )
    joined = local.join(carry, [key, "_bucket"])
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_stage")).otherwise(F.col("_prev_local"))
    return joined.select(prev.alias("from_stage"), F.col("order_stage").alias("to_stage")).where(
        F.col("from_stage").isNotNull() & (F.col("from_stage") != F.col("to_stage"))
    )


def gap_sessions(
    messages: DataFrame,
    gap_seconds: int = 30 * 60,
    key: str = "order_id",
    time_col: str = "message_sent_time",
    granularity: str = BUCKET_DAY,
) -> DataFrame:
    """Split each chat into sessions separated by silences longer than ``gap_seconds``.

    Only messages with a non-NULL key and time take part. A session starts at the first message
    and at every message sent more than the gap after the previous one; equal times never
    split. One row per session: ``session_no`` from 1 in time order, first and last time, and
    the number of messages.
    """
    rows = messages.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(key, time_col)
    rows = with_buckets(rows, key, time_col, granularity)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col)
    buckets = Window.partitionBy(key).orderBy("_bucket")
    micros = epoch_micros(time_col)
    gap = F.lit(gap_seconds * 1_000_000)
    local = rows.select(
        key, "_bucket", time_col, F.lag(time_col).over(in_bucket).alias("_prev_local")
    )
    summary = local.groupBy(key, "_bucket").agg(F.max(time_col).alias("_bucket_max"))
    carry = summary.select(key, "_bucket", F.lag("_bucket_max").over(buckets).alias("_prev_bucket_max"))
    joined = local.join(carry, [key, "_bucket"])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket_max"))
    prev_micros = epoch_micros(prev)
    starts = joined.withColumn(
        "_start", F.when(prev.isNull() | ((micros - prev_micros) > gap), F.lit(1)).otherwise(F.lit(0))
    )
    bucket_starts = starts.groupBy(key, "_bucket").agg(F.sum("_start").alias("_bucket_starts"))
    offsets = bucket_starts.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_bucket_starts").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
    )
    # A range frame, so that messages at one instant share a session.
    numbered = starts.select(
        "*", F.sum("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_no")
    ).join(offsets, [key, "_bucket"])
    return (
        numbered.groupBy(key, (F.col("_offset") + F.col("_local_no")).cast("int").alias("session_no"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count(F.lit(1)).alias("messages"),
        )
    )
