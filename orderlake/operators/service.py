"""Service levels of the chats: how many are open at once, and how long customers wait for a reply.

A chat can hold a large share of all messages and a city a large share of all chats. So the work on
a chat or a day runs per time bucket, each bucket is summed up in a row or two, and only those rows
meet per chat or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.roles import COURIER, CUSTOMER, sender_role
from orderlake.functions.timeparts import epoch_micros, hour_of_day, reading_from_micros, whole_seconds_between
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.sequence import gap_sessions, with_buckets
from orderlake.operators.skew import join_split_hot

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _cities(orders: DataFrame) -> DataFrame:
    """The distinct cities of each known order."""
    return orders.where(F.col("order_id").isNotNull()).select("order_id", "city_code").distinct()


def peak_open_chats(orders: DataFrame, messages: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Per city and day: the sessions open at some time, the most open at one instant, and when first.

    Sessions are those of :func:`orderlake.operators.sequence.gap_sessions`; both their ends count as
    open. A session past midnight belongs to each day it touches. It counts once for each distinct city
    of its order, NULL included; sessions of unknown orders do not count.
    """
    sessions = gap_sessions(messages, gap_seconds).select(
        "order_id", epoch_micros("session_start").alias("start"), epoch_micros("session_end").alias("end")
    )
    days = F.sequence(F.floor(F.col("start") / F.lit(DAY_MICROS)), F.floor(F.col("end") / F.lit(DAY_MICROS)))
    touched = join_split_hot(sessions, _cities(orders), "order_id").select("city_code", "start", "end", F.explode(days).alias("day"))
    from_midnight = lambda at: F.col(at) - F.col("day") * F.lit(DAY_MICROS)
    # One more open from the start on, one less from just after the end on.
    opened = F.struct(F.greatest(from_midnight("start"), F.lit(0).cast("long")).alias("at"), F.lit(1).alias("change"))
    closed = F.struct((from_midnight("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = (
        touched.select("city_code", "day", F.inline(F.array(opened, closed)))
        .where(F.col("at") < DAY_MICROS)
        .groupBy("city_code", "day", "at")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
        .withColumn("hour", F.floor(F.col("at") / F.lit(HOUR_MICROS)))
    )
    within = Window.partitionBy("city_code", "day", "hour").orderBy("at")
    hours = (
        changes.withColumn("open", F.sum("change").over(within))
        .groupBy("city_code", "day", "hour")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    )
    earlier = Window.partitionBy("city_code", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        hours.select("city_code", "day", "opened", F.struct((carried + F.col("peak.open")).alias("open"), "peak.before").alias("peak"))
        .groupBy("city_code", "day")
        .agg(F.sum("opened").alias("sessions"), F.max("peak").alias("peak"))
        .select(
            "city_code",
            F.date_from_unix_date(F.col("day").cast("int")).alias("chat_day"),
            "sessions",
            F.col("peak.open").alias("peak_open"),
            reading_from_micros(F.col("day") * F.lit(DAY_MICROS) - F.col("peak.before")).alias("peak_at"),
        )
    )


def _closed_by_courier(rows: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Rows of customer and courier times gathered in runs, each up to the next courier time.

    A run has the first customer time in it, and the courier time that closes it or NULL.
    """
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_run", F.count("courier_time").over(before))
        .groupBy(*keys, "_run")
        .agg(F.min("customer_time").alias("customer_time"), F.min("courier_time").alias("courier_time"))
    )


def courier_replies(messages: DataFrame) -> DataFrame:
    """Each courier message that directly follows a customer's: ``order_id``, ``wait_start``, the time of
    the first customer message of that unbroken run, and ``reply_time``.

    Messages of others and those without an order or a time do not count. At equal times customers come first.
    """
    time, role = F.col("message_sent_time"), sender_role()
    spoken = messages.select("order_id", "message_sent_time", role.alias("_role")).where(
        F.col("order_id").isNotNull() & time.isNotNull() & F.col("_role").isin(CUSTOMER, COURIER)
    )
    rows = with_buckets(spoken, "order_id", "message_sent_time").select(
        "order_id",
        "_bucket",
        F.when(F.col("_role") == CUSTOMER, time).alias("customer_time"),
        F.when(F.col("_role") == COURIER, time).alias("courier_time"),
    )
    runs = _closed_by_courier(rows, ["order_id", "_bucket"], [F.coalesce("customer_time", "courier_time"), F.col("courier_time").isNotNull()])
    # The first and the last run of a bucket may go on in others; the rest are whole.
    at_edge = (F.col("_run") == 0) | F.col("courier_time").isNull()
    joined = _closed_by_courier(runs.where(at_edge).withColumnRenamed("_run", "_place"), ["order_id"], ["_bucket", "_place"])
    replies = runs.where(~at_edge).select("order_id", "customer_time", "courier_time").unionByName(joined.drop("_run"))
    return replies.where(F.col("customer_time").isNotNull() & F.col("courier_time").isNotNull()).select(
        "order_id", F.col("customer_time").alias("wait_start"), F.col("courier_time").alias("reply_time")
    )


def courier_response_times(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Per city and hour of day in which customers began to wait: replies, and the median and 90th
    percentile of the wait in whole seconds.

    A reply counts once for each distinct city of its order, NULL included; unknown orders do not count.
    """
    waits = join_split_hot(courier_replies(messages), _cities(orders), "order_id").select(
        "city_code", hour_of_day("wait_start").alias("hour_of_day"), whole_seconds_between("wait_start", "reply_time").alias("wait")
    )
    return exact_percentiles(waits, ["city_code", "hour_of_day"], "wait", {"p50_reply_seconds": 50, "p90_reply_seconds": 90}, "replies")
