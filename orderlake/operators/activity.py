"""Chat activity reports over the message table: workload, volume, lengths and contacts.

All of them are grouped aggregations with map-side partial aggregation, so a hot chat or a
busy courier is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.roles import CUSTOMER, sender_role
from orderlake.functions.text import normalize_token
from orderlake.functions.timeparts import calendar_day, hour_of_day, month_start


def classified_senders(messages: DataFrame) -> DataFrame:
    """Each message with its id-derived role, keeping every row."""
    return messages.select(
        "order_id", "from_id", "customer_id", "courier_id", "message_sent_time", sender_role().alias("user_type")
    )


def self_addressed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose sender and receiver ids are both present and equal."""
    return messages.where(F.col("from_id") == F.col("to_id")).select(
        "order_id", "from_id", "sender_app_type", "message_sent_time"
    )


def sender_role_mismatch(messages: DataFrame) -> DataFrame:
    """Count of messages per stored app name and id-derived role; NULL app names group together."""
    return messages.groupBy("sender_app_type", sender_role().alias("user_type")).agg(
        F.count(F.lit(1)).alias("message_count")
    )


def conversation_length_histogram(messages: DataFrame) -> DataFrame:
    """How many chats (non-NULL order ids) have each number of messages."""
    lengths = messages.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return lengths.groupBy("message_count").agg(F.count(F.lit(1)).alias("conversations"))


def hourly_message_volume_by_role(messages: DataFrame) -> DataFrame:
    """Messages per hour of day (clock reading as stored) and sender role."""
    return (
        messages.where(F.col("message_sent_time").isNotNull())
        .groupBy(hour_of_day("message_sent_time").alias("hour_of_day"), sender_role().alias("user_type"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def courier_daily_workload(messages: DataFrame) -> DataFrame:
    """Per courier and day: messages on their chats, messages they sent, orders they chatted on."""
    return (
        messages.where(F.col("courier_id").isNotNull() & F.col("message_sent_time").isNotNull())
        .groupBy("courier_id", calendar_day("message_sent_time").alias("message_day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("from_id") == F.col("courier_id")).alias("courier_sent"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def top_couriers_by_messages_monthly(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` couriers by messages sent in each month, ranked 1.. without gaps.

    Ties go to the smaller courier id. The rank filter lets Spark keep only the leading rows
    of each month inside every task before the shuffle.
    """
    sent = (
        messages.where(F.col("message_sent_time").isNotNull() & (F.col("from_id") == F.col("courier_id")))
        .groupBy(month_start("message_sent_time").alias("month_start"), "courier_id")
        .agg(F.count(F.lit(1)).alias("messages_sent"))
    )
    ranking = Window.partitionBy("month_start").orderBy(F.desc("messages_sent"), F.asc("courier_id"))
    return (
        sent.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("month_start", F.col("rank").cast("int").alias("rank"), "courier_id", "messages_sent")
    )


def customer_contact_frequency(messages: DataFrame) -> DataFrame:
    """Per customer (NULL its own group) and month: orders with a chat and messages they wrote."""
    return (
        messages.where(F.col("message_sent_time").isNotNull())
        .groupBy("customer_id", month_start("message_sent_time").alias("month_start"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_if(sender_role() == CUSTOMER).alias("customer_messages"),
        )
    )


def conversations_crossing_midnight(messages: DataFrame) -> DataFrame:
    """Chats whose timed messages fall on more than one calendar day."""
    days = (
        messages.where(F.col("order_id").isNotNull() & F.col("message_sent_time").isNotNull())
        .select("order_id", calendar_day("message_sent_time").alias("day"))
        .distinct()
    )
    return (
        days.groupBy("order_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days_with_messages"))
        .where(F.col("days_with_messages") > 1)
    )


def courier_reassignments(messages: DataFrame) -> DataFrame:
    """Chats that involved more than one courier, with the sorted list of courier ids."""
    pairs = (
        messages.where(F.col("order_id").isNotNull() & F.col("courier_id").isNotNull())
        .select("order_id", "courier_id")
        .distinct()
    )
    return (
        pairs.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("courier_count"), F.sort_array(F.collect_list("courier_id")).alias("couriers"))
        .where(F.col("courier_count") > 1)
    )


def order_stage_vocabulary(messages: DataFrame) -> DataFrame:
    """Every stored stage value (NULL included) with its count, normalised form and length."""
    return (
        messages.groupBy("order_stage")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            "order_stage",
            "messages",
            normalize_token("order_stage").alias("normalized"),
            F.length("order_stage").cast("int").alias("length"),
        )
    )


def customer_retention_by_cohort(messages: DataFrame) -> DataFrame:
    """Of the customers who first chatted in a month, how many were active so many months later.

    A customer is active in a month if a message with their ``customer_id`` was sent in it, whoever sent it.
    Months in which nobody of a cohort was active have no row. Rows without a customer or a time do not count.
    """
    # A customer has few months, so their set is gathered in one shuffle of partly merged sets.
    months = (
        messages.where(F.col("customer_id").isNotNull() & F.col("message_sent_time").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("message_sent_time")).alias("months"))
    )
    cohort = F.array_min("months").alias("cohort_month")
    active = months.select(cohort, F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        (number("month") - number("cohort_month")).alias("months_after"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
