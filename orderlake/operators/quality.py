"""Data-quality reports and clean-layer transforms for orders, messages and descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import is_clean_code
from orderlake.functions.timeparts import month_start
from orderlake.operators.skew import join_split_hot


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL), values unchanged."""
    return df.distinct()


def split_orphans(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct messages with an order id, messages without one for quarantine)."""
    return messages.where(F.col("order_id").isNotNull()).distinct(), messages.where(F.col("order_id").isNull())


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids stored more than once, with their row count and number of distinct versions."""
    versions = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "city_code", "creation_time")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy("order_id")
        .agg(F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") > 1)
    )


def city_code_quality(orders: DataFrame) -> DataFrame:
    """City code values (NULL included) that are not exactly three letters A-Z, with counts."""
    return (
        orders.groupBy("city_code")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("city_code").isNull() | ~is_clean_code("city_code"))
    )


def orphan_messages(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages whose order id is NULL or unknown to ``orders``, grouped by order id."""
    known = orders.where(F.col("order_id").isNotNull()).select("order_id")
    per_order = messages.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("message_sent_time").alias("first_message_time"),
        F.max("message_sent_time").alias("last_message_time"),
    )
    return per_order.join(known, "order_id", "left_anti")


def messages_before_order_creation(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Per distinct (order id, creation time): messages sent before creation, when any.

    The per-order message table is aggregated first; only the comparison with creation time
    needs each message, and that join splits hot chats off to a broadcast path.
    """
    pairs = (
        orders.where(F.col("order_id").isNotNull() & F.col("creation_time").isNotNull())
        .select("order_id", "creation_time")
        .distinct()
    )
    earliest = messages.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("message_sent_time").alias("earliest_message")
    )
    timed = messages.where(F.col("message_sent_time").isNotNull()).select("order_id", "message_sent_time")
    before = (
        join_split_hot(timed, pairs, "order_id")
        .where(F.col("message_sent_time") < F.col("creation_time"))
        .groupBy("order_id", "creation_time")
        .agg(F.count(F.lit(1)).alias("messages_before"))
    )
    return before.join(earliest, "order_id").select(
        "order_id", F.col("creation_time").alias("order_created_at"), "messages_before", "earliest_message"
    )


def descriptor_duplicate_ids(descriptors: DataFrame) -> DataFrame:
    """Descriptor order ids with more than one row, with their distinct non-NULL months."""
    return (
        descriptors.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("p_creation_month").alias("month_count"))
        .where(F.col("row_count") > 1)
    )


# Issue labels of the descriptor reconciliation.
MISSING_DESCRIPTOR = "missing_descriptor"
UNKNOWN_ORDER = "unknown_order"
MONTH_MISMATCH = "month_mismatch"


def descriptor_order_reconciliation(orders: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Order ids missing on either side, or whose descriptor month matches no creation month."""
    order_ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    desc_ids = descriptors.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    order_months = (
        orders.where(F.col("order_id").isNotNull() & F.col("creation_time").isNotNull())
        .select("order_id", month_start("creation_time").alias("month"))
        .distinct()
    )
    desc_months = (
        descriptors.where(F.col("order_id").isNotNull() & F.col("p_creation_month").isNotNull())
        .select("order_id", F.col("p_creation_month").alias("month"))
        .distinct()
    )
    missing = order_ids.join(desc_ids, "order_id", "left_anti").select("order_id", F.lit(MISSING_DESCRIPTOR).alias("issue"))
    unknown = desc_ids.join(order_ids, "order_id", "left_anti").select("order_id", F.lit(UNKNOWN_ORDER).alias("issue"))
    mismatched = (
        desc_months.join(order_months, ["order_id", "month"], "left_anti")
        .join(order_ids, "order_id", "left_semi")
        .select("order_id")
        .distinct()
        .select("order_id", F.lit(MONTH_MISMATCH).alias("issue"))
    )
    return missing.unionByName(unknown).unionByName(mismatched)
