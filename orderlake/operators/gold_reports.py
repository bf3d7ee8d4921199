"""Reports over the gold conversation table: stages, openers, delays and unanswered chats.

Each takes gold rows (see :func:`orderlake.operators.conversations.conversation_summary`),
repeated order rows counted, and groups with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.roles import COURIER, CUSTOMER, UNIDENTIFIED, sender_role
from orderlake.functions.timeparts import whole_seconds_between
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.skew import join_split_hot

DELAY = "first_response_time_delay_seconds"


def final_stage_distribution_by_city(gold: DataFrame) -> DataFrame:
    """Orders per city and final chat stage, both as stored; NULLs form their own groups."""
    return gold.groupBy("city_code", "last_message_order_stage").agg(F.count(F.lit(1)).alias("orders"))


def daily_city_conversation_kpis(gold: DataFrame) -> DataFrame:
    """Per order day and city: orders, orders with a chat, mean first delay, customer-opened chats."""
    return gold.groupBy("p_creation_date", "city_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("num_messages_courier").isNotNull()).alias("orders_with_chat"),
        F.avg(DELAY).alias("avg_first_response_delay_seconds"),
        F.count_if(F.col("first_message_by") == CUSTOMER).alias("customer_first_orders"),
    )


def response_delay_percentiles_by_city(gold: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, of the first delay per city."""
    percents = {"p50_delay_seconds": 50, "p90_delay_seconds": 90, "max_delay_seconds": 100}
    return exact_percentiles(gold, ["city_code"], DELAY, percents, "conversations")


def approx_delay_quantiles_by_city(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the first delay per city in bounded memory.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is at most
    ``1 / accuracy`` of the city's count.
    """
    return (
        gold.where(F.col(DELAY).isNotNull())
        .groupBy("city_code")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.percentile_approx(DELAY, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "city_code",
            "conversations",
            F.col("_q")[0].cast("long").alias("approx_p50_delay_seconds"),
            F.col("_q")[1].cast("long").alias("approx_p90_delay_seconds"),
        )
    )


def first_sender_share_by_city(gold: DataFrame) -> DataFrame:
    """Chats per city by who opened them: customers, couriers or unidentified senders."""
    return (
        gold.where(F.col("first_message_by").isNotNull())
        .groupBy("city_code")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_if(F.col("first_message_by") == CUSTOMER).alias("customer_first"),
            F.count_if(F.col("first_message_by") == COURIER).alias("courier_first"),
            F.count_if(F.col("first_message_by") == UNIDENTIFIED).alias("unidentified_first"),
        )
    )


# Labels of the silent side of an unanswered chat.
SILENT_BOTH = "Both"


def unanswered_conversations(gold: DataFrame) -> DataFrame:
    """Chats with messages where the courier, the customer, or both never wrote."""
    courier = F.col("num_messages_courier")
    customer = F.col("num_messages_customer")
    silent = (
        F.when((courier == 0) & (customer == 0), F.lit(SILENT_BOTH))
        .when(courier == 0, F.lit(COURIER))
        .otherwise(F.lit(CUSTOMER))
    )
    return gold.where(courier.isNotNull() & ((courier == 0) | (customer == 0))).select(
        "order_id", "city_code", silent.alias("silent_role"), (courier + customer).alias("messages")
    )


def sample_rows(rows: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash.

    The hash covers the row's values and its number among identical rows, so repeated rows are
    decided independently. The same seed and input return the same rows on any cluster and after
    any retry.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    numbered = rows.groupBy(*rows.columns).agg(F.count("*").alias("_times")).select(
        *rows.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))).alias("_number")
    )
    unit = F.xxhash64(F.lit(seed), *numbered.columns).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(2.0**63)
    return numbered.where(unit < F.lit(fraction)).drop("_number")


def time_to_first_courier_reply(messages: DataFrame) -> DataFrame:
    """Per order with a timed customer message: seconds to the courier's first reply at or after
    the customer's first message (whole seconds; NULL without a reply).

    The customer's first time is a per-order minimum; the reply needs it, so courier messages
    are compared in a second pass that splits hot chats off to a broadcast join.
    """
    roles = messages.where(F.col("order_id").isNotNull() & F.col("message_sent_time").isNotNull()).select(
        "order_id", "message_sent_time", sender_role().alias("user_type")
    )
    firsts = (
        roles.where(F.col("user_type") == CUSTOMER)
        .groupBy("order_id")
        .agg(F.min("message_sent_time").alias("first_customer_message"))
    )
    courier_times = roles.where(F.col("user_type") == COURIER).select("order_id", "message_sent_time")
    replies = (
        join_split_hot(courier_times, firsts, "order_id")
        .where(F.col("message_sent_time") >= F.col("first_customer_message"))
        .groupBy("order_id")
        .agg(F.min("message_sent_time").alias("first_courier_reply"))
    )
    return firsts.join(replies, "order_id", "left").select(
        "order_id",
        "first_customer_message",
        "first_courier_reply",
        whole_seconds_between("first_customer_message", "first_courier_reply").alias("reply_seconds"),
    )
