"""Approximate counts in bounded memory: distinct users per period and heavy-hitter chats."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparts import calendar_day, month_start

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_by_period(rows: DataFrame, value: str, time_col: str, period: str, out_period: str, out_value: str) -> DataFrame:
    """Approximate distinct ``value`` per ``period`` ('day' or 'month') of ``time_col``.

    Each task builds a mergeable HLL sketch per period, so memory per group is fixed however
    many rows or distinct values it has.
    """
    bucket = calendar_day(time_col) if period == "day" else month_start(time_col)
    return (
        rows.where(F.col(value).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(bucket.alias(out_period))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(out_value))
    )


def approx_distinct_customers_by_month(messages: DataFrame) -> DataFrame:
    """Approximate number of distinct customers chatting per calendar month."""
    return approx_distinct_by_period(messages, "customer_id", "message_sent_time", "month", "month_start", "approx_customers")


def approx_distinct_couriers_by_day(messages: DataFrame) -> DataFrame:
    """Approximate number of distinct couriers with chat activity per day."""
    return approx_distinct_by_period(messages, "courier_id", "message_sent_time", "day", "message_day", "approx_couriers")


# Counters kept per task by the frequent-items summary.
DEFAULT_COUNTERS = 400


def _frequent_items(counters: int):
    """Misra-Gries summary of the keys of one partition: at most ``counters`` (key, count) rows.

    A key with more than n / (counters + 1) of the partition's n rows is always kept, with a
    count short of its true count by at most n / (counters + 1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"key": summary.index.astype("int64"), "count": summary.values.astype("int64")})

    return summarize


def heavy_hitters(rows: DataFrame, key: str, share: float = 0.01, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-NULL ``key``, with exact counts.

    Each task keeps a frequent-items summary of ``counters`` entries, so no task holds more
    than that many keys. Summed over tasks, a key at or above ``share`` keeps an estimate of
    at least ``share - 1 / (counters + 1)`` of all rows; at most ``1 / that`` keys can do so,
    which bounds the candidate list that is then broadcast and counted exactly in a second
    scan with partial aggregation.
    """
    margin = share - 1.0 / (counters + 1)
    if margin <= 0:
        raise ValueError("counters must exceed 1 / share")
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    summaries = keyed.mapInPandas(_frequent_items(counters), "key long, count long")
    candidates = (
        summaries.groupBy("key")
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") >= F.lit(margin) * total)
        .select("key")
    )
    exact = (
        keyed.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("estimated_messages"))
    )
    return exact.where(F.col("estimated_messages") >= F.lit(share) * total).select(
        F.col("key").alias(key), "estimated_messages"
    )
