"""Forecast orders per month a few months ahead from the monthly metrics history.

The history is the monthly order count (every descriptor row of each stored month). A linear
trend over month number is fitted with Spark's ``regr_slope`` / ``regr_intercept`` aggregates,
which run as a single partial aggregation however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.metrics import monthly_order_metrics
from orderlake.sources.files import ORDER_DESCRIPTORS, read_source

DEFAULT_HORIZON = 3


def monthly_order_forecast(descriptors: DataFrame, horizon: int = DEFAULT_HORIZON, since="1900-01-01") -> DataFrame:
    """History and forecast, one row per month: ``p_creation_month``, ``num_orders`` (NULL for
    future months), ``forecast_orders`` from the trend, and ``kind`` ('history' or 'forecast')."""
    by_day = monthly_order_metrics(descriptors, since=since, limit=None)
    history = by_day.groupBy(F.trunc("p_creation_month", "month").alias("p_creation_month")).agg(
        F.sum("num_orders").alias("num_orders")
    )
    month_no = F.months_between(F.col("p_creation_month"), F.lit("2000-01-01").cast("date")).cast("double")
    indexed = history.withColumn("month_no", month_no)
    slope = indexed.select(F.regr_slope("num_orders", "month_no")).scalar()
    intercept = indexed.select(F.regr_intercept("num_orders", "month_no")).scalar()
    last_month = indexed.select(F.max("p_creation_month")).scalar()
    ahead = (
        descriptors.sparkSession.range(1, horizon + 1)
        .select(F.add_months(last_month, F.col("id").cast("int")).alias("p_creation_month"))
        .select("p_creation_month", F.lit(None).cast("bigint").alias("num_orders"), F.lit("forecast").alias("kind"))
    )
    past = indexed.select("p_creation_month", "num_orders", F.lit("history").alias("kind"))
    trend = intercept + slope * month_no
    return past.unionByName(ahead).select(
        "p_creation_month",
        "num_orders",
        F.greatest(F.round(trend, 1), F.lit(0.0)).alias("forecast_orders"),
        "kind",
    )


def monthly_order_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month forecast of monthly orders from the descriptor history."""
    return monthly_order_forecast(read_source(spark, source_dir, ORDER_DESCRIPTORS))
