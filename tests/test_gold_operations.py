"""Daily refresh, resumable backfill, serving SQL, sampling and the MLlib models."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import assert_same_bag, bag, duck
from orderlake.models import forecast, risk
from orderlake.operators.conversations import conversation_summary
from orderlake.operators import gold_reports
from orderlake.plans import conversations, gold
from orderlake.sinks.lake import current_version
from orderlake.sources.files import read_source


def test_daily_refresh_equals_summary(spark, sf_small):
    got = gold.daily_conversation_refresh(spark, sf_small)
    assert_same_bag(got, duck(sf_small).execute(conversations.CONVERSATION_SUMMARY_SQL).fetchall())


def test_backfill_resumes_without_redoing_days(spark, sf_small):
    orders = read_source(spark, sf_small, "delivery_orders")
    messages = read_source(spark, sf_small, "chat_messages")
    conversations.build_gold(orders, messages, table="gold.t_backfill")
    spark.sql(f"INSERT INTO {current_version(spark, 'gold.t_backfill')} SELECT * FROM gold.t_backfill WHERE p_creation_date = DATE'2023-01-02'")
    gold._record_day(spark, "resume-test", dt.date(2023, 1, 2))
    rows = gold.gold_backfill(spark, orders, messages, "2023-01-01", "2023-01-03", run_name="resume-test", table="gold.t_backfill")
    day2 = rows.where(F.col("p_creation_date") == dt.date(2023, 1, 2)).count()
    fresh = conversation_summary(orders, messages).where(F.col("p_creation_date") == dt.date(2023, 1, 2)).count()
    assert day2 == 2 * fresh
    # The run is finished now, so the next one redoes every day, among them the doubled one.
    assert gold.committed_days(spark, "resume-test") == set()
    want = conversation_summary(orders, messages).where(F.col("p_creation_date").isin(dt.date(2023, 1, 1), dt.date(2023, 1, 3)))
    got = rows.where(F.col("p_creation_date") != dt.date(2023, 1, 2))
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())
    again = gold.gold_backfill(spark, orders, messages, "2023-01-01", "2023-01-03", run_name="resume-test", table="gold.t_backfill")
    assert again.where(F.col("p_creation_date") == dt.date(2023, 1, 2)).count() == fresh


def test_serving_stored_gold_starts_no_rebuild(spark, sf_small, odd_dir):
    gold.query_gold_sql_job(spark, sf_small)
    version = current_version(spark, conversations.GOLD_TABLE)
    gold.query_gold_sql_job(spark, sf_small)
    gold.gold_rows_for_days_job(spark, sf_small)
    assert current_version(spark, conversations.GOLD_TABLE) == version
    gold.gold_rows_for_days_job(spark, odd_dir)
    assert current_version(spark, conversations.GOLD_TABLE) != version


def test_query_gold_sql_binds_parameters(spark, sf_small):
    got = gold.query_gold_sql_job(spark, sf_small)
    total = got.agg(F.sum("orders")).first()[0]
    want = duck(sf_small).execute("SELECT count(*) FROM delivery_orders WHERE creation_time >= TIMESTAMP '2022-06-01'").fetchone()[0]
    assert total == want


def test_sample_is_a_stable_subset(spark, sf_small):
    a = gold.sampled_conversation_audit_job(spark, sf_small, fraction=0.2, seed=5)
    b = gold.sampled_conversation_audit_job(spark, sf_small, fraction=0.2, seed=5)
    rows_a, rows_b = bag(tuple(r) for r in a.collect()), bag(tuple(r) for r in b.collect())
    assert rows_a == rows_b
    full = bag(tuple(r) for r in conversations.conversation_summary_job(spark, sf_small).collect())
    n = len(full)
    assert abs(len(rows_a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    for row in set(rows_a):
        assert rows_a.count(row) <= full.count(row)


def test_repeated_rows_are_sampled_independently(spark):
    rows = spark.range(2000).selectExpr("1L AS order_id", "CAST(NULL AS string) AS city_code")
    assert 400 <= gold_reports.sample_rows(rows, 0.25).count() <= 600


def test_models_score_every_chat(spark, sf_small):
    risk_rows = risk.cancellation_risk_job(spark, sf_small)
    assert risk_rows.where(F.col("cancel_probability").isNull()).count() == 0
    assert risk_rows.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    delays = risk.response_delay_job(spark, sf_small)
    assert delays.count() == duck(sf_small).execute(
        f"SELECT count(*) FROM ({conversations.CONVERSATION_SUMMARY_SQL}) WHERE first_response_time_delay_seconds IS NOT NULL"
    ).fetchone()[0]


def test_cancellation_model_learns_a_known_pattern(spark):
    """Made-up chats: nine of ten end CANCELLED in one city, one of ten in the other."""
    n = 400
    orders = spark.range(n).selectExpr(
        "id AS order_id", "IF(id % 2 = 0, 'AAA', 'BBB') AS city_code", "TIMESTAMP_NTZ '2023-01-01 10:00:00' AS creation_time"
    )
    messages = spark.range(2 * n).selectExpr(
        "'Customer iOS' AS sender_app_type", "1L AS customer_id", "1L + id % 2 AS from_id", "2L - id % 2 AS to_id",
        "false AS chat_started_by_message", "id DIV 2 AS order_id",
        "IF((id DIV 4) % 10 = 0, (id DIV 2) % 2 = 1, (id DIV 2) % 2 = 0) AS cancelled", "2L AS courier_id",
        "TIMESTAMP_NTZ '2023-01-01 10:05:00' + make_dt_interval(0, 0, id % 2) AS message_sent_time",
    ).withColumn("order_stage", F.when(F.col("cancelled"), "CANCELLED").otherwise("DELIVERED")).drop("cancelled")
    chance = {r["city_code"]: r["p"] for r in risk.cancellation_risk(orders, messages).groupBy("city_code").agg(F.avg("cancel_probability").alias("p")).collect()}
    assert chance["AAA"] > 0.8 and chance["BBB"] < 0.2


def test_forecast_extends_history(spark, sf_small):
    got = forecast.monthly_order_forecast_job(spark, sf_small)
    kinds = {r["kind"] for r in got.collect()}
    assert kinds == {"history", "forecast"}
    assert got.where(F.col("kind") == "forecast").count() == forecast.DEFAULT_HORIZON
