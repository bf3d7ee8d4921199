"""Approximate queries against exact answers, and connected components against union-find."""

from __future__ import annotations

import math

from conftest import duck
from orderlake.operators.graph import connected_components
from orderlake.plans import activity
from orderlake.plans.conversations import CONVERSATION_SUMMARY_SQL


def test_approx_distinct_customers_within_5_percent(spark, sf_mid):
    got = {r[0]: r[1] for r in activity.approx_distinct_customers_job(spark, sf_mid).collect()}
    exact = dict(
        duck(sf_mid)
        .execute(
            """SELECT CAST(date_trunc('month', message_sent_time) AS DATE), count(DISTINCT customer_id)
               FROM chat_messages WHERE message_sent_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_distinct_couriers_within_bounds(spark, sf_mid):
    got = {r[0]: r[1] for r in activity.approx_distinct_couriers_job(spark, sf_mid).collect()}
    exact = dict(
        duck(sf_mid)
        .execute(
            """SELECT CAST(message_sent_time AS DATE), count(DISTINCT courier_id) FROM chat_messages
               WHERE message_sent_time IS NOT NULL AND courier_id IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_match_exact_shares(spark, odd_dir):
    got = {r[0]: r[1] for r in activity.approx_heavy_hitter_orders_job(spark, odd_dir).collect()}
    counts = duck(odd_dir).execute(
        "SELECT order_id, count(*) FROM chat_messages WHERE order_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(c for _, c in counts)
    exact = dict(counts)
    assert {o for o, c in counts if c >= 0.01 * total} <= got.keys()
    assert all(exact[o] >= 0.009 * total for o in got)
    assert all(abs(got[o] - exact[o]) <= 0.001 * total for o in got)


def test_heavy_hitters_on_built_skew(spark):
    rows = [(1,)] * 500 + [(2,)] * 30 + [(i,) for i in range(3, 2000)]
    df = spark.createDataFrame(rows, "order_id bigint").repartition(7)
    from orderlake.operators.sketches import heavy_hitters

    got = {r[0]: r[1] for r in heavy_hitters(df, "order_id", 0.01, counters=150).collect()}
    assert got == {1: 500, 2: 30}


def test_approx_delay_quantiles_rank_tolerance(spark, sf_small):
    got = {r[0]: r for r in activity.approx_delay_quantiles_job(spark, sf_small).collect()}
    values = duck(sf_small).execute(
        f"SELECT city_code, list_sort(list(first_response_time_delay_seconds)) FROM ({CONVERSATION_SUMMARY_SQL}) "
        "WHERE first_response_time_delay_seconds IS NOT NULL GROUP BY 1"
    ).fetchall()
    for city, vals in values:
        n = len(vals)
        row = got[city]
        assert row["conversations"] == n
        for p, v in ((0.5, row["approx_p50_delay_seconds"]), (0.9, row["approx_p90_delay_seconds"])):
            target = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_on_built_graph(spark):
    edges = [(1, 10), (2, 10), (3, 11), (11, 4), (4, 12), (5, 5), (6, 13), (13, 7), (7, 14), (14, 8), (8, 15)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_components_on_chat_graph(spark, sf_small):
    got = {r[0]: r[1] for r in activity.courier_customer_components_job(spark, sf_small).collect()}
    edges = duck(sf_small).execute(
        "SELECT DISTINCT customer_id, courier_id FROM chat_messages WHERE customer_id IS NOT NULL AND courier_id IS NOT NULL"
    ).fetchall()
    assert got == union_find(edges)


def test_a_long_path_is_one_component(spark):
    rows = [(i, i + 1) for i in range(1, 1000)] + [(5000, 5000), (None, 7)]
    found = connected_components(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()
    assert {r["component_id"] for r in found if r["user_id"] <= 1000} == {1}
    assert {(r["user_id"], r["component_id"]) for r in found if r["user_id"] > 1000} == {(5000, 5000)}
    assert len(found) == 1001
