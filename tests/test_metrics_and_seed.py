"""Metrics build rules, schema routing per target, and parsing of the CSV seed lines."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlake.plans.metrics import DataTestFailed, checked_metrics_build
from orderlake.sources.seed import parse_descriptor_lines

DESC = "order_id bigint, p_creation_month date"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


TARGETS = "target_name string, default_schema string, catalog string, host string"
MODELS = "model_name string, custom_schema string, materialized string, layer string"


def config(spark):
    # Made-up build targets and model schemas for the routing rules.
    targets = spark.createDataFrame(
        [(n, f"default_{i}", "lake", "h") for i, n in enumerate(
            ["production", "production-sandbox", "development-sandbox", "local", "localhost", "local-setup",
             "Production", "qa-local", "local ", "localdev", "staging"]
        )],
        TARGETS,
    )
    models = spark.createDataFrame(
        [("internal_m", " metrics_internal\t", "table", "internal"), ("published_m", "metrics_public", "table", "published"),
         ("no_schema", None, "table", "internal"), ("empty", "", "table", "published")],
        MODELS,
    )
    return targets, models


def test_failed_check_writes_nothing(spark):
    targets, models = config(spark)
    bad = spark.createDataFrame([(None, d("2022-12-01")), (1, d("2022-12-01"))], DESC)
    with pytest.raises(DataTestFailed) as failed:
        checked_metrics_build(spark, bad, targets, models, internal_model="internal_m", published_model="published_m")
    assert failed.value.failures.count() == 1
    assert not spark.catalog.tableExists("metrics_internal.internal_m")
    good = spark.createDataFrame([(None, d("2022-10-01")), (1, d("2022-12-01"))], DESC)
    out = checked_metrics_build(spark, good, targets, models, internal_model="internal_m", published_model="published_m")
    assert sorted(tuple(r) for r in out.collect()) == [(d("2022-10-01"), 1), (d("2022-12-01"), 1)]
    assert spark.catalog.tableExists("metrics_public.published_m")


def test_seed_lines(spark):
    # Made-up CSV lines covering each parsing rule.
    lines = [
        (1, '﻿"order_id","p_creation_month"'),
        (2, '"42","2023-03-01"'),
        (3, '"","2023-05-01"'),
        (4, "43,2023-02-01"),
        (5, ""),
        (6, '"44","2023-04-01"\r'),
        (7, ' "45" , "2022-09-01" '),
        (8, '"46",""'),
        (9, '"#47","2023-03-01"'),
        (10, '"48","2023-05"'),
        (11, '"49","2023-05-01","extra"'),
        (12, '"99999999999999999999","2023-05-01"'),
        (13, '"50","2023-02-30"'),
        (14, "\r"),
    ]
    parsed, quarantine = parse_descriptor_lines(spark.createDataFrame(lines, "line_no bigint, line string"))
    assert sorted(tuple(r) for r in parsed.collect()) == [
        (2, 42, d("2023-03-01")), (3, None, d("2023-05-01")), (4, 43, d("2023-02-01")),
        (6, 44, d("2023-04-01")), (7, 45, d("2022-09-01")), (8, 46, None),
    ]
    assert sorted(r[0] for r in quarantine.collect()) == [9, 10, 11, 12, 13]


def test_publish_routes_by_target(spark, sf_small):
    from orderlake.plans.metrics import PUBLISHED_MODEL, publish_order_metrics_job

    for target, schema in (("production", "metrics_public"), ("staging", "staging_default"), ("local-setup", "metrics_public")):
        rows = publish_order_metrics_job(spark, sf_small, target=target)
        assert spark.catalog.tableExists(f"{schema}.{PUBLISHED_MODEL}")
        assert rows.count() == spark.read.table(f"{schema}.{PUBLISHED_MODEL}").count() > 0
