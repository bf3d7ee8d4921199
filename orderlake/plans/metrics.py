"""Metrics build: the descriptor data test, the internal monthly table and its published copy.

The build resolves each model's schema for a build target, runs the not-null data test first
and writes nothing when it fails. Tables are dropped and rebuilt on every run.

Run from the command line::

    python -m orderlake.plans.metrics --source-dir /data/source --target production
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.metrics import (
    CHECK_SINCE,
    DEFAULT_MONTH_LIMIT,
    METRICS_SINCE,
    monthly_order_counts_from_orders,
    monthly_order_metrics,
    not_null_failures,
    resolve_output_schemas,
)
from orderlake.sinks.lake import materialize_table, publish_at_location
from orderlake.sources.files import (
    BUILD_TARGETS,
    DELIVERY_ORDERS,
    DESCRIPTOR_CSV_LINES,
    MODEL_NODES,
    ORDER_DESCRIPTORS,
    read_source,
)
from orderlake.sources.seed import parse_descriptor_lines

# Models of the metrics build, as named in the model table.
INTERNAL_MODEL = "monthly_order_counts"
PUBLISHED_MODEL = "monthly_order_counts_published"
DEFAULT_TARGET = "production"

SEED_TABLE = "central_order_descriptors_odp.order_descriptors"
SEED_QUARANTINE_TABLE = "central_order_descriptors_odp.order_descriptors_quarantine"
SNAPSHOT_TABLE = "central_order_descriptors_odp.order_descriptor_snapshot"


class DataTestFailed(RuntimeError):
    """The data test found failing rows; ``failures`` holds them as a DataFrame."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def descriptor_not_null_check_job(spark: SparkSession, source_dir: str, since=CHECK_SINCE) -> DataFrame:
    """Descriptor rows from ``since`` onward without an order id; the test passes when empty."""
    return not_null_failures(read_source(spark, source_dir, ORDER_DESCRIPTORS), since)


def monthly_order_metrics_job(spark: SparkSession, source_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Orders per creation month from 2022-09-01, at most 500 months, into the internal table
    of the build target."""
    metrics = monthly_order_metrics(read_source(spark, source_dir, ORDER_DESCRIPTORS))
    schema = resolve_schema(spark, source_dir, target, INTERNAL_MODEL)
    return materialize_table(metrics, f"{schema}.{INTERNAL_MODEL}")


def monthly_order_counts_from_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per creation month straight from the orders table, to compare with the metrics."""
    return monthly_order_counts_from_orders(read_source(spark, source_dir, DELIVERY_ORDERS))


def resolve_output_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The schema every model's table is written to under every build target."""
    return resolve_output_schemas(read_source(spark, source_dir, BUILD_TARGETS), read_source(spark, source_dir, MODEL_NODES))


def resolve_schema(spark: SparkSession, source_dir: str, target: str, model: str) -> str:
    """The schema of one model under one target; raises when either is unknown or the schema
    is not a usable database name."""
    rows = (
        resolve_output_schema_job(spark, source_dir)
        .where((F.col("target_name") == target) & (F.col("model_name") == model))
        .select("output_schema")
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"no single schema for target {target!r} and model {model!r}")
    schema = rows[0][0]
    if not schema or not schema.replace("_", "").isalnum():
        raise ValueError(f"model {model!r} under target {target!r} resolves to unusable schema {schema!r}")
    return schema


def checked_metrics_build(
    spark: SparkSession,
    descriptors: DataFrame,
    targets: DataFrame,
    models: DataFrame,
    target: str = DEFAULT_TARGET,
    check_since=CHECK_SINCE,
    since=METRICS_SINCE,
    limit: int | None = DEFAULT_MONTH_LIMIT,
    only_model: str | None = None,
    internal_model: str = INTERNAL_MODEL,
    published_model: str = PUBLISHED_MODEL,
) -> DataFrame:
    """Run the data test; if it passes, rebuild the internal table, then the published one.

    On failure raises :class:`DataTestFailed` before any table is touched. ``only_model``
    rebuilds one of the two models alone. Returns the published rows (or the internal rows
    when only the internal model is rebuilt).
    """
    failures = not_null_failures(descriptors, check_since)
    if failures.limit(1).count() > 0:
        raise DataTestFailed(f"order_id is NULL in descriptors from {check_since}", failures)
    schemas = {
        r["model_name"]: r["output_schema"]
        for r in resolve_output_schemas(targets, models)
        .where((F.col("target_name") == target) & F.col("model_name").isin(internal_model, published_model))
        .collect()
    }
    for model in (internal_model, published_model):
        if not schemas.get(model):
            raise KeyError(f"no usable schema for model {model!r} under target {target!r}")
    internal_name = f"{schemas[internal_model]}.{internal_model}"
    published_name = f"{schemas[published_model]}.{published_model}"
    if only_model in (None, internal_model):
        stored = materialize_table(monthly_order_metrics(descriptors, since, limit), internal_name)
        if only_model == internal_model:
            return stored
    if only_model not in (None, published_model):
        raise KeyError(f"unknown model {only_model!r}")
    internal = spark.read.table(internal_name)
    return materialize_table(internal, published_name)


def checked_metrics_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checked build for the production target with the default cut-offs."""
    return checked_metrics_build(
        spark,
        read_source(spark, source_dir, ORDER_DESCRIPTORS),
        read_source(spark, source_dir, BUILD_TARGETS),
        read_source(spark, source_dir, MODEL_NODES),
    )


def publish_order_metrics_job(
    spark: SparkSession, source_dir: str, target: str = DEFAULT_TARGET, model: str = PUBLISHED_MODEL
) -> DataFrame:
    """Rebuild the internal metrics and republish them unchanged as ``model``, both in the target's schemas."""
    internal = monthly_order_metrics_job(spark, source_dir, target)
    return materialize_table(internal, f"{resolve_schema(spark, source_dir, target, model)}.{model}")


# Storage layout of published data products: <root>/<folder>/<product id>.
PRODUCT_FOLDER = "data_products"
PRODUCT_ID = "order_metrics"


def publish_at_location_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the monthly metrics product in its own database at ``<root>/data_products/order_metrics``.

    ``root`` defaults to the session's warehouse folder. The database name is the schema the
    published model resolves to under the production target.
    """
    metrics = monthly_order_metrics(read_source(spark, source_dir, ORDER_DESCRIPTORS), limit=None)
    schema = resolve_schema(spark, source_dir, DEFAULT_TARGET, PUBLISHED_MODEL)
    base = root or spark.conf.get("spark.sql.warehouse.dir")
    return publish_at_location(metrics, f"{schema}_{PRODUCT_ID}", PUBLISHED_MODEL, base, PRODUCT_FOLDER, PRODUCT_ID)


def load_descriptor_seed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw CSV seed lines, replace the seed table with the valid rows and the
    quarantine table with the rest; return the seed rows."""
    parsed, quarantine = parse_descriptor_lines(read_source(spark, source_dir, DESCRIPTOR_CSV_LINES))
    materialize_table(quarantine, SEED_QUARANTINE_TABLE)
    return materialize_table(parsed, SEED_TABLE)


def materialize_descriptor_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and rebuild a stored copy of the order descriptors; its schema may change freely."""
    return materialize_table(read_source(spark, source_dir, ORDER_DESCRIPTORS), SNAPSHOT_TABLE)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Checked monthly order metrics build.")
    parser.add_argument("--source-dir", required=True)
    parser.add_argument("--target", default=DEFAULT_TARGET)
    parser.add_argument("--check-since", default=CHECK_SINCE.isoformat())
    parser.add_argument("--since", default=METRICS_SINCE.isoformat())
    parser.add_argument("--limit", type=int, default=DEFAULT_MONTH_LIMIT)
    parser.add_argument("--model", default=None, help="rebuild only this model")
    args = parser.parse_args(argv)

    from orderlake.session import build_session

    spark = build_session("checked metrics build")
    checked_metrics_build(
        spark,
        read_source(spark, args.source_dir, ORDER_DESCRIPTORS),
        read_source(spark, args.source_dir, BUILD_TARGETS),
        read_source(spark, args.source_dir, MODEL_NODES),
        target=args.target,
        check_since=dt.date.fromisoformat(args.check_since),
        since=dt.date.fromisoformat(args.since),
        limit=args.limit,
        only_model=args.model,
    )


if __name__ == "__main__":
    main()


# Reference SQL for DuckDB over the source tables, one statement per job above.
DESCRIPTOR_NOT_NULL_CHECK_SQL = """
SELECT order_id, p_creation_month FROM order_descriptors
WHERE p_creation_month >= DATE '2022-11-01' AND order_id IS NULL
"""

MONTHLY_ORDER_METRICS_SQL = """
SELECT p_creation_month, count(*) AS num_orders FROM order_descriptors
WHERE p_creation_month >= DATE '2022-09-01' GROUP BY 1 ORDER BY 1 LIMIT 500
"""

# The rows that the published table has after a checked build: none if the data test fails.
CHECKED_METRICS_BUILD_SQL = """
SELECT p_creation_month, count(*) AS num_orders FROM order_descriptors
WHERE p_creation_month >= DATE '2022-09-01'
  AND NOT EXISTS (SELECT 1 FROM order_descriptors WHERE p_creation_month >= DATE '2022-11-01' AND order_id IS NULL)
GROUP BY 1 ORDER BY 1 LIMIT 500
"""

MONTHLY_ORDER_COUNTS_FROM_ORDERS_SQL = """
SELECT CAST(date_trunc('month', creation_time) AS DATE) AS month_start, count(*) AS order_rows,
       count(DISTINCT order_id) AS distinct_orders
FROM delivery_orders WHERE creation_time IS NOT NULL GROUP BY 1
"""

RESOLVE_OUTPUT_SCHEMA_SQL = r"""
SELECT t.target_name, m.model_name,
       CASE WHEN m.custom_schema IS NOT NULL AND (t.target_name = 'production' OR starts_with(t.target_name, 'local'))
            THEN regexp_replace(m.custom_schema, '^\s+|\s+$', '', 'g') ELSE t.default_schema END AS output_schema
FROM build_targets t, model_nodes m
"""

MATERIALIZED_DESCRIPTOR_SNAPSHOT_SQL = "SELECT order_id, p_creation_month FROM order_descriptors"

LOAD_DESCRIPTOR_SEED_SQL = r"""
WITH l AS (SELECT line_no, regexp_replace(line, '\r$', '') AS text FROM descriptor_csv_lines WHERE line_no > 1),
f AS (SELECT line_no, string_split(text, ',') AS parts FROM l WHERE text <> ''),
u AS (SELECT line_no, len(parts) AS n,
             regexp_replace(regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g'), '^"(.*)"$', '\1') AS a,
             regexp_replace(regexp_replace(coalesce(parts[2], ''), '^[ \t]+|[ \t]+$', '', 'g'), '^"(.*)"$', '\1') AS b
      FROM f)
SELECT line_no, CASE WHEN a = '' THEN NULL ELSE TRY_CAST(a AS BIGINT) END AS order_id,
       CASE WHEN b = '' THEN NULL ELSE TRY_CAST(b AS DATE) END AS p_creation_month
FROM u
WHERE n = 2
  AND (a = '' OR (regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL))
  AND (b = '' OR (regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(b AS DATE) IS NOT NULL))
"""
