"""Every job with reference SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck
from orderlake.plans import activity, extract, metrics, quality

CASES = [
    (activity.classify_message_senders_job, activity.CLASSIFIED_SENDERS_SQL),
    (activity.message_window_columns_job, activity.MESSAGE_WINDOW_COLUMNS_SQL),
    (activity.self_addressed_messages_job, activity.SELF_ADDRESSED_MESSAGES_SQL),
    (activity.sender_role_mismatch_job, activity.SENDER_ROLE_MISMATCH_SQL),
    (activity.conversation_length_histogram_job, activity.CONVERSATION_LENGTH_HISTOGRAM_SQL),
    (activity.hourly_message_volume_job, activity.HOURLY_MESSAGE_VOLUME_SQL),
    (activity.courier_daily_workload_job, activity.COURIER_DAILY_WORKLOAD_SQL),
    (activity.top_couriers_monthly_job, activity.TOP_COURIERS_MONTHLY_SQL),
    (activity.customer_contact_frequency_job, activity.CUSTOMER_CONTACT_FREQUENCY_SQL),
    (activity.customer_retention_job, activity.CUSTOMER_RETENTION_SQL),
    (activity.conversations_crossing_midnight_job, activity.CONVERSATIONS_CROSSING_MIDNIGHT_SQL),
    (activity.courier_reassignments_job, activity.COURIER_REASSIGNMENTS_SQL),
    (activity.order_stage_vocabulary_job, activity.ORDER_STAGE_VOCABULARY_SQL),
    (activity.stage_transition_counts_job, activity.STAGE_TRANSITION_COUNTS_SQL),
    (activity.conversation_sessions_job, activity.CONVERSATION_SESSIONS_SQL),
    (activity.time_to_first_courier_reply_job, activity.TIME_TO_FIRST_COURIER_REPLY_SQL),
    (activity.final_stage_distribution_job, activity.FINAL_STAGE_DISTRIBUTION_SQL),
    (activity.daily_city_kpis_job, activity.DAILY_CITY_KPIS_SQL),
    (activity.response_delay_percentiles_job, activity.RESPONSE_DELAY_PERCENTILES_SQL),
    (activity.first_sender_share_job, activity.FIRST_SENDER_SHARE_SQL),
    (activity.unanswered_conversations_job, activity.UNANSWERED_CONVERSATIONS_SQL),
    (quality.silver_chat_messages_job, quality.SILVER_CHAT_MESSAGES_SQL),
    (quality.silver_delivery_orders_job, quality.SILVER_DELIVERY_ORDERS_SQL),
    (quality.duplicate_order_ids_job, quality.DUPLICATE_ORDER_IDS_SQL),
    (quality.city_code_quality_job, quality.CITY_CODE_QUALITY_SQL),
    (quality.orphan_messages_job, quality.ORPHAN_MESSAGES_SQL),
    (quality.messages_before_order_creation_job, quality.MESSAGES_BEFORE_ORDER_CREATION_SQL),
    (quality.descriptor_duplicate_ids_job, quality.DESCRIPTOR_DUPLICATE_IDS_SQL),
    (quality.descriptor_order_reconciliation_job, quality.DESCRIPTOR_ORDER_RECONCILIATION_SQL),
    (extract.extract_delivery_orders_job, extract.EXTRACTED_DELIVERY_ORDERS_SQL),
    (extract.extract_chat_messages_job, extract.EXTRACTED_CHAT_MESSAGES_SQL),
    (extract.extract_order_descriptors_job, extract.EXTRACTED_ORDER_DESCRIPTORS_SQL),
    (extract.incremental_extract_job, extract.EXTRACTED_ORDER_RANGE_SQL),
    (extract.parallel_extract_job, extract.EXTRACTED_CHAT_MESSAGES_SQL),
    (extract.read_bronze_orders_by_path_job, extract.EXTRACTED_DELIVERY_ORDERS_SQL),
    (extract.bronze_partition_row_counts_job, extract.BRONZE_PARTITION_ROW_COUNTS_SQL),
    (metrics.descriptor_not_null_check_job, metrics.DESCRIPTOR_NOT_NULL_CHECK_SQL),
    (metrics.monthly_order_metrics_job, metrics.MONTHLY_ORDER_METRICS_SQL),
    (metrics.publish_order_metrics_job, metrics.MONTHLY_ORDER_METRICS_SQL),
    (metrics.monthly_order_counts_from_orders_job, metrics.MONTHLY_ORDER_COUNTS_FROM_ORDERS_SQL),
    (metrics.resolve_output_schema_job, metrics.RESOLVE_OUTPUT_SCHEMA_SQL),
    (metrics.load_descriptor_seed_job, metrics.LOAD_DESCRIPTOR_SEED_SQL),
    (metrics.materialize_descriptor_snapshot_job, metrics.MATERIALIZED_DESCRIPTOR_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_bag(job(spark, source), duck(source).execute(sql).fetchall())


def test_checked_build_matches_reference_sql(spark, sf_small):
    got = metrics.checked_metrics_build_job(spark, sf_small)
    assert_same_bag(got, duck(sf_small).execute(metrics.MONTHLY_ORDER_METRICS_SQL).fetchall())
