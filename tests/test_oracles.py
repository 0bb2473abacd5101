"""Every query that has its own SQL statement equals DuckDB running that statement."""

import os

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import cdc, identity, messages, people, temperature, topics

QUERIES = [
    (temperature, "temperature_alerts"), (temperature, "sensor_alerts"),
    (temperature, "temperature_alerts_publish"), (temperature, "temperature_max_changelog"),
    (temperature, "parsed_readings"), (temperature, "invalid_reading_quarantine"),
    (temperature, "sensor_reading_stats"), (temperature, "sensor_reading_anomalies"),
    (temperature, "sensor_window_max"), (temperature, "table_latest"), (temperature, "late_readings"),
    (temperature, "sensor_reading_gaps"), (topics, "consumer_group_lag"),
    (identity, "identity_table_current"), (identity, "identity_enrichment"),
    (identity, "unregistered_activity"), (identity, "identity_coverage_daily"),
    (identity, "identity_snapshot_enrichment"), (identity, "registration_history"),
    (identity, "rekey_through_topic"), (identity, "device_sharing"),
    (cdc, "cdc_routing"), (cdc, "cdc_ddl_log"), (cdc, "cdc_table_schemas"), (cdc, "cdc_change_counts"),
    (messages, "message_decode_lenient"), (messages, "message_hold_back"), (messages, "message_dedup"),
    (messages, "message_render"), (messages, "message_roundtrip"),
    (temperature, "sensor_alert_episodes"), (identity, "identity_enrichment_late_policy"), (messages, "message_retry_replay"),
    (people, "identity_erasure"), (people, "registration_retention"),
    (topics, "topic_scan"), (topics, "topic_scan_from"), (topics, "consumer_lag"),
    (topics, "offset_resets"), (topics, "partition_offset_summary"),
    (topics, "duplicate_deliveries"), (topics, "hourly_topic_volume"), (topics, "record_audit"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_query_matches_sql(spark, data_dir, dataset, module, name):
    source = os.path.join(data_dir, dataset)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(getattr(module, name)(spark, source), duck(source, sql))
