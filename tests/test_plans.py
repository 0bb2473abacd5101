"""Plan shape: batch jobs stay in the JVM, never pair rows, never funnel into one task."""

import os

import pytest

from tidewater.plans import cdc, forecast, identity, messages, people, temperature, topics, words

BATCH = [
    (temperature, n) for n in ["temperature_alerts", "sensor_alerts", "temperature_max_changelog",
                               "parsed_readings", "sensor_reading_stats", "sensor_reading_anomalies",
                               "sensor_reading_quantiles_approx", "sensor_window_max", "table_latest",
                               "late_readings", "sensor_reading_gaps", "sensor_alert_episodes"]
] + [
    (words, n) for n in ["word_count", "tokenize_lines", "word_top_k", "word_count_hourly",
                         "word_count_changelog", "distinct_words_approx"]
] + [
    (identity, n) for n in ["identity_decode", "identity_table_current", "identity_enrichment",
                            "identity_snapshot_enrichment", "unregistered_activity",
                            "identity_coverage_daily", "registration_history", "device_sharing",
                            "distinct_devices_approx", "identity_enrichment_late_policy"]
] + [
    (cdc, n) for n in ["cdc_decode", "cdc_ddl_log", "cdc_row_changes", "cdc_field_changes",
                       "cdc_table_schemas", "cdc_change_counts", "cdc_latency_quantiles_approx",
                       "cdc_lost_changes"]
] + [
    (messages, n) for n in ["message_decode_lenient", "message_dedup", "message_render"]
] + [
    (topics, n) for n in ["topic_scan", "topic_scan_from", "consumer_lag", "offset_resets",
                          "partition_offset_summary", "duplicate_deliveries", "hourly_topic_volume",
                          "record_audit", "consumer_group_lag"]
] + [(forecast, "sensor_temperature_forecast"), (people, "registration_retention")]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_plan_shape(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"
    if name != "word_top_k":  # its rank window only sees the k winners
        assert "SinglePartition" not in plan, f"{name} funnels rows into one partition"


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = temperature.sensor_alerts(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp,key:string,value:string>" in plan
    assert "IsNotNull(key)" in plan and "IsNotNull(value)" in plan


def test_dedup_is_a_hash_aggregate(spark, data_dir):
    from tidewater.sources.records import distinct_records, read_dump
    df = distinct_records(read_dump(spark, os.path.join(data_dir, "sf0.001"), "reading_records"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan
