"""Jobs over ordered runs of records against plain-Python models, also with one busy key, and retries."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.frames import at, records
from tidewater.plans import cdc, identity, identity_graph, messages, temperature
from tidewater.sources.records import RETRY_SCHEMA

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_lost_changes(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    changes = [r for r in cdc.cdc_row_changes(spark, source).collect() if r.pk is not None and r.es is not None]
    last, expected = {}, []

    def columns(row):
        return {k: v for k, v in (row or {}).items() if v is not None}

    for r in sorted(changes, key=lambda r: (r.es, r.partition, r.offset, r.row_index)):
        key = (r.database, r.table_name, r.pk)
        before, last[key] = last.get(key), r
        if before is None:
            continue
        if r.type == "INSERT":
            problem = "exists" if before.type != "DELETE" else None
        elif before.type == "DELETE":
            problem = "missing"
        else:
            problem = "differs" if columns(r.before) != columns(before.after) else None
        if problem:
            expected.append((r.partition, r.offset, r.row_index, *key, before.partition, before.offset, problem))
    assert sorted(map(tuple, cdc.cdc_lost_changes(spark, source).collect())) == sorted(expected)
    assert expected


def sessions(rows, gap=datetime.timedelta(minutes=30)):
    """rows: (component, timestamp, phone, device)."""
    by_component, found = defaultdict(list), []
    for component, *row in rows:
        by_component[component].append(row)
    for component, own in by_component.items():
        own.sort(key=lambda r: r[0])
        cuts = [i for i in range(len(own)) if i == 0 or own[i][0] - own[i - 1][0] > gap]
        for a, b in zip(cuts, [*cuts[1:], len(own)]):
            part = own[a:b]
            found.append((component, part[0][0], part[-1][0], len(part), len({r[1] for r in part if r[1]}), len({r[2] for r in part if r[2]})))
    return sorted(found)


@pytest.mark.parametrize("dataset", DATASETS)
def test_activity_sessions(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    component = {(r.node_type, r.node_value): r.component for r in identity_graph.identity_graph_components(spark, source).collect()}
    rows = []
    for r in identity.identity_decode(spark, source).where("source = 'activity' and not is_corrupt").collect():
        nodes = [(kind, v) for kind, v in (("phone", r.phone), ("device", r.device_id), ("idcard", r.id_card)) if v]
        if nodes:
            rows.append((component[nodes[0]], r.timestamp, r.phone, r.device_id))
    assert sorted(map(tuple, identity_graph.identity_activity_sessions(spark, source).collect())) == sessions(rows)


def test_sessions_end_after_more_than_the_gap(spark):
    minute = 60_000
    acts = [(0, i, ms, None, '{"phone": "1"}') for i, ms in enumerate([0, 30 * minute, 60 * minute + 1, 60 * minute + 1, 200 * minute])]
    found = identity_graph.activity_sessions(records(spark, "r", []), records(spark, "a", acts)).collect()
    assert sorted(r.activities for r in found) == [1, 2, 2]


def test_episodes_of_one_busy_sensor(spark):
    """Made-up readings of one sensor, half of them at the same time, spread over several parts."""
    values = [str(15 + (i * i) % 11) for i in range(400)]
    rows = [(0, i, i if i % 2 else 7, "hot", v) for i, v in enumerate(values)] + [(1, 0, 3, None, "99"), (1, 1, 3, "hot", "x")]
    expected, run = [], []
    ordered = sorted((r for r in rows if r[3] and r[4] != "x"), key=lambda r: (r[2], r[0], r[1]))
    for r in [*ordered, None]:
        if r and int(r[4]) > 20:
            run.append(r)
        elif run:
            expected.append((run[0][0], run[0][1], len(run), max(int(x[4]) for x in run), r and r[2]))
            run = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = temperature.alert_episodes(records(spark, "t", rows)).withColumn("ms", F.unix_millis("cleared_at") - F.unix_millis(F.lit(at(0)))).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.first_partition, r.first_offset, r.readings, r.peak, r.ms) for r in found) == sorted(expected)


def test_merging_retries_again_changes_nothing(spark, tmp_path):
    rows = [(0, i, i, None, f'{{"id": "{v}"}}') for i, v in enumerate(["3", "3", "3", "4"])] + [(0, 9, 9, None, "{")]
    store = messages.message_store(str(tmp_path / "messages"))
    store.replace(messages.classify(records(spark, "m", rows)).withColumn("attempts", F.lit(0).cast("long"))
                  .withColumn("withheld", F.col("status") == "held"))
    log = [("m", 0, 0, at(1), False, ""), ("m", 0, 0, at(2), True, None), ("m", 0, 0, at(2), True, None), ("m", 0, 1, at(1), None, None),
           ("m", 0, 3, at(1), False, None), ("m", 0, 77, at(1), True, None), ("other", 0, 2, at(1), True, None)]
    retries = spark.createDataFrame(log, RETRY_SCHEMA)
    once = sorted((r.offset, r.status, r.attempts) for r in messages.merge_retries(store, retries).collect())
    assert once == [(0, "accepted", 2), (1, "held", 1), (2, "held", 0), (3, "accepted", 0), (9, "invalid", 0)]
    assert sorted((r.offset, r.status, r.attempts) for r in messages.merge_retries(store, retries).collect()) == once


def test_records_are_decoded_once_for_nodes_and_links(spark):
    # Made-up identities.
    acts = records(spark, "a", [(0, 1, 0, None, '{"Phone":"p1","DeviceId":"d1"}'), (0, 2, 0, None, '{"Phone":"p2"}')])
    nodes, edges = identity_graph.graph(identity_graph.record_nodes(records(spark, "r", []), acts))
    assert nodes.inputFiles() and sorted(nodes.inputFiles()) == sorted(edges.inputFiles())
    assert {r["node"] for r in nodes.collect()} == {"phone:p1", "device:d1", "phone:p2"}
    assert [tuple(r) for r in edges.collect()] == [("device:d1", "phone:p1")]
