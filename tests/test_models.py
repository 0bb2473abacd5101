"""Queries without SQL statements, against plain-Python models of their definitions."""

import collections
import os

import pytest

from tests import models
from tidewater.plans import cdc, identity, identity_graph, temperature

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_identity_decode(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    want = {}
    for table, name in [("registration_records", "registration"), ("activity_records", "activity")]:
        for r in models.distinct_rows(source, table).itertuples():
            obj = models.parse_object(r.value)
            fields = models.identity(obj) if obj is not None else (None, None, None)
            want[(name, r.partition, r.offset)] = (*fields, obj is None)
    got = {(r.source, r.partition, r.offset): (r.phone, r.device_id, r.id_card, r.is_corrupt)
           for r in identity.identity_decode(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_cdc_decode_rows_fields_and_mirror(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    events = {}
    for r in models.distinct_rows(source, "change_records").itertuples():
        events[(r.partition, r.offset)] = models.parse_object(r.value)

    decoded = {(r.partition, r.offset): r for r in cdc.cdc_decode(spark, source).collect()}
    assert set(decoded) == set(events)
    for pos, obj in events.items():
        row = decoded[pos]
        assert row.is_corrupt == (obj is None)
        if obj is not None:
            assert (row.database, row.table_name, row.batch_id, row.es, row.ts, row.is_ddl, row.type) == (
                obj.get("database"), obj.get("table"), obj.get("id"), obj.get("es"), obj.get("ts"),
                obj.get("isDdl"), obj.get("type"))
            assert row.data == obj.get("data") and row.old == obj.get("old")
            assert row.pk_names == obj.get("pkNames") and row.mysql_type == obj.get("mysqlType")

    want_rows, want_fields, changes = {}, {}, []
    for (p, o), obj in events.items():
        if obj is None or obj.get("isDdl") is True or obj.get("data") is None:
            continue
        t = obj.get("type")
        if t not in ("INSERT", "UPDATE", "DELETE"):
            continue
        old = obj.get("old") or []
        for i, element in enumerate(obj["data"]):
            pk = models.first_pk(element, obj.get("pkNames"))
            before = None
            if t == "DELETE":
                before = element
            elif t == "UPDATE":
                prev = old[i] if i < len(old) else None
                before = element if prev is None or element is None else {**element, **prev}
            after = None if t == "DELETE" else element
            want_rows[(p, o, i)] = (pk, before, after)
            if t == "UPDATE" and obj.get("old") is not None and i < len(old) and old[i] is not None:
                for c, v in old[i].items():
                    want_fields[(p, o, i, c)] = (pk, v, (element or {}).get(c))
            if pk is not None:
                changes.append(((obj.get("database"), obj.get("table"), pk), (obj.get("es"), p, o, i), t, element))
    got_rows = {(r.partition, r.offset, r.row_index): (r.pk, r.before, r.after)
                for r in cdc.cdc_row_changes(spark, source).collect()}
    assert got_rows == want_rows
    got_fields = {(r.partition, r.offset, r.row_index, r.column_name): (r.pk, r.old_value, r.new_value)
                  for r in cdc.cdc_field_changes(spark, source).collect()}
    assert got_fields == want_fields

    mirror = {}
    for key, order, t, element in sorted(changes, key=lambda c: (c[0][0] or "", c[0][1] or "", c[0][2],
                                                                 tuple(-1 if x is None else x for x in c[1]))):
        mirror[key] = None if t == "DELETE" else (element, order[0])
    want_mirror = {k: v for k, v in mirror.items() if v is not None}
    got_mirror = {(r.database, r.table_name, r.pk): (r.row, r.last_es)
                  for r in cdc.cdc_apply_snapshot(spark, source).collect()}
    assert got_mirror == want_mirror


def _rank_ok(values, q, got, n):
    s = sorted(values)
    exact = q * (n - 1)
    lo, hi = exact - 0.01 * n - 1, exact + 0.01 * n + 1
    return any(lo <= i <= hi for i, v in enumerate(s) if v == got)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_quantiles(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    groups = collections.defaultdict(list)
    for r in models.distinct_rows(source, "change_records").itertuples():
        obj = models.parse_object(r.value)
        if obj is None or obj.get("es") is None or obj.get("ts") is None:
            continue
        groups[(obj.get("database"), obj.get("table"))].append(obj["ts"] - obj["es"])
    got = cdc.cdc_latency_quantiles_approx(spark, source).collect()
    assert {(r.database, r.table_name) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.database, r.table_name)]
        assert r.events == len(vals)
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            assert _rank_ok(vals, q, v, len(vals))

    readings = collections.defaultdict(list)
    df = models.distinct_rows(source, "reading_records")
    valid = temperature.parse_readings(spark.read.parquet(os.path.join(source, "reading_records.parquet")))
    for r in valid.where("valid AND sensor IS NOT NULL").collect():
        readings[(r.sensor, r.timestamp.date())].append(r.reading)
    got = temperature.sensor_reading_quantiles_approx(spark, source).collect()
    assert len(got) == len(readings)
    for r in got:
        vals = readings[(r.sensor, r.day)]
        assert r.readings == len(vals)
        assert _rank_ok(vals, 0.5, r.p50, len(vals)) and _rank_ok(vals, 0.9, r.p90, len(vals))
    assert len(df) > 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_graph_components_and_devices(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    devices_per_day = collections.defaultdict(set)
    for table in ["registration_records", "activity_records"]:
        for r in models.distinct_rows(source, table).itertuples():
            obj = models.parse_object(r.value)
            if obj is None:
                continue
            phone, device, card = models.identity(obj)
            if table == "activity_records" and device not in (None, ""):
                devices_per_day[r.timestamp.tz_convert("UTC").date()].add(device)
            nodes = [f"{t}:{v}" for t, v in [("phone", phone), ("device", device), ("idcard", card)]
                     if isinstance(v, str) and v != ""]
            for n in nodes:
                parent.setdefault(n, n)
            for n in nodes[1:]:
                a, b = find(nodes[0]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    got = {f"{r.node_type}:{r.node_value}": r.component
           for r in identity_graph.identity_graph_components(spark, source).collect()}
    assert got == want

    approx = {r.day: r.devices for r in identity.distinct_devices_approx(spark, source).collect()}
    assert set(approx) == set(devices_per_day)
    for day, n in approx.items():
        assert abs(n - len(devices_per_day[day])) <= 0.05 * len(devices_per_day[day])


def test_published_identities_match_enrichment(spark, data_dir):
    import json
    source = os.path.join(data_dir, "sf0.01")
    enriched = {(r.partition, r.offset): r for r in identity.identity_enrichment(spark, source).collect()}
    published = identity.identity_enrichment_publish(spark, source).collect()
    assert len(published) == len(enriched)
    for r in published:
        e = enriched[(r.source_partition, r.source_offset)]
        want = {k: v for k, v in [("Phone", e.phone), ("DeviceId", e.device_id), ("IdCard", e.id_card)]
                if v is not None}
        assert r.key == e.phone
        assert json.loads(r.value) == want
        assert list(json.loads(r.value)) == list(want)
        assert " " not in r.value.replace(e.phone or "", "").replace(e.device_id or "", "").replace(e.id_card or "", "")
