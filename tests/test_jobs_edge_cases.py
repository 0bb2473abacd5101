"""Jobs on small hand-built inputs with the awkward cases spelled out."""

import pytest

from tests.frames import records
from tidewater.plans import cdc, identity, identity_graph, messages, temperature


def test_alert_threshold_is_strict_and_after_the_maximum(spark):
    # Made-up readings: (partition, offset, ms, key, value).
    rows = [(0, 0, 0, "s", "18"), (0, 1, 1000, "s", "25"), (0, 2, 2000, "s", "abc"),
            (0, 3, 4999, "s", "22"), (0, 4, 5000, "s", "20"), (0, 5, 10000, None, "21"),
            (0, 6, 3000, "s", "30"), (0, 6, 3000, "s", "30"), (1, 0, 11000, "t", " 99")]
    recs = records(spark, "iot-temperature", rows)
    alerts = {(r.window_start_ms - 1704067200000, r.max_temp) for r in temperature.alerts(recs).collect()}
    assert alerts == {(0, 30), (10000, 21)}
    changelog = sorted((r.offset, r.max_temp) for r in temperature.max_changelog(recs).collect())
    # 18 and the 20-window stay silent; 22 repeats the unchanged maximum 25.
    assert changelog == [(1, 25), (3, 30), (5, 21), (6, 30)]


def test_latest_value_and_tombstones(spark):
    rows = [(0, 1, 0, "a", "1"), (0, 2, 10, "b", "2"), (0, 3, 20, "a", "3"),
            (0, 4, 30, "b", None), (0, 5, 40, None, "9"), (0, 3, 20, "a", "3")]
    got = [(r.key, r.value) for r in temperature.latest_values(records(spark, "t", rows)).collect()]
    assert got == [("a", "3")]


def test_lateness_uses_partition_stream_time(spark):
    day = 86_400_000
    rows = [(0, 1, 0, "s", "5"), (0, 2, 2 * day, "s", "6"), (0, 3, 4000, "s", "99"),
            (0, 4, 2 * day + 1000, "s", "x"), (1, 1, 0, "s", "7")]
    got = [(r.offset, r.lag_ms) for r in temperature.late(records(spark, "t", rows)).collect()]
    assert got == [(3, 2 * day - 4000)]


IDENTITY_SEQUENCE = [  # made-up registrations (side 0) and activity (side 1), one ms apart
    (1, '{"Phone":"1","DeviceId":"x"}'),
    (0, '{"Phone":"1","DeviceId":"d1","IdCard":"c1"}'),
    (1, '{"Phone":"1","DeviceId":"x"}'),
    (0, '{"Phone":"1","IdCard":"c2"}'),
    (1, '{"phone":"1","deviceId":"y"}'),
    (0, '{"DeviceId":"d9"}'),
    (1, '{"DeviceId":"d9"}'),
    (1, '{"Phone":"1","DeviceId":"d'),
]


def _identity_frames(spark, extra_regs=(), extra_acts=()):
    regs = [(0, seq, seq, None, v) for seq, (side, v) in enumerate(IDENTITY_SEQUENCE) if side == 0]
    acts = [(0, seq, seq, None, v) for seq, (side, v) in enumerate(IDENTITY_SEQUENCE) if side == 1]
    return (records(spark, "id-registrations", regs + list(extra_regs)),
            records(spark, "id-activity", acts + list(extra_acts)))


def test_enrichment_sequence(spark):
    regs, acts = _identity_frames(spark)
    got = sorted((r.offset, r.device_id, r.id_card, r.registered)
                 for r in identity.enrich(regs, acts).collect())
    assert got == [(0, "x", None, False), (2, "d1", "c1", True), (4, "y", "c2", True)]


def test_enrichment_removal_and_tie_order(spark):
    regs, acts = _identity_frames(
        spark,
        extra_regs=[(0, 20, 100, "1", None), (0, 21, 200, None, '{"Phone":"1","DeviceId":"z"}')],
        extra_acts=[(0, 30, 150, None, '{"Phone":"1"}'), (0, 31, 200, None, '{"Phone":"1"}')])
    got = {r.offset: (r.device_id, r.registered) for r in identity.enrich(regs, acts).collect()}
    assert got[30] == (None, False)
    # Same timestamp: the registration applies before the activity.
    assert got[31] == ("z", True)
    table = {r.phone: r.device_id for r in identity.current_table(regs).collect()}
    assert table == {"1": "z"}
    history = sorted((r.source_offset, r.valid_to is not None) for r in identity.history(regs).collect())
    assert history == [(1, True), (3, True), (21, False)]


def test_skewed_phone_scan_matches_unbucketed(spark):
    # One phone carries every record; tiny buckets spread it across many scan groups.
    regs = [(0, i, i * 10, None, f'{{"Phone":"p","DeviceId":"d{i}"}}') for i in range(0, 400, 7)]
    acts = [(1, i, i * 10 + 5, None, '{"Phone":"p"}') for i in range(400)]
    r, a = records(spark, "id-registrations", regs), records(spark, "id-activity", acts)
    fine = {x.offset: x.device_id for x in identity.enrich(r, a, bucket_micros=20_000).collect()}
    coarse = {x.offset: x.device_id for x in identity.enrich(r, a, bucket_micros=10 ** 12).collect()}
    assert fine == coarse
    assert fine[0] == "d0" and fine[6] == "d0" and fine[7] == "d7" and fine[399] == "d399"


def test_cdc_rows_fields_and_mirror(spark):
    events = [  # made-up change events
        (0, 1, 0, None, '{"database":"shop","table":"item","es":1,"type":"INSERT","pkNames":["id"],'
                        '"data":[{"id":"1","n":"1"},{"id":"2","n":"2"}]}'),
        (0, 2, 0, None, '{"database":"shop","table":"item","es":2,"type":"UPDATE","pkNames":["id"],'
                        '"data":[{"id":"1","n":"5"}],"old":[{"n":"1"}]}'),
        (0, 3, 0, None, '{"database":"shop","table":"item","es":3,"type":"DELETE","pkNames":["id"],'
                        '"data":[{"id":"2","n":"2"}]}'),
        (0, 4, 0, None, '{"database":"shop","table":"item","es":4,"isDdl":true,"type":"ALTER"}'),
        (0, 5, 0, None, '{"database":"shop","table":"item","es":5,"type":"insert","data":[{"id":"9"}]}'),
        (0, 6, 0, None, None),
    ]
    recs = records(spark, "db-binlog", events)
    rows = {(r.offset, r.row_index): (r.pk, r.before, r.after) for r in cdc.row_changes(recs).collect()}
    assert rows[(2, 0)] == ("1", {"id": "1", "n": "1"}, {"id": "1", "n": "5"})
    assert rows[(3, 0)] == ("2", {"id": "2", "n": "2"}, None)
    assert rows[(1, 1)] == ("2", None, {"id": "2", "n": "2"})
    assert len(rows) == 4
    fields = [(r.column_name, r.old_value, r.new_value) for r in cdc.field_changes(recs).collect()]
    assert fields == [("n", "1", "5")]
    mirror = [(r.pk, r.row, r.last_es) for r in cdc.current_rows(cdc.merge_mirror(None, cdc.mirror_changes(recs))).collect()]
    assert mirror == [("1", {"id": "1", "n": "5"}, 2)]
    routes = {r.offset: r.route for r in cdc.routed(cdc.decode(recs)).collect()}
    assert routes == {1: "insert", 2: "update", 3: "other", 5: "other"}
    assert [r.offset for r in cdc.ddl_log(recs).collect()] == [4]


def test_mirror_merge_is_idempotent(spark):
    events = [(0, 1, 0, None, '{"database":"d","table":"t","es":1,"type":"INSERT","pkNames":["id"],'
                              '"data":[{"id":"1","v":"a"}]}')]
    changes = cdc.mirror_changes(records(spark, "db-binlog", events))
    once = cdc.merge_mirror(None, changes)
    twice = cdc.merge_mirror(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_deleted_row_stays_deleted_when_its_insert_is_repeated(spark):
    insert, delete = (f'{{"database":"d","table":"t","es":{es},"type":"{kind}","pkNames":["id"],"data":[{{"id":"1"}}]}}'
                      for es, kind in ((1, "INSERT"), (2, "DELETE")))
    first, second = (cdc.mirror_changes(records(spark, "db-binlog", [(0, o, 0, None, v)])) for o, v in ((1, insert), (2, delete)))
    mirror = cdc.merge_mirror(cdc.merge_mirror(cdc.merge_mirror(None, first), second), first)
    assert cdc.current_rows(mirror).count() == 0


@pytest.mark.parametrize("job", [cdc.cdc_routing, cdc.cdc_mirror_at_time, messages.message_hold_back,
                                 identity.rekey_through_topic, identity_graph.identity_graph_incremental,
                                 identity_graph.identity_graph_components])
def test_jobs_on_empty_topics(spark, data_dir, tmp_path, job):
    for name in ("change_records", "message_records", "registration_records", "activity_records"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_hold_back_statuses(spark):
    values = ['{"id":"0","msg":"hi"}', '{"id":"3"}', '{}', '{x', None]
    recs = records(spark, "app-messages", [(0, i, i, None, v) for i, v in enumerate(values)])
    got = {r.offset: r.status for r in messages.hold_back(recs).collect()}
    assert got == {0: "accepted", 1: "held", 2: "invalid", 3: "invalid", 4: "invalid"}


def test_strict_decode_acknowledges_what_decodes(spark):
    # Made-up payloads, some deliberately malformed.
    values = ['{"id":"1","send_time":"t"}', '{"id":', '{}', '{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"}}', None]
    recs = records(spark, "app-messages", [(0, i, i, None, v) for i, v in enumerate(values)])
    rows = {r.offset: (r.id, r.send_time, r.acknowledged) for r in messages.decode_strict(recs).collect()}
    refused = (None, None, False)
    assert rows == {0: ("1", "t", True), 1: refused, 2: (None, None, True), 3: refused, 4: refused, 5: refused}


def test_changelog_of_a_crowded_timestamp(spark):
    # Half of all readings share one timestamp and lie far apart in their partitions.
    rows = [(p, o * 1000, 0 if o % 2 else (o * 137) % 5000, "s", str((o * 31) % 40)) for p in range(2) for o in range(60)]
    highest, expected = -1, []
    for p, o, _, _, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        highest = max(highest, int(value))
        if highest > 20:
            expected.append((p, o, highest))
    got = temperature.max_changelog(records(spark, "iot-temperature", rows)).collect()
    assert sorted((r.partition, r.offset, r.max_temp) for r in got) == sorted(expected)


def test_identity_graph_increments_and_restart(spark, tmp_path):
    from tidewater.plans import identity_graph
    day = 86_400_000
    # Made-up identities over three days; day 3 links the components of days 1 and 2.
    regs = [(0, 1, 0, None, '{"Phone":"p1","DeviceId":"d1"}'),
            (0, 2, day, None, '{"Phone":"p2","IdCard":"c2"}'),
            (0, 3, 2 * day, None, '{"Phone":"p3","DeviceId":"d1","IdCard":"c2"}'),
            (0, 4, 2 * day, None, '{"Phone":"","DeviceId":"d9"}'),
            (0, 4, 2 * day, None, '{"Phone":"","DeviceId":"d9"}')]
    acts = [(1, 1, day + 5, None, '{"phone":"p2","deviceId":"d2"}'), (1, 2, 5, None, '{"Phone":"p1"')]
    r, a = records(spark, "id-registrations", regs), records(spark, "id-activity", acts)
    want = {(x.node_type, x.node_value): x.component for x in identity_graph.components(r, a).collect()}
    assert want[("device", "d9")] == "device:d9"
    assert len({v for k, v in want.items() if k[1] in {"p1", "p2", "p3", "d1", "d2", "c2"}}) == 1

    work = str(tmp_path / "graph")
    first_two = r.where("timestamp < '2024-01-03'")
    part = {(x.node_type, x.node_value): x.component
            for x in identity_graph.run_incremental(spark, first_two, a, work).collect()}
    assert part[("phone", "p1")] != part[("phone", "p2")]
    full = {(x.node_type, x.node_value): x.component
            for x in identity_graph.run_incremental(spark, r, a, work).collect()}
    assert full == want
    assert sorted(p.name[9:] for p in (tmp_path / "graph" / "state").iterdir()) == [
        "2024-01-01", "2024-01-02", "2024-01-03"]
    # Nothing new, then a record that arrives late for the first day.
    assert identity_graph.run_incremental(spark, r, a, work).count() == len(want)
    late = records(spark, "id-registrations", [*regs, (0, 5, 1, None, '{"Phone":"p1","DeviceId":"d9"}')])
    want = {tuple(x) for x in identity_graph.components(late, a).collect()}
    assert {tuple(x) for x in identity_graph.run_incremental(spark, late, a, work).collect()} == want


def test_offset_resets_and_lag(spark):
    import datetime
    from tidewater.plans import topics
    from tidewater.sources.records import COMMIT_SCHEMA
    t = [datetime.datetime(2026, 3, 1, h, tzinfo=datetime.timezone.utc) for h in range(6)]
    # Made-up commit log: a backward move, an identical repeated commit and a tie in time.
    commits = spark.createDataFrame([
        ("g", "x", 0, 10, t[0], None), ("g", "x", 0, 20, t[1], ""), ("g", "x", 0, 15, t[2], "h1"),
        ("g", "x", 0, 15, t[2], "h1"), ("g", "x", 0, 30, t[3], None),
        ("g", "x", 1, 7, t[4], None), ("g", "x", 1, 5, t[4], None),
        ("h", "x", 0, 3, t[5], None)], COMMIT_SCHEMA)
    got = [(r.partition, r.committed_offset, r.previous_offset) for r in topics.resets(commits).collect()]
    assert got == [(0, 15, 20)]
    recs = records(spark, "x", [(0, 40, 0, None, "a"), (0, 41, 0, None, "b"), (1, 3, 0, None, None)])
    lag = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag)
           for r in topics.lag(recs, commits).collect()}
    assert lag == {("g", 0): (30, 42, 12), ("g", 1): (7, 4, -3), ("h", 0): (3, 42, 39)}


def test_topic_scan_parameters(spark, data_dir):
    import os
    from tests.oracle import assert_same, duck
    from tidewater.plans import topics
    source = os.path.join(data_dir, "sf0.01")
    subset = topics.topic_scan(spark, source, ["db-binlog", "app-messages", "no-such-topic"])
    want = duck(source, "SELECT DISTINCT * FROM (SELECT * FROM change_records UNION ALL SELECT * FROM message_records)")
    assert_same(subset, want)
    assert topics.topic_scan(spark, source, ["no-such-topic"]).count() == 0

    latest = topics.topic_scan_from(spark, source, group="message-listener", topic="app-messages", reset="latest")
    want = duck(source, """
        WITH c AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS start
                   FROM consumer_commits WHERE group_id = 'message-listener' AND topic = 'app-messages'
                   GROUP BY "partition")
        SELECT DISTINCT r.* FROM message_records r JOIN c USING ("partition") WHERE r."offset" >= c.start""")
    assert_same(latest, want)


def test_identity_graph_day_stores_only_what_is_new(spark, tmp_path):
    from tidewater.plans import identity_graph
    # Made-up identities; the second day links those of the first through a new phone.
    regs = [(0, 1, 0, None, '{"Phone":"p1","DeviceId":"d1"}'), (0, 2, 0, None, '{"Phone":"p2","DeviceId":"d2"}'),
            (0, 3, 86_400_000, None, '{"Phone":"p3","DeviceId":"d1"}'), (0, 4, 86_400_001, None, '{"Phone":"p3","DeviceId":"d2"}')]
    found = identity_graph.run_incremental(spark, records(spark, "r", regs), records(spark, "a", []), str(tmp_path))
    assert {r["component"] for r in found.collect()} == {"device:d1"} and found.count() == 5
    second = sorted((tmp_path / "state").iterdir())[1].name
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "state" / second)).collect()] == [("phone:p3", "device:d1")]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "merged" / second)).collect()] == [("device:d2", "device:d1")]
