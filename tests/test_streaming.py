"""Streaming jobs: the result equals the batch job whatever the trigger cuts and restarts.

The dump is split into several files that arrive between runs; a copy of
some records arrives again in a later file, as a re-ingested dump would.
"""

import datetime
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tests import frames
from tests.oracle import assert_same
from tidewater.functions.messages import decode_message
from tidewater.plans import cdc, identity, temperature, words
from tidewater.streaming import cdc as cdc_stream
from tidewater.streaming import devices as devices_stream
from tidewater.streaming import identity as identity_stream
from tidewater.streaming import messages as messages_stream
from tidewater.streaming import temperature as temperature_stream
from tidewater.streaming import topics as topics_stream
from tidewater.sources.records import read_stream_dump
from tidewater.streaming import words as words_stream
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import UpdateTable, read_batches, topic_folder


def _arrive(source, table, dump_dir, parts, part_index, sort_by=None):
    """Write part ``part_index`` of ``parts`` of the table into the streamed dump folder."""
    t = pq.read_table(os.path.join(source, f"{table}.parquet"))
    if sort_by:
        t = t.sort_by([(c, "ascending") for c in sort_by])
    n = t.num_rows
    lo, hi = n * part_index // parts, n * (part_index + 1) // parts
    chunk = t.slice(lo, hi - lo)
    if part_index > 0:  # re-deliver a few records of the previous part
        chunk = pa.concat_tables([t.slice(lo - min(5, lo), min(5, lo)), chunk])
    folder = os.path.join(dump_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chunk, os.path.join(folder, f"part-{part_index:03d}.parquet"))

CASES = [
    ("word_count", words_stream.run_word_count_stream, words.word_count, ["line_records"], None),
    ("cdc_routing", cdc_stream.run_routing_stream, cdc.cdc_routing, ["change_records"], None),
    ("cdc_apply", cdc_stream.run_apply_stream, cdc.cdc_apply_snapshot, ["change_records"],
     ["timestamp"]),
    ("identity_table", identity_stream.run_table_stream, identity.identity_table_current,
     ["registration_records"], ["timestamp", "partition", "offset"]),
    ("message_ingest", messages_stream.run_ingest, None, ["message_records"], None),
]


@pytest.mark.parametrize("name,run,batch,tables,order", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_across_restarts(spark, data_dir, tmp_path, name, run, batch, tables, order):
    source = os.path.join(data_dir, "sf0.01")
    dump, work = str(tmp_path / "dump"), str(tmp_path / "work")
    parts = 3
    for i in range(parts):
        for t in tables:
            _arrive(source, t, dump, parts, i, order)
        result = run(spark, dump, work, max_files_per_trigger=1)
    if batch is not None:
        expected = batch(spark, source).toPandas()
        assert_same(result.select(*expected.columns), expected)
    else:
        raw = spark.read.parquet(os.path.join(source, "message_records.parquet"))
        present = raw.where("value IS NOT NULL").select("topic", "partition", "offset", "value").distinct()
        decoded = decode_message(present, F.col("value"), "send_time")
        want = decoded.where("NOT is_corrupt").select("partition", "offset", "id", "msg", "send_time").toPandas()
        assert_same(result, want)
        assert messages_stream.quarantined(spark, work).count() == decoded.where("is_corrupt").count()


def test_alert_stream_drops_only_late_windows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    dump, work = str(tmp_path / "dump"), str(tmp_path / "work")
    _arrive(source, "reading_records", dump, 1, 0, ["timestamp"])
    got = temperature_stream.run_alert_stream(spark, dump, work)
    expected = temperature.temperature_alerts(spark, source).toPandas()
    assert_same(got.select(*expected.columns), expected)


def test_archive_and_enrichment_streams(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    archive = topics_stream.run_archive(spark, source, str(tmp_path / "archive"))
    assert archive.count() == archive.select("topic", "partition", "offset").distinct().count()
    from tidewater.plans import topics
    assert archive.count() == topics.topic_scan(spark, source).count()
    enriched = identity_stream.run_enrichment_stream(spark, source, str(tmp_path / "enrich"))
    expected = identity.identity_enrichment(spark, source).toPandas()
    assert_same(enriched.select(*expected.columns), expected)


def test_alert_stream_late_data_cutoff(spark, tmp_path):
    from tests.frames import BASE
    import datetime
    # Made-up readings, one per micro-batch: (ms after BASE, value).
    arrivals = [(0, "18"), (1000, "25"), (2000, "abc"), (4999, "22"), (5000, "20"), (10000, "21"),
                (3000, "30"), (172800000, "5"), (172801000, "6"), (4000, "99")]
    folder = tmp_path / "dump" / "reading_records.parquet"
    folder.mkdir(parents=True)
    for i, (ms, value) in enumerate(arrivals):
        ts = BASE + datetime.timedelta(milliseconds=ms)
        table = pa.table({"topic": ["iot-temperature"], "partition": pa.array([0], pa.int32()),
                          "offset": pa.array([i], pa.int64()),
                          "timestamp": pa.array([ts], pa.timestamp("us", tz="UTC")),
                          "key": pa.array([None], pa.string()), "value": [value]})
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = temperature_stream.run_alert_stream(spark, str(tmp_path / "dump"), str(tmp_path / "work"),
                                              max_files_per_trigger=1)
    base_ms = int(BASE.timestamp() * 1000)
    assert {(r.window_start_ms - base_ms, r.max_temp) for r in got.collect()} == {(0, 30), (10000, 21)}


def test_archive_restarts_keep_each_record_once(spark, data_dir, tmp_path):
    from tidewater.plans import topics
    from tidewater.sources.records import RECORD_TABLES
    source = os.path.join(data_dir, "sf0.01")
    dump, work = str(tmp_path / "dump"), str(tmp_path / "work")
    for i in range(2):
        for t in RECORD_TABLES:
            _arrive(source, t, dump, 2, i)
        archive = topics_stream.run_archive(spark, dump, work, max_files_per_trigger=1)
    expected = topics.topic_scan(spark, source).toPandas()
    got = archive.select(*expected.columns)
    assert_same(got, expected)
    days = archive.selectExpr("count(*) AS n", "count_if(day <> to_date(timestamp)) AS wrong").first()
    assert days.wrong == 0


def test_enrichment_stream_in_time_order_equals_batch(spark, data_dir, tmp_path):
    # Both topics arrive in three time-ordered slices, so every phone's events
    # reach the job in order, as a broker would deliver them.
    source = os.path.join(data_dir, "sf0.01")
    dump, work = str(tmp_path / "dump"), str(tmp_path / "work")
    for i in range(3):
        for t in ["registration_records", "activity_records"]:
            table = pq.read_table(os.path.join(source, f"{t}.parquet"))
            cuts = [pa.scalar(datetime.datetime(*x, tzinfo=datetime.timezone.utc), pa.timestamp("us", tz="UTC"))
                    for x in [(2000, 1, 1), (2026, 3, 10), (2026, 3, 20), (2100, 1, 1)]]
            import pyarrow.compute as pc
            mask = pc.and_(pc.greater_equal(table["timestamp"], cuts[i]), pc.less(table["timestamp"], cuts[i + 1]))
            folder = os.path.join(dump, f"{t}.parquet")
            os.makedirs(folder, exist_ok=True)
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.filter(mask), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        got = identity_stream.run_enrichment_stream(spark, dump, work, max_files_per_trigger=1)
    expected = identity.identity_enrichment(spark, source).toPandas()
    assert_same(got.select(*expected.columns), expected)


def test_published_counts_and_alerts_equal_the_batch_jobs(spark, data_dir, tmp_path):
    source, dump = os.path.join(data_dir, "sf0.01"), str(tmp_path / "dump")
    jobs = [("line_records", words_stream.run_word_count, words.count_records, words.word_count),
            ("reading_records", temperature_stream.run_alerts, temperature.alert_records, temperature.temperature_alerts)]
    for table, run, encode, batch in jobs:
        work = str(tmp_path / table)
        for i in range(2):
            _arrive(source, table, dump, 2, i, ["timestamp"])
            run(read_stream_dump(spark, dump, table, max_files_per_trigger=1), work, publish=topic_folder(f"{work}/topic"))
        latest = read_batches(spark, f"{work}/topic", "key BINARY, value BINARY").groupBy("key").agg(
            F.max_by("value", "batch_id").alias("value"))
        expected = encode(batch(spark, source))
        assert latest.count() == expected.count() and latest.exceptAll(expected).isEmpty()


def test_update_table_reads_alike_after_summing_up_and_retries(spark, tmp_path):
    plain, summed = (UpdateTable(str(tmp_path / str(n)), "k STRING, v INT", ["k"], every=n) for n in (100, 2))
    for batch_id in (0, 1, 2, 3, 3, 4):  # batch 3 is run twice
        changed = spark.createDataFrame([("hot", batch_id), (f"k{batch_id % 3}", batch_id)], "k STRING, v INT")
        for table in (plain, summed):
            table.write(changed, batch_id)
    expected = {("hot", 4), ("k0", 3), ("k1", 4), ("k2", 2)}
    assert {tuple(r) for r in plain.read(spark).collect()} == {tuple(r) for r in summed.read(spark).collect()} == expected


def test_records_delivered_again_are_taken_once(spark, tmp_path):
    log = str(tmp_path / "log")
    # Far offsets, neighbours within a set of 64 and its last bit.
    arrivals = [[0, 1, 63, 64], [63, 64, 65, 1 << 40], [1 << 40, 0, 2, 2]]
    taken = []
    for batch_id, offsets in enumerate(arrivals):
        batch = spark.createDataFrame([("t", 0, o) for o in offsets], "topic STRING, partition INT, offset BIGINT")
        for _ in range(2):  # each micro-batch is retried once
            fresh = unseen(batch, batch_id, log)
            rows = sorted(r.offset for r in fresh.collect())
            remember(fresh, batch_id, log)
        taken.append(rows)
    assert taken == [[0, 1, 63, 64], [65, 1 << 40], [2]]


def _in_time_order(source, tables, dump, part, parts):
    """Deliver part of a dump, cut by time, so that records arrive in order."""
    for t in tables:
        table = pq.read_table(os.path.join(source, f"{t}.parquet"))
        begin, span = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc), datetime.timedelta(days=28)
        part_of = np.clip(((table["timestamp"].to_pandas() - begin) / span * parts).astype(int), 0, parts - 1)
        os.makedirs(os.path.join(dump, f"{t}.parquet"), exist_ok=True)
        path = os.path.join(dump, f"{t}.parquet", f"part-{part:03d}.parquet")
        pq.write_table(table.filter(pa.array(part_of == part)), path)
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


@pytest.mark.parametrize("run,tables", [
    (temperature_stream.run_max_publish_stream, ["reading_records"]),
    (identity_stream.run_publish_stream, ["registration_records", "activity_records"]),
    (devices_stream.run_device_warnings_stream, ["registration_records", "activity_records"]),
    (words_stream.run_publish_stream, ["line_records"])])
def test_published_rows_do_not_depend_on_triggers_and_restarts(spark, data_dir, tmp_path, run, tables):
    source, dump, work = os.path.join(data_dir, "sf0.01"), str(tmp_path / "dump"), str(tmp_path / "work")
    for i in range(4):
        _in_time_order(source, tables, dump, i, 4)
        if i != 1:  # the second start finds two files and takes them one by one
            got = run(spark, dump, work, max_files_per_trigger=1)
    assert_same(got, run(spark, source, str(tmp_path / "once")).toPandas())


def test_first_batch_is_shuffled_once(spark, tmp_path):
    rows = frames.records(spark, "t", [(0, 1, 0, None, "a"), (0, 1, 0, None, "a"), (0, 2, 0, None, "b")])
    fresh = unseen(rows.repartition("topic"), 0, str(tmp_path / "log"))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert fresh.count() == 2 and plan.count("Exchange") == 1 and "Join" not in plan
