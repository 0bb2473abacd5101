"""Source tables rebuilt from change events, forecasts and device warnings against plain-Python models."""

import datetime
import os
import re
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.frames import BASE, at, records
from tidewater.plans import cdc, forecast, identity
from tidewater.streaming import devices

DATASETS = ["sf0.01", "odd"]


def columns(row):
    return {k: v for k, v in (row or {}).items() if v is not None}


def ordered_changes(spark, source):
    changes = [r for r in cdc.cdc_row_changes(spark, source).collect() if r.pk is not None and r.es is not None]
    return sorted(changes, key=lambda r: (r.es, r.partition, r.offset, r.row_index))


def test_a_mirror_takes_changes_in_parts_and_again(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    changes, mirror = cdc.read_dump(spark, source, cdc.CHANGES), cdc.mirror_table(str(tmp_path / "mirror"))
    for part in ("offset % 3 = 1", "offset % 3 <> 1", "offset % 3 = 1"):
        found = cdc.apply_changes(changes.where(part), mirror)
    expected = cdc.cdc_apply_snapshot(spark, source)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) and len(mirror.read(spark).head(1)) == 1


def value_of(row):
    """(units, value) of an item, or None."""
    number, price = row.get("number"), row.get("commodity_price")
    if not re.fullmatch(r"[+-]?[0-9]+", number or "") or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price or ""):
        return None
    return (int(number), Decimal(price) * int(number)) if -2**31 <= int(number) < 2**31 else None


def test_forecast_follows_the_daily_rhythm_and_ignores_later_readings(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    found = forecast.sensor_temperature_forecast(spark, source).collect()
    assert all(r.forecast is not None for r in found) and len(found) == 168 * len({r.sensor for r in found})
    readings = [r for r in forecast.distinct_typed(forecast.read_dump(spark, source, "reading_records"), keyed=True, valid_only=True)
                .withColumn("day", F.unix_micros("timestamp")).collect()]
    cutoff = int(forecast.DEFAULT_CUTOFF.timestamp() * 1_000_000)
    past, later = defaultdict(list), defaultdict(list)
    for r in readings:
        if r.day < cutoff:
            past[r.key].append(r.reading)
        else:
            later[r.key, (r.day - cutoff) // 3_600_000_000].append(r.reading)
    hours = {(r.sensor, int(r.h)): r.actual for r in spark.createDataFrame(found).withColumn(
        "h", (F.unix_micros("hour_start") - cutoff) / 3_600_000_000).where("actual IS NOT NULL").collect()}
    assert hours == {k: median(v) for k, v in later.items() if k[0] in past and k[1] < 168}
    known = [r for r in found if r.actual is not None]
    error, plain = (median(abs(r.actual - f(r)) for r in known) for f in (lambda r: r.forecast, lambda r: median(past[r.sensor])))
    assert error <= 0.8 * plain, (error, plain)


def test_forecast_is_learned_before_the_cutoff(spark):
    rows = [(0, i, i * 3_600_000, "s", "20") for i in range(30)]
    later = [(0, 99, 49 * 3_600_000, "s", "90"), (0, 98, 49 * 3_600_000, "new", "9"), (0, 97, 5, "bad", "x")]
    cutoff = BASE + datetime.timedelta(hours=48)
    found = forecast.hourly_forecast(records(spark, "t", rows + later), cutoff).collect()
    assert {r.forecast for r in found} == {20.0} and {r.sensor for r in found} == {"s"} and len(found) == 168
    assert [r.actual for r in found if r.actual is not None] == [90.0]


def warnings(rows):
    """rows: (timestamp, side, partition, offset, phone, device)."""
    known, found = defaultdict(set), set()
    for ts, side, partition, offset, phone, device in sorted(rows):
        if side and known[phone] and device not in known[phone]:
            found.add((partition, offset, ts, phone, device, len(known[phone])))
        known[phone].add(device)
    return found


@pytest.mark.parametrize("dataset", DATASETS)
def test_device_warnings(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    rows = [(r.timestamp, int(r.source == "activity"), r.partition, r.offset, r.phone, r.device_id)
            for r in identity.identity_decode(spark, source).where("NOT is_corrupt AND phone <> '' AND device_id <> ''").collect()]
    expected = warnings(rows)
    assert {tuple(r) for r in devices.new_device_alerts_stream(spark, source).collect()} == expected and expected


def test_erased_people_leave_no_trace(spark):
    from tidewater.plans import people
    made_up = [(0, 0, 0, "1", '{"Phone": "1"}'), (0, 1, 1, "1", None), (0, 2, 0, None, None), (0, 3, 0, "k", '{"phone": "1", "Phone": "2"}'),
               (0, 4, 0, "k", '{"phone": "2"}'), (0, 4, 0, "k", '{"phone": "2"}'), (0, 5, 0, "k", "{"), (0, 6, 5, "3", None), (0, 7, 6, None, '{"phone": "3"}')]
    topic = records(spark, "r", made_up)
    left = people.without_phones(topic, people.closed_phones(topic)).collect()
    assert sorted(r.offset for r in left) == [2, 4, 6, 7]
    assert next(r for r in left if r.offset == 6).timestamp == at(5).replace(tzinfo=None)
