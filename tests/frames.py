"""Small record frames built by tests."""

import datetime

from tidewater.sources.records import RECORD_SCHEMA

BASE = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def at(ms: int) -> datetime.datetime:
    return BASE + datetime.timedelta(milliseconds=ms)


def records(spark, topic, rows):
    """rows: (partition, offset, ms after BASE, key, value)."""
    data = [(topic, p, o, at(ms), k, v) for p, o, ms, k, v in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)
