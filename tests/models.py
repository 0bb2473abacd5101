"""Plain-Python models of the decoders, used for brute-force checks."""

import json
import os

import pyarrow.parquet as pq


def distinct_rows(source, table):
    df = pq.read_table(os.path.join(source, f"{table}.parquet")).to_pandas()
    return df.drop_duplicates(["topic", "partition", "offset"])


def parse_object(value):
    """The JSON object, or None when the value is null or not a well-formed object."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def pick(obj, first, second):
    v = obj.get(first)
    return v if v is not None else obj.get(second)


def identity(obj):
    return (pick(obj, "Phone", "phone"), pick(obj, "DeviceId", "deviceId"), pick(obj, "IdCard", "idCard"))


def first_pk(row, pk_names):
    if row is None or not pk_names:
        return None
    return row.get(pk_names[0])
