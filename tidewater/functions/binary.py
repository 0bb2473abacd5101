"""Byte encodings of published keys and values.

Counts are published as 8-byte big-endian two's complement integers; window
keys as the key's UTF-8 bytes followed by the window start in epoch
milliseconds, also 8 bytes big-endian. ``hex`` of a BIGINT already yields
the two's complement digits of negative numbers, so left-padding to 16
digits gives the fixed width for all values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_be_bytes(n: Column) -> Column:
    """BIGINT as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def windowed_key_bytes(key: Column, window_start_ms: Column) -> Column:
    """Key bytes followed by the window start (epoch ms) as 8 big-endian bytes."""
    return F.concat(F.encode(key, "UTF-8"), long_be_bytes(window_start_ms))


def upper_hex(b: Column) -> Column:
    """Upper-case hexadecimal text of a BINARY value."""
    return F.upper(F.hex(b))
