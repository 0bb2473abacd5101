"""Application message payloads: ``id``, ``msg`` and a send time.

The publishing side and the strict listener name the time ``send_time``;
the lenient consumer reads ``sendTime``. The send time is text formatted
``yyyyMMdd hh:mm:ss`` on a 12-hour clock without an AM/PM marker, so it is
never used as event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import parse_object, string_fields


def decode_message(df: DataFrame, value: Column, time_member: str = "send_time") -> DataFrame:
    """Add ``id, msg, send_time, is_corrupt``, taking the time from member ``time_member``."""
    return parse_object(df, value, string_fields("id", "msg", time_member),
                        names=["id", "msg", "send_time"])


def encode_message(id_: Column, msg: Column, send_time: Column) -> Column:
    """JSON object with members id, msg, send_time; nulls written as null."""
    return F.to_json(F.struct(id_.alias("id"), msg.alias("msg"), send_time.alias("send_time")),
                     {"ignoreNullFields": "false"})


def render_message(offset: Column, id_: Column, msg: Column, send_time: Column) -> Column:
    """Log line ``offset N, body Message{id='..', msg='..', sendTime='..'}``; null prints as null."""
    def q(c: Column) -> Column:
        return F.concat(F.lit("'"), F.coalesce(c, F.lit("null")), F.lit("'"))
    return F.concat(F.lit("offset "), offset.cast("string"), F.lit(", body Message{id="), q(id_),
                    F.lit(", msg="), q(msg), F.lit(", sendTime="), q(send_time), F.lit("}"))
