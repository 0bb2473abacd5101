"""Column functions: reading validation, JSON codecs, byte encodings, UTC calendar."""

import datetime

from pyspark.sql import functions as F

from tidewater.functions.binary import long_be_bytes, upper_hex, windowed_key_bytes
from tidewater.functions.calendar import format_12h_utc, utc_day, window_start_ms
from tidewater.functions.cdc import decode_envelope, route
from tidewater.functions.identity import decode_identity, encode_identity
from tidewater.functions.messages import decode_message, encode_message, render_message
from tidewater.functions.readings import reading_value, rejection_reason

VALID = ["21", "+21", "-5", "021", "2147483647", "-2147483648", "-0", "00000000000000000021"]
INVALID = [" 21", "21 ", "21\n", "21.5", "abc", "", "2147483648", "２１", "n/a", "+", "-", "1e3", None]


def test_reading_validity(spark):
    df = spark.createDataFrame([(v,) for v in VALID + INVALID], "v string")
    rows = df.select(reading_value(F.col("v")).alias("r"), rejection_reason(F.col("v")).alias("why")).collect()
    assert [r.r for r in rows[:len(VALID)]] == [21, 21, -5, 21, 2147483647, -2147483648, 0, 21]
    assert all(r.why is None for r in rows[:len(VALID)])
    assert all(r.r is None for r in rows[len(VALID):])
    reasons = [r.why for r in rows[len(VALID):]]
    assert reasons[6] == "out_of_range"
    assert reasons[-1] == "null_value"
    assert reasons[0] == reasons[2] == reasons[3] == reasons[7] == "not_integer"


def test_byte_encodings(spark):
    df = spark.createDataFrame([(258, "temp", 5000), (-1, "", 0)], "n long, k string, w long")
    rows = df.select(upper_hex(long_be_bytes(F.col("n"))).alias("v"),
                     upper_hex(windowed_key_bytes(F.col("k"), F.col("w"))).alias("key")).collect()
    assert rows[0].v == "0000000000000102"
    assert rows[0].key == "74656D700000000000001388"
    assert rows[1].v == "FFFFFFFFFFFFFFFF"
    assert rows[1].key == "0000000000000000"


def test_calendar_is_utc_and_exact(spark):
    ts = [datetime.datetime(2024, 1, 2, 15, 4, 5, tzinfo=datetime.timezone.utc),
          datetime.datetime(2024, 1, 2, 0, 4, 5, tzinfo=datetime.timezone.utc),
          datetime.datetime(2024, 1, 2, 12, 0, 0, tzinfo=datetime.timezone.utc),
          datetime.datetime(2026, 3, 1, 0, 0, 4, 999999, tzinfo=datetime.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(format_12h_utc(F.col("t")).alias("s"), utc_day(F.col("t")).alias("d"),
                         window_start_ms(F.col("t"), 5000).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in rows[:3]] == ["20240102 03:04:05", "20240102 12:04:05", "20240102 12:00:00"]
    assert rows[1].d == datetime.date(2024, 1, 2)
    assert rows[3].w == 1772323200000


MESSAGE_CASES = [  # made up for the test
    '{"id":"0","msg":"hi","send_time":"20240102 03:04:05"}',
    '{"id":"1","sendTime":"20240102 03:04:05","x":1}',
    '{"id":"3"}',
    '{}',
    '{x',
    None,
    "{'id':'1'}",
    '[{"id":"1"}]',
]


def test_message_decoding(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(MESSAGE_CASES)], "i int, v string")
    strict = decode_message(df, F.col("v"), "send_time").orderBy("i").collect()
    lenient = decode_message(df, F.col("v"), "sendTime").orderBy("i").collect()
    assert (strict[0].id, strict[0].msg, strict[0].send_time) == ("0", "hi", "20240102 03:04:05")
    assert (strict[1].msg, strict[1].send_time) == (None, None)
    assert (lenient[0].send_time, lenient[1].send_time) == (None, "20240102 03:04:05")
    assert [r.is_corrupt for r in lenient] == [False, False, False, False, True, True, True, True]
    assert all(r.id is None for r in lenient[4:])


def test_message_encoding_and_rendering(spark):
    df = spark.createDataFrame([("7", None, "20240102 03:04:05", 12)], "id string, msg string, t string, o long")
    row = df.select(encode_message(F.col("id"), F.col("msg"), F.col("t")).alias("j"),
                    render_message(F.col("o"), F.col("id"), F.col("msg"), F.col("t")).alias("line")).first()
    assert row.j == '{"id":"7","msg":null,"send_time":"20240102 03:04:05"}'
    assert row.line == "offset 12, body Message{id='7', msg='null', sendTime='20240102 03:04:05'}"


def test_identity_spellings(spark):
    values = ['{"Phone":"1","DeviceId":"x"}', '{"phone":"1","deviceId":"y"}',
              '{"Phone":null,"phone":"2","IdCard":"c"}', '{"Phone":"","phone":"3"}',
              '{"PHONE":"4"}', '{"Phone":"1","DeviceId":"d', None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = decode_identity(df, F.col("v")).orderBy("i").collect()
    assert [(r.phone, r.device_id, r.id_card) for r in rows[:5]] == [
        ("1", "x", None), ("1", "y", None), ("2", None, "c"), ("", None, None), (None, None, None)]
    assert [r.is_corrupt for r in rows] == [False] * 5 + [True, True]
    enc = spark.createDataFrame([("1", None, "c")], "p string, d string, c string").select(
        encode_identity(F.col("p"), F.col("d"), F.col("c")).alias("j")).first().j
    assert enc == '{"Phone":"1","IdCard":"c"}'


ENVELOPE = ('{"database":"shop","table":"item","id":2,"es":1704067200000,"ts":1704067200120,'
            '"isDdl":false,"type":"UPDATE","sql":"","pkNames":["id"],'
            '"mysqlType":{"id":"varchar(32)","number":"int(10)"},'
            '"data":[{"id":"7","number":"9","note":null}],"old":[{"number":"10"}],"sqlType":{"id":12}}')


def test_envelope_decoding(spark):
    df = spark.createDataFrame([(ENVELOPE,), ('{"type":"DELETE"}',), ('{"database":',)], "v string")
    rows = decode_envelope(df, F.col("v")).withColumn("route", route(F.col("type"))).collect()
    first = rows[0]
    assert (first.database, first.table_name, first.batch_id, first.es, first.ts) == (
        "shop", "item", 2, 1704067200000, 1704067200120)
    assert first.is_ddl is False and first.pk_names == ["id"]
    assert first.data == [{"id": "7", "number": "9", "note": None}]
    assert first.old == [{"number": "10"}]
    assert first.route == "update"
    assert rows[1].is_ddl is None and rows[1].route == "other"
    assert rows[2].is_corrupt and rows[2].database is None
