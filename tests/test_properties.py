"""Property tests: core semantics against small plain-Python models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import records
from tidewater.functions.readings import reading_value
from tidewater.operators.asof import SIDE, asof_join
from tidewater.plans import temperature


def model_reading(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v, flags=re.ASCII) or v.endswith("\n"):
        return None
    n = int(v)
    return n if -2 ** 31 <= n < 2 ** 31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[+\- ]?[0-9]{1,12}[ \n.]?\Z"),
                          st.text(alphabet="0123456789+-. \n２a", max_size=6)), min_size=1, max_size=20))
def test_reading_validity_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.r for r in df.orderBy("i").select(reading_value(F.col("v")).alias("r")).collect()]
    assert got == [model_reading(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.sampled_from(["1", "2", "3"])),
                          st.integers(0, 5)), min_size=1, max_size=25))
def test_latest_value_model(spark, events):
    # (key, value, ms); offsets follow list order, copies of a position repeat it.
    rows = [(0, i, ms, k, v) for i, (k, v, ms) in enumerate(events)]
    rows += rows[:3]
    want = {}
    for p, o, ms, k, v in sorted(set(rows), key=lambda r: (r[2], r[0], r[1])):
        if k is not None:
            want[k] = v
    want = {k: v for k, v in want.items() if v is not None}
    got = {r.key: r.value for r in temperature.latest_values(records(spark, "t", rows)).collect()}
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(["p", "q"]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30),
       st.integers(1, 50))
def test_asof_model(spark, events, bucket_ms):
    # (is_table, key, ms, value): each stream row gets the last table value at or before it.
    table = [(k, ms, 0, i, v) for i, (t, k, ms, v) in enumerate(events) if t]
    stream = [(k, ms, i) for i, (t, k, ms, v) in enumerate(events) if not t]
    tdf = spark.createDataFrame(table, f"k string, ts long, {SIDE} int, o long, v int") if table else \
        spark.createDataFrame([], f"k string, ts long, {SIDE} int, o long, v int")
    sdf = spark.createDataFrame(stream, "k string, ts long, o long") if stream else \
        spark.createDataFrame([], "k string, ts long, o long")
    got = {r.o: r.cur for r in asof_join(sdf, tdf.drop(SIDE), key="k", order=["ts", SIDE, "o"],
                                         table_value=F.col("v"), bucket=F.floor(F.col("ts") / bucket_ms),
                                         out="cur").collect()}
    want = {}
    for k, ms, o in stream:
        cands = [(t_ms, t_o, v) for (tk, t_ms, _, t_o, v) in table if tk == k and t_ms <= ms and v is not None]
        want[o] = max(cands)[2] if cands else None
    assert got == want
