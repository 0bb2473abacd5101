"""Database change-event envelopes.

An envelope describes one binlog event: ``database``, ``table``, a batch
``id``, commit time ``es`` and emit time ``ts`` (epoch ms), ``isDdl``,
``type`` (INSERT, UPDATE, DELETE, QUERY, or a schema change), the ``sql``
text, primary-key names ``pkNames``, column types ``mysqlType``, the changed
rows ``data`` and, for updates, the changed columns' previous values ``old``.
Rows are maps from column name to string; SQL NULL is a null map value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import parse_object

ROW = T.MapType(T.StringType(), T.StringType(), True)
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("es", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("isDdl", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("mysqlType", T.MapType(T.StringType(), T.StringType())),
    T.StructField("data", T.ArrayType(ROW)),
    T.StructField("old", T.ArrayType(ROW)),
])
# Envelope member -> output column.
COLUMN_NAMES = {
    "database": "database", "table": "table_name", "id": "batch_id", "es": "es", "ts": "ts",
    "isDdl": "is_ddl", "type": "type", "sql": "sql", "pkNames": "pk_names",
    "mysqlType": "mysql_type", "data": "data", "old": "old",
}
CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")


def decode_envelope(df: DataFrame, value: Column) -> DataFrame:
    """Add the envelope's typed columns (see ``COLUMN_NAMES``) plus ``is_corrupt``."""
    return parse_object(df, value, ENVELOPE_SCHEMA, names=list(COLUMN_NAMES.values()))


def route(type_: Column) -> Column:
    """'insert' for type exactly INSERT, 'update' for exactly UPDATE, else 'other'."""
    return (F.when(type_ == "INSERT", F.lit("insert"))
            .when(type_ == "UPDATE", F.lit("update"))
            .otherwise(F.lit("other")))


def is_schema_change(is_ddl: Column) -> Column:
    """True only for an explicit isDdl true; missing or null counts as false."""
    return F.coalesce(is_ddl, F.lit(False))


def primary_key(row: Column, pk_names: Column) -> Column:
    """The row's value for the first primary-key name (null when there is none)."""
    first = F.try_element_at(pk_names, F.lit(1))
    return F.when(first.isNotNull(), F.try_element_at(row, first))
