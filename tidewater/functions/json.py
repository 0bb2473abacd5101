"""Decoding JSON payloads into typed columns.

``parse_object`` wraps ``from_json`` with a fixed schema and strict syntax
(no single quotes, no NaN/Infinity). A value is *corrupt* when it is null,
empty, or not a well-formed JSON object; Spark reports that through the
``_corrupt_record`` field, or by returning null for empty text. Members that
are absent or JSON null decode to null; unknown members are ignored; names
are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_PARSED = "_json_parsed"
_ELEMENTS = "_json_elements"
_ALONE = T.ArrayType(T.StructType([T.StructField("_", T.StringType())]))
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


def parse_object(df: DataFrame, value: Column, schema: T.StructType,
                 names: list[str] | None = None) -> DataFrame:
    """Add one column per ``schema`` field, parsed from JSON text, plus ``is_corrupt``.

    Columns are named by ``names`` (default: the member names; give distinct
    names when members differ only in case, since column references are
    resolved case-insensitively). They are all null when the value is
    corrupt.

    The parser stops at the end of the first object, so that alone would accept
    ``{"a":1} x``. The value is therefore also read as the first of two elements
    of an array, which only succeeds if nothing else follows the object.

    The parse runs once per row: its struct is produced by a one-row
    generator and the fields are read from that column. (Deriving fields
    from the ``from_json`` expression directly lets the optimizer inline one
    parse per field reference, in projections and in pushed-down filters.)
    """
    names = list(names or [f.name for f in schema.fields])
    opts = {**STRICT_OPTIONS, "mode": "PERMISSIVE"}
    wire = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    # Members are matched by exact name while parsing; the cast then renames
    # the fields by position.
    renamed = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema.fields)]
                           + [T.StructField(CORRUPT, T.StringType())])
    # The one-row generator keeps filters on the parsed fields from being
    # pushed below it, where each would re-evaluate the parse.
    parsed = df.select("*", F.inline(F.array(F.struct(
        F.from_json(value, wire, opts).cast(renamed).alias(_PARSED),
        F.from_json(F.concat(F.lit("["), value, F.lit(",null]")), _ALONE, STRICT_OPTIONS).alias(_ELEMENTS)))))
    alone = F.coalesce((F.size(_ELEMENTS) == 2) & F.get(_ELEMENTS, F.lit(0)).isNotNull(), F.lit(False))
    is_corrupt = F.col(_PARSED).isNull() | F.col(f"{_PARSED}.{CORRUPT}").isNotNull() | ~alone
    return (parsed.withColumn("is_corrupt", is_corrupt)
            .select("*", *[F.when(~F.col("is_corrupt"), F.col(f"{_PARSED}.{n}")).alias(n)
                           for n in names])
            .drop(_PARSED, _ELEMENTS))


def string_fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
