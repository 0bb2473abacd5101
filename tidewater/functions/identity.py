"""Identity payloads: ``Phone``, ``DeviceId``, ``IdCard``.

Producers spell the members either capitalised (``Phone``) or lower-camel
(``phone``); the capitalised member wins when present and not JSON null.
Encoding writes the capitalised names in that order and omits null members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import parse_object, string_fields

SPELLINGS = {  # output column: (preferred member, fallback member)
    "phone": ("Phone", "phone"),
    "device_id": ("DeviceId", "deviceId"),
    "id_card": ("IdCard", "idCard"),
}
IDENTITY_SCHEMA = string_fields(*[n for pair in SPELLINGS.values() for n in pair])
_PARSED_NAMES = [f"{out}_{i}" for out in SPELLINGS for i in (0, 1)]


def decode_identity(df: DataFrame, value: Column) -> DataFrame:
    """Add ``phone, device_id, id_card, is_corrupt`` decoded from identity JSON text."""
    parsed = parse_object(df, value, IDENTITY_SCHEMA, names=_PARSED_NAMES)
    for out in SPELLINGS:
        parsed = parsed.withColumn(out, F.coalesce(F.col(f"{out}_0"), F.col(f"{out}_1")))
    return parsed.drop(*_PARSED_NAMES)


def encode_identity(phone: Column, device_id: Column, id_card: Column) -> Column:
    """Compact JSON object with members Phone, DeviceId, IdCard; null members omitted."""
    return F.to_json(F.struct(phone.alias("Phone"), device_id.alias("DeviceId"),
                              id_card.alias("IdCard")))
