"""Compact, lossless binary encoding of trader and vehicle ids, which account for most of the shuffled data.

Packing preserves equality but not sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("vehicle_id", "trader_id")

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# Non-UUID ids get this prefix, so they are always longer than a packed UUID.
_NON_UUID_PREFIX = bytes(_UUID_BYTES + 1)


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Encode the string columns among `columns` (default `ID_COLUMNS`) as binary. A lower-case UUID takes 16 bytes."""
    return df.withColumns(
        {
            name: _pack_id(F.col(name))
            for name in _find_id_columns(df, "string", *columns)
        }
    )


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Decode the packed columns among `columns` (default `ID_COLUMNS`) back to strings."""
    return df.withColumns(
        {
            name: _unpack_id(F.col(name))
            for name in _find_id_columns(df, "binary", *columns)
        }
    )


def _find_id_columns(df: DataFrame, expected_type: str, *columns: str) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype == expected_type and name in (columns or ID_COLUMNS)
    ]


def _pack_id(raw_id: Column) -> Column:
    prefixed_id = F.concat(F.lit(_NON_UUID_PREFIX), raw_id.cast("binary"))
    return F.when(
        raw_id.rlike(_UUID_PATTERN), F.unhex(F.replace(raw_id, F.lit("-")))
    ).otherwise(prefixed_id)


def _unpack_id(packed_id: Column) -> Column:
    uuid = F.lower(F.hex(packed_id)).cast("binary")
    for position in (21, 17, 13, 9):
        uuid = F.overlay(uuid, F.lit(b"-"), position, 0)
    unprefixed_id = F.substr(packed_id, F.lit(len(_NON_UUID_PREFIX) + 1))
    return (
        F.when(F.length(packed_id) == _UUID_BYTES, uuid)
        .otherwise(unprefixed_id)
        .cast("string")
    )
