"""Conform batches from external systems to the store's column names and types."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from pledgebook.functions.columns import identifier
from pledgebook.schemas import WEI
from pledgebook.sources.frames import align_to_schema

# Types that any downstream columnar store supports without conversion.
_STORABLE_SCALARS = (
    IntegralType,
    FloatType,
    DoubleType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampNTZType,
)
_STORABLE_LIST_ITEMS = (IntegerType, DoubleType)

# Contract and node fields whose column name is not a plain snake_case conversion.
_CHAIN_FIELD_NAMES = {
    "blockNumber": "target_block",
    "decayStartTimeStamp": "decay_start_timestamp",
    "decayEndTimeStamp": "decay_end_timestamp",
    "timestamp": "block_time",
    "hash": "tx_hash",
    "to": "to_address",
    "from": "from_address",
    "type": "tx_type",
}


def is_storable(data_type: DataType) -> bool:
    """Return whether columns of this type can be stored without conversion."""
    if isinstance(data_type, ArrayType):
        return isinstance(data_type.elementType, _STORABLE_LIST_ITEMS)
    return isinstance(data_type, _STORABLE_SCALARS) or data_type == WEI


def to_storable_types(df: DataFrame) -> DataFrame:
    """Convert columns of unsupported types to strings, serializing nested values as JSON."""
    return df.select(
        *(_to_storable_column(field).alias(field.name) for field in df.schema)
    )


def normalize_chain_columns(
    df: DataFrame, schema: StructType, **overrides: str
) -> DataFrame:
    """Rename the chain's native fields to their stored column names and align to ``schema``.

    For example, ``commitmentIndex`` becomes ``commitment_index`` and ``from`` becomes
    ``from_address``. Unsigned numbers become signed. ``overrides`` adds or replaces name mappings.
    """
    name_map = {**_CHAIN_FIELD_NAMES, **overrides}
    return align_to_schema(
        df.toDF(*(name_map.get(c) or _to_snake_case(c) for c in df.columns)), schema
    )


def _to_storable_column(field: StructField) -> Column:
    column = F.col(identifier(field.name))
    if is_storable(field.dataType):
        return column
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    return column.cast("string")


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
