"""Strict parsing of JSON event payloads.

Spark's JSON parsers are permissive in ways that would corrupt a ledger: they ignore trailing
content after the first value, coerce any value to a string and accept ``"12"`` or ``1.5`` as a
zero-scale decimal. These expressions reject such input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# For these types, the JSON reader already returns null on a type mismatch.
_READER_VALIDATED_TYPES = (IntegralType, BooleanType)


def is_json_object(payload: Column | str) -> Column:
    """Check whether ``payload`` is exactly one complete JSON object. Never returns null.

    The payload is parsed as the first element of an array, followed by a sentinel derived from its
    hash. The sentinel is the second element only if the payload is complete with no trailing data.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS)
    # Bind the array inside exists() so that it is parsed only once for both checks.
    return F.exists(
        F.array(parsed),
        lambda items: F.get(items, 0).isNotNull()
        & F.get(items, 1)["seal"].eqNullSafe(sentinel),
    )


def parse_fields(payload: Column | str, fields: Sequence[StructField]) -> Column:
    """Parse the given top-level payload fields in one pass, for use with ``get_typed_field``."""
    types = [
        (
            field.dataType
            if isinstance(field.dataType, _READER_VALIDATED_TYPES)
            else VariantType()
        )
        for field in fields
    ]
    json_schema = StructType(
        [StructField(field.name, dtype) for field, dtype in zip(fields, types)]
    )
    # Use positional names: JSON keys that differ only by case would be ambiguous in Spark.
    positional_schema = StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(types)]
    )
    return F.from_json(payload, json_schema, _STRICT_JSON_OPTIONS).cast(
        positional_schema
    )


def get_typed_field(fields: Column, index: int, data_type: DataType) -> Column:
    """Return field ``index`` from ``parse_fields`` as ``data_type``, or null on a type mismatch.

    In arrays and structs, only the mismatched elements or fields become null.
    """
    parsed = fields[f"_{index}"]
    return (
        parsed
        if isinstance(data_type, _READER_VALIDATED_TYPES)
        else _strict_cast(parsed, data_type)
    )


def fields_except(payload: Column | str, names: Sequence[str]) -> Column:
    """Return the top-level fields not in ``names`` as a JSON object, or null if there are none."""
    extras = F.map_filter(field_values(payload), lambda name, _: ~name.isin(names))
    return F.when(
        F.exists(field_names(payload), lambda name: ~name.isin(names)),
        F.to_json(extras),
    )


def field_values(payload: Column | str) -> Column:
    """Return all top-level payload fields as a map from name to variant."""
    return F.from_json(payload, "map<string, variant>", _STRICT_JSON_OPTIONS)


def field_names(payload: Column | str) -> Column:
    """Return the distinct top-level field names of a payload, including those with null values."""
    return F.array_distinct(F.json_object_keys(payload))


def _strict_cast(value: Column, data_type: DataType) -> Column:
    variant_type = F.schema_of_variant(value)
    cast_value = value.try_cast(data_type)
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements, lambda element: _strict_cast(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        members = value.try_cast("map<string, variant>")
        fields = (
            _strict_cast(
                F.try_element_at(members, F.lit(name)), data_type[name].dataType
            ).alias(name)
            for name in data_type.names
        )
        return F.when(members.isNotNull(), F.struct(*fields))
    if isinstance(data_type, (StringType, BooleanType)):
        return F.when(variant_type == data_type.typeName().upper(), cast_value)
    if isinstance(data_type, IntegralType) or getattr(data_type, "scale", None) == 0:
        # A JSON integer is parsed as a decimal only if it exceeds 64 bits.
        return F.when(
            variant_type.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"), cast_value
        )
    if isinstance(data_type, NumericType):
        return F.when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), cast_value)
    return cast_value
