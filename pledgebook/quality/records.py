"""Validation of DataFrames against the schema contract that consumers rely on."""

from __future__ import annotations

from collections.abc import Collection
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the expected schema."""


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless column names, order and types match ``schema``."""
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    mismatches = [
        f"column {position} is {actual}, not {expected}"
        for position, (actual, expected) in enumerate(
            zip_longest(df.dtypes, expected_dtypes), start=1
        )
        if actual != expected
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def find_incomplete_rows(
    df: DataFrame, schema: StructType, optional_cols: Collection[str]
) -> DataFrame:
    """Return rows with nulls in required fields, listing those fields in ``null_fields``."""
    validate_schema(df, schema)
    null_fields = (
        F.when(F.isnull(name), name)
        for name in schema.names
        if name not in optional_cols
    )
    return df.withColumn("null_fields", F.concat_ws(",", *null_fields)).filter(
        "null_fields != ''"
    )
