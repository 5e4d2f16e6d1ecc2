"""Helpers for creating DataFrames and aligning them to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgebook.functions.columns import identifier


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame that has a known size and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return align_to_schema(spark.range(0).select(), schema).limit(0)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra ones."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    existing_cols = set(df.columns)
    return df.select(
        *(
            (
                F.col(identifier(field.name))
                if field.name in existing_cols
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
