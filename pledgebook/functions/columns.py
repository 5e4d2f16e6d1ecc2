"""Helpers for referencing columns and combining conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
