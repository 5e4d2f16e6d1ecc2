"""Column expressions for the bid decay of opened commitments.

A bid loses value linearly over its decay window to reward providers that respond quickly.
Committing at the start of the window earns the full bid; committing at the end earns nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.numbers import ieee_divide

DECAY_COLUMNS = ("decay_start_timestamp", "decay_end_timestamp", "dispatch_timestamp")


def _millis_until_decay_end(column: str) -> Column:
    # On-chain timestamps are unsigned, but their differences may be negative.
    return F.col("decay_end_timestamp").cast("long") - F.col(column).cast("long")


def decay_range() -> Column:
    """Return the length of the decay window in milliseconds."""
    return _millis_until_decay_end("decay_start_timestamp")


def dispatch_range() -> Column:
    """Return the milliseconds remaining in the decay window when the provider committed."""
    return _millis_until_decay_end("dispatch_timestamp")


def decay_multiplier(*, floored: bool = False) -> Column:
    """Return the fraction of the bid remaining when the provider committed.

    The result is greater than 1 before the window, and infinite or NaN for a zero-length window.
    It is negative after the window unless ``floored`` is set, which clamps negative values to 0.
    """
    multiplier = ieee_divide(dispatch_range(), decay_range())
    return F.when(multiplier < 0, 0.0).otherwise(multiplier) if floored else multiplier
