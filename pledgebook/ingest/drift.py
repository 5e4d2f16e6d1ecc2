"""Report schema drift between feed payloads and the fixed schemas of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.payloads import field_names
from pledgebook.ingest.events import EventLoader
from pledgebook.ingest.feed import payload_fields, filter_decodable
from pledgebook.operators.joins import mark_matches
from pledgebook.schemas import TEXT, columns
from pledgebook.sources.frames import create_small_df
from pledgebook.sources.store import Store


def load_and_report_drift(feed: DataFrame, store: Store) -> DataFrame:
    """Create each event table from its first day of deliveries, append the rest, and report drift.

    Returns one row per event type and payload field. ``in_schema`` is false if the field has no
    dedicated column. A high ``later_rows_without`` indicates that it is no longer being sent.
    """
    poll_date = F.col("polled_at").cast("date")
    first_days = (
        filter_decodable(feed)
        .groupBy("event_name")
        .agg(F.min(poll_date).alias("first_day"))
    )
    # Collects only one row per table to be created.
    event_types = first_days.collect()
    first_days = F.broadcast(
        create_small_df(store.spark, event_types, first_days.schema)
    )
    feed = feed.join(first_days, "event_name", "left")
    is_first_day = poll_date.eqNullSafe(F.col("first_day"))

    loader = EventLoader(store, exact_tables=True, declared={}, max_columns=None)
    loader.load_all(feed.filter(is_first_day))
    loader.load_all(feed.filter(~is_first_day))

    stored_fields = create_small_df(
        store.spark,
        (
            (event_name, field.name)
            for event_name, _ in event_types
            for field in payload_fields(loader.table(event_name).schema()).values()
        ),
        columns(event_name=TEXT, field_name=TEXT),
    )
    usage = _count_field_usage(
        filter_decodable(feed).withColumn("is_first", is_first_day)
    )
    return mark_matches(
        usage, stored_fields, ["event_name", "field_name"], "in_schema"
    ).select(
        "event_name",
        "field_name",
        "in_schema",
        "first_batch_rows",
        "later_rows",
        "later_rows_without",
        "first_seen",
    )


def _count_field_usage(deliveries: DataFrame) -> DataFrame:
    # Also count every delivery under a null field name to get the total per event type.
    names = F.array_append(field_names("payload"), F.lit(None).cast("string"))
    total_later_rows = F.max("later_rows").over(Window.partitionBy("event_name"))
    return (
        deliveries.withColumn("field_name", F.explode(names))
        .groupBy("event_name", "field_name")
        .agg(
            F.count_if("is_first").alias("first_batch_rows"),
            F.count_if(~F.col("is_first")).alias("later_rows"),
            F.min("polled_at").alias("first_seen"),
        )
        .withColumn("later_rows_without", total_later_rows - F.col("later_rows"))
        .filter(F.col("field_name").isNotNull())
    )
