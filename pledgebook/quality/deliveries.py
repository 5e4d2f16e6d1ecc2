"""Checks for events and individual fields lost to malformed payloads during ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pledgebook.functions.payloads import (
    field_values,
    is_json_object,
    parse_fields,
    get_typed_field,
)
from pledgebook.ingest.feed import payload_fields, filter_decodable
from pledgebook.operators.selection import union_all
from pledgebook.schemas import KNOWN_EVENTS, LOG_IDENTITY

FIELD_STATES = ("stored", "absent", "sent_as_null", "ill_typed")


def find_malformed_events(feed_df: DataFrame) -> DataFrame:
    """Return the events delivered with a malformed payload at least once.

    An event is ``recovered`` if another of its deliveries can be parsed. Otherwise it is ``lost``
    and must be refetched from the indexer.
    """
    is_readable = F.col("is_readable")
    status = F.when(F.col("readable_delivery_id").isNull(), "lost").otherwise(
        "recovered"
    )
    return (
        feed_df.withColumn("is_readable", is_json_object("payload"))
        .groupBy("event_name", *LOG_IDENTITY)
        .agg(
            F.count_if(~is_readable).alias("unreadable_deliveries"),
            F.min(F.when(is_readable, F.col("delivery_id"))).alias(
                "readable_delivery_id"
            ),
        )
        .filter(F.col("unreadable_deliveries") > 0)
        .withColumn("status", status)
    )


def count_field_states(
    feed_df: DataFrame, schemas: Mapping[str, StructType] = KNOWN_EVENTS
) -> DataFrame:
    """Count decodable deliveries in each of ``FIELD_STATES``, per declared event type and field.

    All states except ``stored`` become null in the event table, where they are indistinguishable.
    """
    return union_all(
        _count_event_field_states(feed_df, name, schema)
        for name, schema in schemas.items()
    )


def _count_event_field_states(
    feed_df: DataFrame, event_name: str, schema: StructType
) -> DataFrame:
    fields = list(payload_fields(schema).values())
    states = F.array(
        *(_field_state(index, field) for index, field in enumerate(fields))
    )
    state_by_field = F.map_from_arrays(
        F.lit([field.name for field in fields]), "states"
    )
    state_counts = (
        F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0)).alias(state)
        for state in FIELD_STATES
    )
    # Aggregate before exploding, since nearly all deliveries share a few state combinations.
    return (
        filter_decodable(feed_df.filter(F.col("event_name") == event_name))
        .withColumns(
            {"typed": parse_fields("payload", fields), "sent": field_values("payload")}
        )
        .groupBy("event_name", states.alias("states"))
        .count()
        .select(
            "event_name",
            "count",
            F.explode(state_by_field).alias("field_name", "state"),
        )
        .groupBy("event_name", "field_name")
        .agg(*state_counts)
    )


def _field_state(index: int, field: StructField) -> Column:
    raw_value = F.try_element_at("sent", F.lit(field.name))
    return (
        F.when(
            get_typed_field(F.col("typed"), index, field.dataType).isNotNull(), "stored"
        )
        .when(~F.map_contains_key("sent", field.name), "absent")
        .when(raw_value.isNull() | F.is_variant_null(raw_value), "sent_as_null")
        .otherwise("ill_typed")
    )
