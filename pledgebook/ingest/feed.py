"""Decode raw deliveries from the chain indexer into typed events.

A delivery is *decodable* if its payload is exactly one complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from pledgebook.functions.payloads import (
    field_names,
    field_values,
    fields_except,
    is_json_object,
    parse_fields,
    get_typed_field,
)
from pledgebook.operators.selection import first_per_key
from pledgebook.schemas import DOUBLE, KNOWN_EVENTS, LOG_IDENTITY, TEXT, WEI_TOTAL
from pledgebook.sources.store import COMMIT_ID

# Event columns that come from the delivery metadata rather than the payload.
ENVELOPE_COLUMNS = (
    "block_number",
    "log_index",
    "block_time",
    "delivery_id",
    "event_name",
)

EVENT_KEY_COLUMNS = ("event_name", *LOG_IDENTITY)

# JSON string column that preserves data the typed columns may miss: the undeclared fields of a
# declared event type, or the full payload if the schema was inferred from the first batch.
RAW_FIELDS = "raw_fields"
UNDECLARED_FIELDS = StructField(RAW_FIELDS, TEXT, metadata={"keeps": "undeclared"})
FULL_PAYLOAD_FIELD = StructField(RAW_FIELDS, TEXT, metadata={"keeps": "all"})

MAX_INFERRED_COLUMNS = 1_000


def filter_decodable(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose payload is a valid JSON object."""
    return deliveries.filter(is_json_object("payload"))


def scan_events(feed: DataFrame, event_name: str, from_block: int = 0) -> DataFrame:
    """Return the decodable events of one type as typed rows, starting at ``from_block``."""
    deliveries = filter_decodable(
        feed.filter(
            (F.col("event_name") == event_name) & (F.col("block_number") >= from_block)
        )
    )
    return decode(deliveries, KNOWN_EVENTS.get(event_name) or infer_schema(deliveries))


def unique_events(feed: DataFrame, event_name: str, schema: StructType) -> DataFrame:
    """Decode and deduplicate events of one type, keeping the earliest decodable delivery."""
    events = decode(
        filter_decodable(feed.filter(F.col("event_name") == event_name)), schema
    )
    return first_per_key(events, LOG_IDENTITY, ["delivery_id"])


def decode(deliveries: DataFrame, schema: StructType) -> DataFrame:
    """Parse decodable deliveries into ``schema``, appending any ``ENVELOPE_COLUMNS`` it lacks.

    Missing fields and type mismatches become null. Fields not in ``schema`` are dropped, unless
    it has a ``RAW_FIELDS`` column.
    """
    fields = payload_fields(schema)
    parsed = deliveries.withColumn(
        "_fields", parse_fields("payload", list(fields.values()))
    )
    exprs = {
        column: get_typed_field(F.col("_fields"), index, field.dataType).alias(
            column, metadata=schema[column].metadata
        )
        for index, (column, field) in enumerate(fields.items())
    }
    if FULL_PAYLOAD_FIELD in schema:
        exprs[RAW_FIELDS] = F.col("payload").alias(
            RAW_FIELDS, metadata=FULL_PAYLOAD_FIELD.metadata
        )
    elif UNDECLARED_FIELDS in schema:
        undeclared = fields_except("payload", [field.name for field in fields.values()])
        exprs[RAW_FIELDS] = undeclared.alias(
            RAW_FIELDS, metadata=UNDECLARED_FIELDS.metadata
        )
    output_columns = dict.fromkeys([*schema.names, *ENVELOPE_COLUMNS])
    return parsed.select(*(exprs.get(name, name) for name in output_columns))


def payload_fields(schema: StructType) -> dict[str, StructField]:
    """Map each payload-derived column of an event table to its source field."""
    return {
        column.name: StructField(
            column.metadata.get("field", column.name), column.dataType
        )
        for column in schema
        if column.name not in ENVELOPE_COLUMNS
        and column not in (UNDECLARED_FIELDS, FULL_PAYLOAD_FIELD)
    }


def infer_schema(
    deliveries: DataFrame, max_columns: int | None = MAX_INFERRED_COLUMNS
) -> StructType:
    """Infer a column per top-level field of the decodable ``deliveries``, plus the raw payload.

    Each field gets its most common value type, so that a few undecoded amounts don't turn a
    numeric column into a string column. Only the ``max_columns`` most frequent fields get a
    column; the rest are available only in the raw payload.
    """
    kind = F.regexp_extract(
        F.schema_of_variant("value"), "^(VOID|STRING|BOOLEAN|ARRAY|OBJECT|)", 1
    )
    is_typed = F.coalesce(F.col("kind") != "VOID", F.lit(False))
    field_types = (
        deliveries.select("payload", field_values("payload").alias("values"))
        .select("values", F.explode(field_names("payload")).alias("name"))
        .select("name", F.try_element_at("values", "name").alias("value"))
        .groupBy("name", kind.alias("kind"))
        .agg(F.count("*").alias("uses"), F.schema_of_variant_agg("value").alias("type"))
        .groupBy("name")
        .agg(
            F.max_by("type", F.struct(is_typed, "uses", "kind")).alias("type"),
            F.sum("uses").alias("uses"),
        )
    )
    if max_columns is not None:
        field_types = field_types.orderBy(F.desc("uses"), "name").limit(max_columns)
    schema = StructType()
    used_names = {*ENVELOPE_COLUMNS, RAW_FIELDS, COMMIT_ID, ""}
    for name, variant_type, _ in sorted(field_types.collect()):
        # Column names are case-insensitive and must not shadow the envelope columns.
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        metadata = {} if column == name else {"field": name}
        inferred_type = DataType.fromDDL(variant_type.replace("OBJECT<", "STRUCT<"))
        schema.add(column, _widen_type(inferred_type), metadata=metadata)
    return schema.add(FULL_PAYLOAD_FIELD)


def _widen_type(dtype: DataType) -> DataType:
    """Widen an inferred type to fit later batches, since a table's schema never changes."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_widen_type(dtype.elementType))
    if isinstance(dtype, StructType) and 0 < len(
        {n.lower() for n in dtype.names}
    ) == len(dtype):
        return StructType([StructField(f.name, _widen_type(f.dataType)) for f in dtype])
    if isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    ):
        return WEI_TOTAL
    if isinstance(dtype, NumericType):
        return DOUBLE
    # If inference is inconclusive, fall back to a variant, which can hold any later value.
    return dtype if dtype in (TEXT, BooleanType()) else VariantType()
