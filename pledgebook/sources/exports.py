"""JSON exports for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.sources.files import Location

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to the JSON string that ``write_json_lines`` would write."""
    return df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"))


def write_json_lines(df: DataFrame, export_dir: str) -> str:
    """Export ``df`` as UTF-8 JSON Lines and return the output path.

    Null fields are included and decimals keep full precision. JSON has no infinity or NaN, so they
    are written as the strings ``"Infinity"``, ``"-Infinity"`` and ``"NaN"``. The files are
    published atomically as a new version under ``export_dir``, superseding the previous export.
    """
    export_root = Location(df.sparkSession, str(export_dir))
    with export_root.next_version() as staging_dir:
        df.write.options(**_JSON_OPTIONS).json(staging_dir.path)
    return export_root.current_version().path


def read_json_lines(
    spark: SparkSession, export_dir: str, schema: StructType
) -> DataFrame:
    """Read the latest export using ``schema``, adding each record's ``field_count``."""
    lines_df = spark.read.text(Location(spark, str(export_dir)).current_version().path)
    return lines_df.select(
        F.inline(F.array(F.from_json("value", schema, _JSON_OPTIONS))),
        F.array_size(F.json_object_keys("value")).alias("field_count"),
    )
