"""Declared schemas and scans of the landed crawl tables.

Every table is read with an explicit schema, so no job pays for (or depends on)
schema inference. Column pruning and filters still reach the Parquet scan
because the reads are plain ``spark.read.parquet`` relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GENRE = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])
CATEGORY = T.StructType([T.StructField("id", T.LongType()), T.StructField("description", T.StringType())])
RELEASE_DATE = T.StructType(
    [T.StructField("coming_soon", T.BooleanType()), T.StructField("date", T.StringType())]
)

# The catalog record fields, in stored order, after the key and crawl time.
CATALOG_RECORD_FIELDS = [
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("header_image", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("detailed_description", T.StringType()),
    T.StructField("about_the_game", T.StringType()),
    T.StructField("pc_requirements", T.StringType()),
    T.StructField("linux_requirements", T.StringType()),
    T.StructField("mac_requirements", T.StringType()),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("categories", T.ArrayType(CATEGORY)),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("platforms", T.StringType()),
    T.StructField("required_age", T.StringType()),
    T.StructField("supported_languages", T.StringType()),
    T.StructField("release_date", RELEASE_DATE),
]

SCHEMAS: dict[str, T.StructType] = {
    "game_catalog": T.StructType(
        [T.StructField("app_id", T.LongType()), T.StructField("crawled_at", T.TimestampType())]
        + CATALOG_RECORD_FIELDS
    ),
    "catalog_messages": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestampType", T.IntegerType()),
        ]
    ),
    "api_responses": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("endpoint", T.StringType()),
            T.StructField("target", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "app_snapshots": T.StructType(
        [
            T.StructField("app_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("snapshot_at", T.TimestampType()),
        ]
    ),
    "player_names": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("vanity_name", T.StringType()),
            T.StructField("persona_name", T.StringType()),
            T.StructField("visibility", T.IntegerType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "owned_games": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("app_id", T.LongType()),
            T.StructField("playtime_forever", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "recent_games": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("app_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("playtime_2weeks", T.LongType()),
            T.StructField("playtime_forever", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "friend_links": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("friend_id", T.LongType()),
            T.StructField("relationship", T.StringType()),
            T.StructField("friend_since", T.TimestampType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table inside a source folder (local path or URI)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
