"""Catalog message topic: subscription, decoding, landing, description and offset checks.

Structured Streaming reads the topic continuously. A source is either
a Kafka subscription (topic list or pattern, earliest or latest) or a folder of
landed message files with Kafka's columns, which is how the jobs are exercised
without a broker. Landing uses ``foreachBatch`` with writes keyed by batch id,
so a micro-batch replayed after a failure overwrites its own output instead of
duplicating it; the checkpoint records offsets, so a restart neither skips nor
reapplies messages. ``trigger(availableNow=True)`` drains the backlog and stops.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.functions import records
from ludora.sources.tables import SCHEMAS, table_path
from ludora.sources.workspace import new_run_folder

MESSAGE_SCHEMA = SCHEMAS["catalog_messages"]
POSITION = ["topic", "partition", "offset"]


@dataclass
class MessageSource:
    """Where messages come from: a Kafka subscription or a folder of landed message files."""

    bootstrap_servers: str | None = None
    topics: list[str] = field(default_factory=list)
    pattern: str | None = None
    starting: str = "earliest"
    path: str | None = None
    file_glob: str | None = None
    max_files_per_trigger: int | None = None


def landed_topic(source_dir: str) -> MessageSource:
    """The landed catalog message table of a source folder, one file or a folder of files, read as a stream."""
    # A stream takes a single file only where its path is a pattern; this one matches nothing but the table.
    return MessageSource(path=table_path(source_dir, "catalog_message[s]"))


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Streaming DataFrame with Kafka's columns: topic, partition, offset, key, value, timestamp, ..."""
    if source.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("startingOffsets", source.starting)
        )
        if source.pattern:
            reader = reader.option("subscribePattern", source.pattern)
        else:
            reader = reader.option("subscribe", ",".join(source.topics))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    stream = reader.parquet(source.path)
    if source.topics:
        stream = stream.where(F.col("topic").isin(source.topics))
    elif source.pattern:
        stream = stream.where(F.col("topic").rlike(f"^(?:{source.pattern})$"))
    return stream


def decode(messages: DataFrame) -> DataFrame:
    """Position, timestamp and the decoded app id, type and name, with an ``ok`` flag."""
    js.accept_repeated_keys(messages)
    text = F.col("value").cast("string")
    valid_text = F.when(F.is_valid_utf8(text), text)
    v = js.parse(valid_text)
    ok = F.coalesce(records.is_record(valid_text), F.lit(False))
    return messages.select(
        *POSITION,
        "timestamp",
        F.when(ok, js.integer_value(js.at(v, "$.appid"))).alias("app_id"),
        F.when(ok, F.try_variant_get(v, "$.type", "string")).alias("type"),
        F.when(ok, F.try_variant_get(v, "$.name", "string")).alias("name"),
        ok.alias("ok"),
        "value",
    )


def _land_batch(out_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        # One write decodes the batch once; undecodable values keep their bytes and are told apart by ``ok``.
        rows = batch.dropDuplicates(POSITION)
        record = F.struct(*records.exact_columns(F.when(F.col("ok"), F.col("value").cast("string"))))
        landed = rows.select(
            *POSITION, "timestamp", "app_id", "type", "name", F.when(F.col("ok"), record).alias("record"),
            F.when(~F.col("ok"), F.col("value")).alias("value"), "ok",
        )
        landed.write.mode("overwrite").parquet(f"{out_dir}/landed/batch_id={batch_id}")

    return land


def run_landing(spark: SparkSession, source: MessageSource, out_dir: str) -> None:
    """Decode and land every message once; stops when the backlog is drained."""
    query = (
        decode(read_messages(spark, source))
        .writeStream.foreachBatch(_land_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed table: one row per position (a replayed or repeated message counts once)."""
    landed = spark.read.parquet(f"{out_dir}/landed")
    return landed.dropDuplicates(POSITION).select(*POSITION, "timestamp", "app_id", "type", "name", "ok")


def quarantined_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Position, timestamp and bytes of the landed messages that can't be decoded."""
    landed = spark.read.parquet(f"{out_dir}/landed").where("not ok").dropDuplicates(POSITION)
    return landed.select(*POSITION, "timestamp", "value")


def landed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole catalog record of every decodable landed message, each field as written."""
    landed = spark.read.parquet(f"{out_dir}/landed").where("ok").dropDuplicates(POSITION)
    return landed.select(*POSITION, "timestamp", "app_id", "record.*")


def land_catalog_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = new_run_folder(spark, "catalog-stream")
    run_landing(spark, landed_topic(source_dir), out_dir)
    return landed_messages(spark, out_dir)


def land_full_records(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = new_run_folder(spark, "full-records")
    run_landing(spark, landed_topic(source_dir), out_dir)
    return landed_records(spark, out_dir)


# ---------------------------------------------------------------- description


def _text_or_none(col) -> F.Column:
    return F.coalesce(F.make_valid_utf8(col.cast("string")), F.lit("None"))


def describe(messages: DataFrame) -> DataFrame:
    """One readable line per message (works on streaming and batch frames)."""
    line = F.concat(
        F.col("topic"),
        F.lit(":"),
        F.col("partition").cast("string"),
        F.lit(":"),
        F.col("offset").cast("string"),
        F.lit(": key="),
        _text_or_none(F.col("key")),
        F.lit(" value="),
        _text_or_none(F.col("value")),
    )
    return messages.select("topic", "partition", "offset", line.alias("line"))


def describe_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = new_run_folder(spark, "describe-messages")
    query = (
        describe(read_messages(spark, landed_topic(source_dir)))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/lines")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/lines")


# ---------------------------------------------------------------- offsets


OFFSET_BLOCK = 1 << 20


def offset_report(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: offset range, gaps and late messages.

    A message is late when its timestamp is earlier than the greatest timestamp
    among lower offsets. The running maximum is split in two levels so no topic
    partition is scanned by a single task: a running max within fixed offset
    blocks, and a running max over the (few) per-block maxima.
    """
    pos = messages.groupBy(*POSITION).agg(F.max("timestamp").alias("timestamp"))
    pos = pos.withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pos = pos.withColumn("prev_in_block", F.max("timestamp").over(in_block))
    blocks = pos.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prev_blocks", F.max("block_max").over(earlier)).drop("block_max")
    flagged = pos.join(blocks, ["topic", "partition", "block"])
    before = F.greatest("prev_in_block", "prev_blocks")
    flagged = flagged.withColumn("late", F.coalesce(F.col("timestamp") < before, F.lit(False)))
    report = flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("timestamp").alias("max_timestamp"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
    return report.select(
        "topic", "partition", "messages", "min_offset", "max_offset", missing.alias("missing"), "late", "max_timestamp"
    )


def message_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(source_dir, "catalog_messages"))
    return offset_report(messages)
