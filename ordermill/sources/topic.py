"""The order topic: Kafka when a broker is given, else a captured copy in Parquet.

A capture holds the columns Spark's Kafka source yields (``key, value, topic,
partition, offset, timestamp, timestampType``), so every job downstream of
the reader is the same for both.  A capture is read as a file stream: files
are the unit of progress, recorded in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import MESSAGE_SCHEMA


def stream_path(path: str) -> str:
    """``path`` as a glob that matches exactly it, so a file stream reads it as a file or a folder.

    The file stream source rejects a plain file path, and a name filter on the
    parent folder would miss the part files of a folder table; a glob whose
    first character is a one-letter class (``[o]rders.parquet``) matches the
    same single entry and works for both.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def read_topic_stream(spark: SparkSession, *, topic: str | None = None,
                      bootstrap_servers: str | None = None, capture_path: str | None = None,
                      capture_folder: str | None = None,
                      capture_files: str = "*.parquet", starting_offsets: str = "earliest",
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic messages with Kafka's source columns.

    Offline, ``capture_path`` names one captured table (a file or a folder of
    part files); ``capture_folder`` with ``capture_files`` reads the matching
    files of a folder that keeps receiving new ones.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if capture_path:
        return reader.parquet(stream_path(capture_path))
    return reader.option("pathGlobFilter", capture_files).parquet(capture_folder)


def read_table_stream(spark: SparkSession, path: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder) read as a file stream; new files become new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def write_topic_stream(messages: DataFrame, checkpoint: str, *, topic: str,
                       bootstrap_servers: str | None = None, capture_folder: str | None = None):
    """Start publishing ``key``/``value`` rows to the topic; returns the streaming query.

    With a broker this is Spark's Kafka sink (at-least-once).  Without one
    the messages land in a Parquet capture with the topic's columns; the file
    sink's log makes each micro-batch land exactly once.  Offsets in a capture
    are not assigned by a broker, so they are left NULL.
    """
    rows = messages.select("key", "value", F.lit(topic).alias("topic"))
    if bootstrap_servers:
        return (rows.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    captured = rows.select("key", "value", "topic", F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("bigint").alias("offset"),
                           F.current_timestamp().alias("timestamp"),
                           F.lit(0).alias("timestampType"))
    return (captured.writeStream.format("parquet").option("path", capture_folder)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
