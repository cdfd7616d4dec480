"""Topic sources and sinks.

In production a topic is Kafka (``fmt="kafka"`` with the usual ``kafka.*`` options);
any other format reads a folder of files holding the broker columns (key, value,
topic, partition, offset, timestamp, timestampType), which is how recorded topic
history is replayed and tested.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotelens.schemas import BROKER_SCHEMA


def topic_source(spark: SparkSession, topic: str, fmt: str = "kafka", path: str | None = None,
                 starting_offsets: str = "earliest", schema=BROKER_SCHEMA,
                 options: dict[str, str] | None = None, glob: str | None = None) -> DataFrame:
    """A streaming DataFrame with the broker columns of one topic.

    Kafka: subscribes to ``topic`` from ``starting_offsets``. Files: ``path`` is a folder
    of recorded messages (Parquet or JSON lines) of that topic, optionally narrowed by
    the file-name pattern ``glob``; a local single file is read as its folder plus its name.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic) \
            .option("startingOffsets", starting_offsets)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    folder = path
    if glob is None and os.path.isfile(path):
        folder, glob = os.path.dirname(path), os.path.basename(path)
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def topic_sink(df: DataFrame, topic: str, checkpoint: str, fmt: str = "kafka", path: str | None = None,
               options: dict[str, str] | None = None, query_name: str | None = None):
    """A stream writer (not yet started) publishing the ``value`` and optional ``key`` columns to a topic.

    Kafka is at-least-once; the file sink (any other format) is exactly-once.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if fmt == "kafka":
        writer = writer.format("kafka").option("topic", topic)
    else:
        writer = writer.format(fmt).option("path", path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def console_sink(df: DataFrame, mode: str = "append", checkpoint: str | None = None):
    """Print micro-batches untruncated; returns the started query instead of blocking."""
    writer = df.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
