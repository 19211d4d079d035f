"""Kafka topics as a stream.

Needs the Spark Kafka connector on the classpath. Consumed offsets are kept
in the query's checkpoint, so a restarted query resumes where it stopped
and its sink commits exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class KafkaSettingsError(ValueError):
    """Brokers, topics or the consumer group are missing."""


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], group: str,
                 starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics``; rows have ``key, value, topic, partition, offset, timestamp``."""
    if not servers or not servers.strip():
        raise KafkaSettingsError("bootstrap servers are required")
    if not topics or any(not t or not t.strip() for t in topics):
        raise KafkaSettingsError("at least one non-empty topic is required")
    if not group or not group.strip():
        raise KafkaSettingsError("a consumer group is required")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("kafka.group.id", group)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
