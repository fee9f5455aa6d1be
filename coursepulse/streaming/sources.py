"""Streaming sources with the platform's record layouts.

* Log lines: ``received_at`` (arrival time) and ``line``.
* View records: ``topic``, ``kafka_partition``, ``record_offset``, ``record_ts``, ``payload``.

A folder of Parquet files with the same layout replays either stream; a socket or a Kafka topic
feeds it live. The query's checkpoint keeps the files or offsets already read, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.tables import stream_table


def replayed_log_lines(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Log lines replayed from ``log_feed`` Parquet files in ``root``."""
    return stream_table(spark, root, "log_feed", files_per_trigger)


def socket_log_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Log lines read from a TCP socket, stamped with their arrival time."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True).load()
    return raw.select(F.col("timestamp").alias("received_at"), F.col("value").alias("line"))


def replayed_view_records(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """View-topic records replayed from ``view_records`` Parquet files in ``root``."""
    return stream_table(spark, root, "view_records", files_per_trigger)


def kafka_view_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """View-topic records read from Kafka (needs Spark's Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"), F.col("value").alias("payload"),
    )
