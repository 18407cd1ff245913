"""Kafka topics as sources and sinks, with the same envelope as the Parquet landings.

Spark's Kafka source yields key and value as binary; `kafka_stream` casts
them to strings (or keeps the value binary for entity payloads), so every
operator works on a live topic exactly as on a landed folder. Reading starts
at the earliest offset unless positions are given: Spark's streaming default
is the latest offset, which would skip everything already in the topic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def starting_offsets(positions: DataFrame, topic: str) -> str:
    """The startingOffsets JSON for `topic` from (partition, position) rows.

    A null position means earliest (-2 in Kafka's notation). The positions
    table has one row per partition of the topic, so collecting it is bounded
    by the partition count.
    """
    rows = positions.select("partition", "position").collect()
    per_partition = {str(r.partition): (-2 if r.position is None else int(r.position)) for r in rows}
    return json.dumps({topic: per_partition}, sort_keys=True)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    binary_value: bool = False,
    offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """A topic read as a stream of the landing envelope (key, value, topic, partition, offset, timestamp)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", offsets)
        .options(**(options or {}))
        .load()
    )
    value = F.col("value") if binary_value else F.col("value").cast("string")
    return raw.select(
        F.col("key").cast("string").alias("key"),
        value.alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def kafka_sink_frame(records: DataFrame, topic_column: str | None = None) -> DataFrame:
    """Records shaped for Spark's Kafka sink: string key and value, and a topic column when routed."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if topic_column:
        cols.append(F.col(topic_column).alias("topic"))
    return records.select(*cols)


def send(records: DataFrame, bootstrap_servers: str, origin: list[str]) -> None:
    """Send records (topic, key, value) to the live topics that they name.

    A live topic keeps what a failed attempt has sent, so each record carries
    the columns `origin` as headers; readers tell repeated ones by them.
    """
    live_records(records, origin).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", True).save()


def live_records(records: DataFrame, origin: list[str]) -> DataFrame:
    """Records as Spark's Kafka sink takes them, with the columns `origin` as headers."""
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in origin])
    return records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers"))
