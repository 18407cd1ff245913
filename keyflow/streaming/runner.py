"""Running streaming queries to completion and writing micro-batches idempotently.

Jobs run with trigger(availableNow=True): each run processes what has landed
since the last one and stops, and the checkpoint keeps the source position
and all operator state together, so a stopped or failed run resumes without
loss or duplication. foreachBatch sinks write every micro-batch to a folder
named by its batch id in overwrite mode, so a replayed batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start streaming queries with `partitions` state partitions (default: one per core).

    A stateful query keeps the shuffle-partition count of its first run in
    its checkpoint for good, so it is chosen for the stream, not inherited
    from a setting tuned for batch jobs; the session setting is restored
    when the block ends.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    name: str,
    mode: str = "append",
    batch: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    sink_path: str | None = None,
) -> StreamingQuery:
    """Process everything available, then stop. Either `batch` or a file sink is used."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format(sink_format or "parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to `path/batch_id=<id>`, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_ID}={batch_id}")


def write_batch_lines(df: DataFrame, line, path: str, batch_id: int) -> None:
    """Print-like sink for one micro-batch: one text line per row."""
    df.select(line).write.mode("overwrite").text(f"{path}/{BATCH_ID}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under `path`, with their batch_id column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_updates(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last update per key across micro-batches: the table an update log describes."""
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
