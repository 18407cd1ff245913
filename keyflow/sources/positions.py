"""Consumer-group positions from a table of commits.

The current commit of a (group, topic, partition) is the one with the latest
committed_at, the larger offset winning a tie. A committed offset is the next
offset to read; -1 means no position, so reading starts at the earliest record.
A commit that moved backwards is still the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position); position null when there is none."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    )
    offset = F.col("c.committed_offset")
    return latest.select(
        "group_id",
        "topic",
        "partition",
        F.when(offset == -1, F.lit(None).cast("bigint")).otherwise(offset).alias("position"),
    )


def group_topics(commits: DataFrame) -> DataFrame:
    """(group_id, topic): the topics each group reads."""
    return commits.select("group_id", "topic").distinct()


def position_filter(positions: DataFrame) -> Column:
    """A predicate keeping records at or after their partition's position.

    `positions` holds one row per partition of one group and topic, so it is
    bounded by the topic's partition count and is read on the driver. The
    predicate is made of literals, so the Parquet scan receives it and skips
    row groups whose offsets all lie before the position; partitions without
    a position are read from the earliest record.
    """
    rows = [r for r in positions.select("partition", "position").collect() if r.position is not None]
    if not rows:
        return F.lit(True)
    bounded = [r.partition for r in rows]
    keep = ~F.col("partition").isin(bounded)
    for r in rows:
        keep = keep | ((F.col("partition") == r.partition) & (F.col("offset") >= F.lit(r.position)))
    return keep


def from_position(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position, or all without one."""
    return records.where(position_filter(positions))


def next_positions(scanned: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Commits to save after a scan: last scanned offset + 1 per partition."""
    return scanned.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
