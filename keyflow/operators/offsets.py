"""Consumer positions against the landed topics: what is left to read, lag, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow import config
from keyflow.operators.ordered import offset_bucket, running_aggregates
from keyflow.sources.positions import current_positions, group_topics

RECORD_ID = ["topic", "partition", "offset"]


def record_ids(*topics: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) over several landings."""
    ids = None
    for t in topics:
        part = t.select(*RECORD_ID)
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def pending(ids: DataFrame, commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, offset) of every record a group has yet to read.

    The group list and the positions come from the commit table, which holds
    a few rows per group and partition and does not grow with the topics.
    """
    with_groups = ids.join(F.broadcast(group_topics(commits)), "topic")
    joined = with_groups.join(F.broadcast(current_positions(commits)), ["group_id", "topic", "partition"], "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).select(
        "group_id", "topic", "partition", "offset"
    )


def lag(ids: DataFrame, commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position, end_offset, lag) per read partition with records."""
    return progress(ids, group_topics(commits), current_positions(commits))


def progress(ids: DataFrame, groups: DataFrame, positions: DataFrame) -> DataFrame:
    """How far each group is behind: as `lag`, from (group_id, topic) and (group_id, topic, partition, position).

    Records are counted between neighbouring positions of a partition first.
    Groups then add up those counts, so records aren't multiplied by groups.
    """
    where = ["topic", "partition"]
    saved = positions.where("position IS NOT NULL").groupBy(*where).agg(F.collect_set("position").alias("saved"))
    reached = F.array_max(F.filter("saved", lambda p: p <= F.col("offset")))
    stretches = (
        ids.join(F.broadcast(saved), where, "left")
        .groupBy(*where, reached.alias("reached"))
        .agg(F.count("*").alias("records"), F.max("offset").alias("last"))
    )
    readers = stretches.join(F.broadcast(groups), "topic").join(F.broadcast(positions), ["group_id", *where], "left")
    unread = F.col("position").isNull() | (F.col("reached") >= F.col("position"))
    return readers.groupBy("group_id", *where).agg(
        F.max("position").alias("position"),
        (F.max("last") + 1).alias("end_offset"),
        F.coalesce(F.sum(F.when(unread, F.col("records"))), F.lit(0)).alias("lag"),
    )


def partition_profile(landing: DataFrame, offset_width: int = config.OFFSET_BUCKET) -> DataFrame:
    """Per (topic, partition): rows, records, copies, ranges, nulls and late records.

    `landing` needs topic, partition, offset, timestamp, key_null and
    value_null, so several landings can be profiled in one pass over their
    union without moving payloads. A record is late when its timestamp is
    below the largest timestamp of records with a lower offset in its partition.
    """
    rows = landing.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    records = landing.dropDuplicates(RECORD_ID)
    scanned = running_aggregates(
        records,
        keys=["topic", "partition"],
        order=["offset"],
        bucket=offset_bucket("offset", offset_width),
        aggs={"before": ("max", F.col("timestamp"))},
        inclusive=False,
    )
    stats = scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count(F.when(F.col("key_null"), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("value_null"), F.lit(1))).alias("null_values"),
        F.count(F.when(F.col("timestamp") < F.col("before"), F.lit(1))).alias("late"),
    )
    return rows.join(stats, ["topic", "partition"]).select(
        "topic",
        "partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        "min_offset",
        "max_offset",
        "min_time",
        "max_time",
        "null_keys",
        "null_values",
        "late",
    )


def profile_columns(landing: DataFrame) -> DataFrame:
    """The light columns `partition_profile` reads from a landing."""
    return landing.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").isNull().alias("key_null"),
        F.col("value").isNull().alias("value_null"),
    )
