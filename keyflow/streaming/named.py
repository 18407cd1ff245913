"""Counting jobs that resume by name.

A store is a folder that carries the job's name. Each run writes a new version
of it: the job's tables, then the offset up to which each partition was read.
A version counts once its positions are complete, so tables and positions
always belong together: a run that dies in between is repeated by the next one
from the version before. A run needs to know the name only, and reads no record
that an earlier run has read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.offsets import progress, record_ids
from keyflow.operators.text import count_initials, count_words, lower_tokens
from keyflow.sources.batches import Landed, between
from keyflow.sources.positions import current_positions, group_topics
from keyflow.sources.topics import distinct_records

POSITIONS = "positions"


class NamedStore:
    """The tables and read positions that a job keeps under `name` in the folder `root`."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        complete = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/v*/{POSITIONS}/_SUCCESS")) or []
        self.version = max((int(f.getPath().getParent().getParent().getName()[1:]) for f in complete), default=0)

    def _path(self, version: int, table: str) -> str:
        return f"{self.folder}/v{version}/{table}"

    def table(self, name: str, schema: str) -> DataFrame:
        """A table of the latest version; empty before the first run."""
        if not self.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(self.version, name))

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table of the next version and return what was written."""
        path = self._path(self.version + 1, name)
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def log(self, name: str, schema: str) -> DataFrame:
        """What all versions so far have written under `name`."""
        paths = [self._path(v, name) for v in range(1, self.version + 1)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def part_versions(self, name: str) -> dict[int, int]:
        """The parts of a table that is kept in parts, each with the version that wrote it last."""
        return {r["part"]: r["version"] for r in self.table(f"{name}_parts", "part int, version int").collect()}

    def parts(self, name: str, schema: str, wanted: set[int]) -> DataFrame:
        """The rows of the `wanted` parts of a table."""
        paths = [f"{self._path(v, name)}/part={p}" for p, v in self.part_versions(name).items() if p in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_parts(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the parts that the column `part` of `rows` names; the others stay where earlier versions wrote them."""
        path = self._path(self.version + 1, name)
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path)
        new = {r["part"]: self.version + 1 for r in written.select("part").distinct().collect()}
        versions = list((self.part_versions(name) | new).items())
        self.write(f"{name}_parts", self.spark.createDataFrame(versions, "part int, version int").coalesce(1))
        return written

    def commit(self, positions: DataFrame) -> None:
        """Complete the next version with the table of its positions; it becomes the latest."""
        self.write(POSITIONS, positions)
        self.version += 1


class Run(NamedTuple):
    """What a run read and what its store holds afterwards."""

    records: int
    keys: int
    total: int


def _added(store: NamedStore, counts: DataFrame, key: str) -> DataFrame:
    """The stored counts with those of new records added."""
    schema = f"{key} string, count long"
    both = store.table("counts", schema).unionByName(counts.select(key, "count"))
    return store.write("counts", both.groupBy(key).agg(F.sum("count").alias("count")))


def add_words(store: NamedStore, records: DataFrame) -> DataFrame:
    """Add the lower-cased words of new records to the stored counts."""
    return _added(store, count_words(lower_tokens(records)), "word")


def add_initials(store: NamedStore, records: DataFrame) -> DataFrame:
    """Add the first characters of new records' words to the stored counts."""
    return _added(store, count_initials(lower_tokens(records)), "initial")


def move_users(store: NamedStore, records: DataFrame) -> DataFrame:
    """Move users between the stored cities, each to the city of its latest record; a null value takes it out.

    The store also keeps every user's city. A city that empties stays at 0.
    """
    schema = "key string, offset long, value string"
    keyed = records.where("key IS NOT NULL")
    latest = keyed.groupBy("key").agg(F.max(F.struct("offset", "value")).alias("new")).select("key", "new")
    old = store.table("users", schema).select("key", F.struct("offset", "value").alias("old"))
    both = old.join(latest, "key", "full")
    users = store.write("users", both.select("key", F.coalesce("new", "old").alias("now")).select("key", "now.offset", "now.value"))
    named = keyed.select(F.col("value").alias("city")).union(store.table("counts", "city string, count long").select("city"))
    held = users.groupBy(F.col("value").alias("city")).agg(F.count("*").alias("count"))
    counts = named.where("city IS NOT NULL").distinct().join(held, "city", "left")
    return store.write("counts", counts.select("city", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


JOBS: dict[str, Callable[[NamedStore, DataFrame], DataFrame]] = {
    "count-store": add_words,
    "total-count-store": add_initials,
    "aggregated-table-store": move_users,
}


def resume(spark: SparkSession, root: str, name: str, topic: str, landing: DataFrame, landed: Landed) -> Run | None:
    """Run the job stored under `name` on the records that landed since its last run.

    Records are distinct by partition and offset. With nothing new the store
    stays as it is and there is no result.
    """
    store = NamedStore(spark, root, name)
    schema = "partition int, offset long"
    before = {r["partition"]: r["offset"] for r in store.table(POSITIONS, schema).collect()}
    new = distinct_records(landing.where((F.col("topic") == topic) & between(topic, before, landed)))
    read = new.groupBy("partition").agg(F.count("*").alias("records"), (F.max("offset") + 1).alias("next")).collect()
    if not read:
        return None
    keys, total = JOBS[name](store, new).agg(F.count("*"), F.sum("count")).first()
    after = before | {r["partition"]: r["next"] for r in read}
    store.commit(spark.createDataFrame(list(after.items()), schema).coalesce(1))
    return Run(sum(r["records"] for r in read), keys, total or 0)


def poll(store: NamedStore, topics: dict[str, DataFrame], commits: DataFrame, landed: Landed) -> DataFrame:
    """Let every consumer group read what landed since its saved position, and save the new one.

    `topics` maps a topic to its landing. The first poll starts at the
    committed positions, every later one at those the poll before has saved.
    Returns (group_id, topic, partition, records, position) for the partitions
    where a group read something.
    """
    schema = "group_id string, topic string, partition int, position long"
    groups = group_topics(commits)
    positions = store.table(POSITIONS, schema) if store.version else current_positions(commits)
    # Where the slowest group of each partition stands; a group without a position reads from the start.
    least = F.min(F.coalesce("position", F.lit(0))).alias("start")
    placed = groups.join(positions, ["group_id", "topic"]).groupBy("topic", "partition").agg(least, F.count("*").alias("placed"))
    readers = groups.groupBy("topic").agg(F.count("*").alias("readers"))
    starts: dict[str, dict[int, int]] = {r["topic"]: {} for r in readers.collect()}
    for r in placed.join(readers, "topic").where("placed = readers").collect():
        starts[r["topic"]][r["partition"]] = r["start"]
    new = [df.where((F.col("topic") == t) & between(t, starts[t], landed)) for t, df in topics.items() if t in starts]
    behind = progress(record_ids(*new), groups, positions).where("lag > 0")
    read = store.write("read", behind.select("group_id", "topic", "partition", F.col("lag").alias("records"), F.col("end_offset").alias("position")))
    key = ["group_id", "topic", "partition"]
    store.commit(read.select(*key, "position").unionByName(positions.join(read, key, "left_anti")).coalesce(1))
    return read
