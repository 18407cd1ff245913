"""Tables that follow their topics batch by batch, and publish what each batch changed.

Tables, published changes and read positions go into one version of a named
store, which counts as a whole or not at all. A run that dies in between is
repeated by the next one, so no change is lost and none is published twice. A
version writes only the parts of a table that its batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import as_of_join
from keyflow.sources.batches import Landed, between
from keyflow.sources.topics import distinct_records
from keyflow.streaming.named import POSITIONS, NamedStore

PARTS = 16
HOUR = 3_600

TABLE = "key string, offset long, value string"
TABLE_CHANGES = "batch long, key string, old_value string, new_value string"
RESULTS = "partition int, offset long, user string, city string, timestamp timestamp, temperature string"
RESULT_CHANGES = "batch long, partition int, offset long, user string, city string, change string, temperature string"
READ = "topic string, partition int, offset long"


def merge_latest(store: NamedStore, name: str, changelog: DataFrame) -> DataFrame:
    """Merge changelog records (key, offset, value) into the table `name` of the store's next version.

    Returns (key, old_value, new_value) for the keys whose value changed. The
    highest offset of a key counts, and deleted keys stay with a null value, so
    records may be repeated and land in any order. Null keys are ignored.
    """
    record, part = F.struct("offset", "value"), F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int").alias("part")
    keyed = changelog.where("key IS NOT NULL")
    touched = {r["part"] for r in keyed.select(part).distinct().collect()}
    new = keyed.groupBy("key").agg(F.max(record).alias("new"))
    both = store.parts(name, TABLE, touched).select("key", record.alias("old")).join(new, "key", "full")
    merged = both.select("key", F.greatest("old", "new").alias("now"), F.col("old.value").alias("before"))
    written = store.write_parts(name, merged.select("key", "now.offset", "now.value", "before", part))
    changed = written.where("NOT value <=> before")
    return changed.select("key", F.col("before").alias("old_value"), F.col("value").alias("new_value"))


def _unread(store: NamedStore, landings: dict[str, DataFrame], landed: Landed) -> tuple[list[DataFrame], DataFrame | None]:
    """The distinct records of each topic that landed since the store's last version, and the positions behind them, if any."""
    before = {(r["topic"], r["partition"]): r["offset"] for r in store.table(POSITIONS, READ).collect()}
    new = []
    for topic, landing in landings.items():
        starts = {p: offset for (t, p), offset in before.items() if t == topic}
        new.append(distinct_records(landing.where((F.col("topic") == topic) & between(topic, starts, landed))))
    after = dict(before)
    for topic, records in zip(landings, new):
        after |= {(topic, r["partition"]): r["next"] for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()}
    if after == before:
        return new, None
    return new, store.spark.createDataFrame([(*place, offset) for place, offset in after.items()], READ).coalesce(1)


def follow_table(store: NamedStore, topic: str, landing: DataFrame, landed: Landed) -> None:
    """Bring the stored table of a changelog topic up to date and publish the batch's net changes.

    They go out as (key, value) records, null for a deletion, and into the log
    `changes` with the old value beside the new one.
    """
    (records,), positions = _unread(store, {topic: landing}, landed)
    if positions is None:
        return
    changes = merge_latest(store, "table", records).withColumn("batch", F.lit(landed.batch).cast("long"))
    written = store.write("changes", changes)
    store.write("topic", written.select("key", F.col("new_value").alias("value")))
    store.commit(positions)


def _recent(table: DataFrame, start: int) -> DataFrame:
    """A changelog (key, value, offset, timestamp) from `start`, in epoch seconds, on, with the last record of each key before it."""
    columns = ["timestamp", "offset", "value"]
    table = table.where("key IS NOT NULL").select("key", *columns)
    old = F.unix_seconds("timestamp") < start
    last = table.where(old).groupBy("key").agg(F.max(F.struct(*columns)).alias("last"))
    return table.where(~old).unionByName(last.select("key", "last.*"))


def _hour() -> Column:
    """The part of a result: the hour of its event."""
    return F.floor(F.unix_seconds("timestamp") / HOUR).cast("int").alias("part")


def _stale(known: DataFrame, changes: DataFrame, last: int) -> DataFrame:
    """(city, part): the hours, up to `last`, in which new temperatures can change what a city's events show.

    A temperature holds until the city's next one, so these are the hours from
    each new record to the next hour with a record of the city.
    """
    hours = known.select("key", _hour(), F.lit(False).alias("new")).unionByName(changes.select("key", _hour(), F.lit(True).alias("new")))
    recorded = hours.where("key IS NOT NULL").groupBy("key", "part").agg(F.max("new").alias("new"))
    following = F.coalesce(F.lead("part").over(Window.partitionBy("key").orderBy("part")), F.lit(last))
    reached = recorded.withColumn("until", F.least(following, F.lit(last))).where("new AND part <= until")
    return reached.select(F.col("key").alias("city"), F.explode(F.sequence("part", "until")).alias("part")).distinct()


def amend_temperatures(store: NamedStore, topics: tuple[str, str], locations: DataFrame, temperatures: DataFrame, landed: Landed) -> None:
    """Enrich the location events of a batch, and amend earlier results that its temperatures change.

    Results lie in parts by hour of their events. A batch looks up its own
    events, and the earlier ones of cities and hours that its temperatures
    reach; each takes the temperature valid at its time among the records
    landed so far. Other results in the parts that it rewrites stay as they are.
    Events without one stay stored, as a later batch may bring it. The log
    `changes` gets a row per event whose result is new, corrected or withdrawn.
    """
    (events, changes), positions = _unread(store, dict(zip(topics, (locations, temperatures))), landed)
    if positions is None:
        return
    located = events.where("key IS NOT NULL AND value IS NOT NULL").select(
        "partition", "offset", F.col("key").alias("user"), F.col("value").alias("city"), "timestamp", F.lit(None).cast("string").alias("temperature")
    )
    new = store.write("events", located)
    known = temperatures.where((F.col("topic") == topics[1]) & between(topics[1], {}, landed))
    stale = store.write("stale", _stale(known, changes, max(store.part_versions("results"), default=-1)))
    hours = {r["part"] for r in new.select(_hour()).union(stale.select("part")).distinct().collect()}
    old = store.parts("results", RESULTS, hours).select("*", _hour())
    asked = old.join(stale, ["city", "part"], "left_semi").drop("part").unionByName(new)
    looked = as_of_join(asked, _recent(known, min(hours, default=0) * HOUR), event_key="city", keep_all=True)
    amended = looked.withColumnsRenamed({"temperature": "before", "table_value": "temperature"}).select("*", _hour())
    kept = old.join(stale, ["city", "part"], "left_anti").withColumn("before", F.col("temperature"))
    written = store.write_parts("results", amended.unionByName(kept))
    change = F.when(F.col("before").isNull(), "new").when(F.col("temperature").isNull(), "withdrawn").otherwise("corrected")
    amendments = written.where("NOT temperature <=> before").select(
        F.lit(landed.batch).cast("long").alias("batch"), "partition", "offset", "user", "city", change.alias("change"), "temperature"
    )
    store.write("changes", amendments)
    store.commit(positions)
