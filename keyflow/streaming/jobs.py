"""Streaming jobs over topic landings.

Each job takes a streaming DataFrame of landed records and a job folder,
runs until everything available is processed, and returns what its sinks
hold, read back in batch. The folder keeps the checkpoint (source position
and operator state), the sink outputs and the printed lines; running the job
again on the same folder continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.codec import STUDENT_FIELDS, decode_long, encode_long
from keyflow.functions.render import kv_line
from keyflow.functions.text import has_tokens, lowered
from keyflow.operators import text as T
from keyflow.operators import tracking as TR
from keyflow.operators.joins import as_of_join
from keyflow.operators.periods import stays
from keyflow.operators.windows import tumbling_counts
from keyflow.sources.kafka import send
from keyflow.sources.topics import RECORD_ID
from keyflow.streaming.followed import merge_latest
from keyflow.streaming.named import NamedStore
from keyflow.streaming.parted import PartedTable
from keyflow.streaming.runner import (
    BATCH_ID,
    latest_updates,
    read_batches,
    run_available,
    write_batch,
    write_batch_lines,
)
from keyflow.streaming.upsert import current_version, read_version, upsert_batch, upsert_latest


def copy_records(stream: DataFrame, folder: str) -> DataFrame:
    """Copy every distinct record to a topic folder; copies of a record are written once.

    The file sink commits each micro-batch exactly once; the de-duplication
    state lives in the checkpoint, so copies that land in a later run are
    still recognised.
    """
    out = f"{folder}/topic"
    distinct = stream.dropDuplicates(RECORD_ID).select("key", "value", "partition", "offset", "timestamp")
    run_available(distinct, f"{folder}/checkpoint", "copy_topic", sink_format="parquet", sink_path=out)
    return stream.sparkSession.read.parquet(out)


def _token_job(stream: DataFrame, folder: str, name: str, shape, printed, extra_sink=None) -> DataFrame:
    spark = stream.sparkSession
    tokens = shape(stream.dropDuplicates(RECORD_ID))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df, f"{folder}/topic", batch_id)
        write_batch_lines(df, printed, f"{folder}/printed", batch_id)
        if extra_sink is not None:
            extra_sink(df, batch_id)
        df.unpersist()

    run_available(tokens, f"{folder}/checkpoint", name, batch=batch)
    return read_batches(spark, f"{folder}/topic").drop(BATCH_ID)


def split_lines(stream: DataFrame, folder: str) -> DataFrame:
    """Tokens of every record, case kept, printed as key:token and appended to a topic folder."""
    return _token_job(
        stream,
        folder,
        "split_lines",
        lambda s: T.tokens(s).select("partition", "offset", "pos", "key", "token"),
        kv_line(F.col("key"), F.col("token")),
    )


def filter_tokens(stream: DataFrame, folder: str, substrings: list[str]) -> DataFrame:
    """Tokens containing one of `substrings`, printed and appended to a topic folder."""
    return _token_job(
        stream,
        folder,
        "filter_tokens",
        lambda s: T.filter_tokens(s, substrings),
        kv_line(F.col("key"), F.col("token")),
    )


def route_tokens(stream: DataFrame, folder: str, branches: list[tuple[str, str]]) -> DataFrame:
    """Tokens routed to their first matching branch; each branch gets its own topic folder."""

    def per_branch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy("branch").parquet(f"{folder}/branches/{BATCH_ID}={batch_id}")

    return _token_job(
        stream,
        folder,
        "route_tokens",
        lambda s: T.route_tokens(s, branches),
        kv_line(F.col("key"), F.col("token")),
        extra_sink=per_branch,
    )


TOPIC_POSITION = ["partition", "offset", "pos"]


def feed_topics(stream: DataFrame, folder: str, outgoing, counted: dict[str, str], servers: str | None = None) -> DataFrame:
    """Feed many topics from one read of the stream; returns the rows that went out.

    `outgoing` turns records into rows (topic, partition, offset, pos, key,
    value). `counted` names the topics for the running counts of words
    ("word") and of their first characters ("initial"), sent as 8-byte values
    whenever they change. Rows go to live topics if `servers` names a broker,
    and always to one folder per topic, where a repeated micro-batch replaces
    its own rows.
    """
    spark = stream.sparkSession

    def write(df: DataFrame, path: str, batch_id: int, origin: list[str]) -> None:
        writer = df.withColumn(BATCH_ID, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("topic", BATCH_ID).parquet(path)
        if servers:
            mine = df.sparkSession.read.schema(df.schema.add(BATCH_ID, "int")).parquet(path).where(F.col(BATCH_ID) == batch_id)
            send(mine, servers, [*origin, BATCH_ID])

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        session = df.sparkSession
        write(outgoing(df), f"{folder}/topics", batch_id, TOPIC_POSITION)
        words = T.lower_tokens(df)
        for key, counts in (("word", T.count_words(words)), ("initial", T.count_initials(words))):
            table = f"{folder}/{key}_counts"
            if batch_id > 0:
                before = read_version(session, table, batch_id - 1).withColumnRenamed("count", "before")
                total = (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")
                counts = counts.join(before, key, "left").select(key, total)
            upsert_batch(session, table, counts, [key], batch_id)
            changed = read_version(session, table, batch_id).join(counts.select(key), key, "left_semi")
            updates = changed.select(F.lit(counted[key]).alias("topic"), F.col(key).alias("key"), encode_long(F.col("count")).alias("value"))
            write(updates, f"{folder}/count_topics", batch_id, [])
        df.unpersist()

    run_available(stream.dropDuplicates(RECORD_ID), f"{folder}/checkpoint", "feed_topics", batch=batch)
    return spark.read.parquet(f"{folder}/topics").select("topic", *TOPIC_POSITION, "key", "value")


def _count_job(stream: DataFrame, folder: str, name: str, grouped: DataFrame, key: str) -> DataFrame:
    """Publish count updates of a streaming aggregate as (string, 8-byte count) records."""
    spark = stream.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        records = df.select(F.col(key).alias("key"), encode_long(F.col("count")).alias("value")).persist()
        write_batch(records, f"{folder}/topic", batch_id)
        write_batch_lines(records, kv_line(F.col("key"), decode_long(F.col("value"))), f"{folder}/printed", batch_id)
        records.unpersist()

    run_available(grouped, f"{folder}/checkpoint", name, mode="update", batch=batch)
    updates = read_batches(spark, f"{folder}/topic")
    latest = latest_updates(updates, ["key"], ["value"])
    return latest.select(F.col("key").alias(key), decode_long(F.col("value")).alias("count"))


def word_count(stream: DataFrame, folder: str) -> DataFrame:
    """All-time count of each lower-cased word, kept under the job's checkpoint.

    Count updates go out as (word, 8-byte big-endian count) records and as
    word:count lines; the result is the last update of every word.
    """
    words = T.lower_tokens(stream.dropDuplicates(RECORD_ID))
    return _count_job(stream, folder, "word_count", T.count_words(words), "word")


def initial_count(stream: DataFrame, folder: str) -> DataFrame:
    """Count of non-empty lower-cased tokens by first character, published as count records."""
    words = T.lower_tokens(stream.dropDuplicates(RECORD_ID))
    return _count_job(stream, folder, "initial_count", T.count_initials(words), "initial")


def count_updates(stream: DataFrame, folder: str) -> DataFrame:
    """Every intermediate word-count update a running stream publishes: (batch_id, word, count)."""
    spark = stream.sparkSession
    words = T.lower_tokens(stream.dropDuplicates(RECORD_ID))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{folder}/updates", batch_id)

    run_available(T.count_words(words), f"{folder}/checkpoint", "count_updates", mode="update", batch=batch)
    return read_batches(spark, f"{folder}/updates").select(BATCH_ID, "word", "count")


COUNTS = "window_start timestamp, window_end timestamp, word string, count long, hour long, batch_id int"
REACHED = "topic string, partition int, window_start timestamp, first long, batch_id int"


def _on_time(df: DataFrame, folder: str, batch_id: int, width: str) -> DataFrame:
    """Records of a micro-batch whose window no record with a lower offset has closed, whenever that one landed.

    A window is closed by any record of its topic partition from the window's
    end on. So it is enough to keep the lowest offset of each partition and
    window, and to take the least of those from the window's end on.
    """
    partition = ["topic", "partition"]
    window = F.window("timestamp", width)
    bearing = df.where(has_tokens(lowered(F.col("value")))).select("*", window.start.alias("window_start"), window.end.alias("window_end"))
    write_batch(bearing.groupBy(*partition, "window_start").agg(F.min("offset").alias("first")), f"{folder}/reached", batch_id)
    asked = bearing.select(*partition, F.col("window_end").alias("window_start")).distinct()
    earliest = asked.agg(F.min("window_start")).first()[0]
    reached = df.sparkSession.read.schema(REACHED).parquet(f"{folder}/reached")
    reached = reached.where((F.col(BATCH_ID) <= batch_id) & (F.col("window_start") >= F.lit(earliest)))
    both = reached.select(*partition, "window_start", "first").unionByName(asked.withColumn("first", F.lit(None).cast("long")))
    from_here_on = Window.partitionBy(*partition).orderBy(F.col("window_start").desc())  # equal windows included
    closed = both.groupBy(*partition, "window_start").agg(F.min("first").alias("first"))
    closed = closed.select(*partition, F.col("window_start").alias("window_end"), F.min("first").over(from_here_on).alias("closed_at"))
    timed = bearing.join(closed, [*partition, "window_end"])
    return timed.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("offset"))).select(df.columns)


def windowed_word_count(stream: DataFrame, folder: str, width: str = config.WINDOW) -> DataFrame:
    """Words per tumbling window, late records dropped exactly before counting.

    Stream time is the largest record time seen in a topic partition at lower
    offsets, so a record is dropped as soon as another record of its partition
    has closed its window, not one micro-batch later as a watermark would.
    Records may land out of offset order; one that lands behind higher offsets
    is judged by its own place, but takes back nothing counted before.

    Counts lie in folders by hour of their windows, and a micro-batch adds up
    the hours that it touches.
    """
    spark = stream.sparkSession
    window = ["window_start", "window_end", "word"]

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        session = df.sparkSession
        counts = tumbling_counts(T.lower_tokens(_on_time(df, folder, batch_id, width)), width)
        hour = F.floor(F.unix_seconds("window_start") / 3600).alias("hour")
        counts.select("*", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{folder}/counts/{BATCH_ID}={batch_id}")
        df.unpersist()

        so_far = session.read.schema(COUNTS).parquet(f"{folder}/counts").where(F.col(BATCH_ID) <= batch_id)
        hours = [r["hour"] for r in so_far.where(F.col(BATCH_ID) == batch_id).select("hour").distinct().collect()]
        totals = so_far.where(F.col("hour").isin(hours)).groupBy(*window).agg(F.sum("count").alias("count"), F.max(BATCH_ID).alias("last"))
        updates = totals.where(F.col("last") == batch_id).drop("last")
        write_batch(updates, f"{folder}/updates", batch_id)
        line = F.concat(
            F.lit("["), F.col("window_start").cast("string"), F.lit(", "), F.col("window_end").cast("string"),
            F.lit(") "), F.col("word"), F.lit(":"), F.col("count").cast("string"),
        )
        written = session.read.parquet(f"{folder}/updates/{BATCH_ID}={batch_id}")
        write_batch_lines(written, line, f"{folder}/printed", batch_id)

    run_available(stream.dropDuplicates(RECORD_ID), f"{folder}/checkpoint", "windowed_word_count", batch=batch)
    updates = read_batches(spark, f"{folder}/updates")
    return latest_updates(updates, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count"
    )


def watermark_word_count(stream: DataFrame, folder: str, width: str = config.WINDOW, delay: str = "0 seconds") -> DataFrame:
    """Words per tumbling window with Spark's event-time watermark instead of the exact rule.

    The watermark moves between micro-batches and late rows are dropped one
    batch later, so counts depend on how the input is cut into batches.
    Returns the final count per (window, word).
    """
    spark = stream.sparkSession
    words = T.lower_tokens(stream.dropDuplicates(RECORD_ID)).withWatermark("timestamp", delay)
    counts = (
        words.groupBy(F.window("timestamp", width).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{folder}/updates", batch_id)

    run_available(counts, f"{folder}/checkpoint", "windowed_count_watermark", mode="update", batch=batch)
    updates = read_batches(spark, f"{folder}/updates")
    return latest_updates(updates, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count"
    )


CITY_COUNTS = "city string, users long, updated boolean"


def city_user_count(stream: DataFrame, folder: str) -> DataFrame:
    """Users currently in each city, with retractions, kept in a store beside the job's checkpoint.

    Each micro-batch merges its users' latest cities into a stored table. What
    that changes takes a user from the old city and adds one to the new; a
    user's other records only name cities, which keep a row at 0. Copies and
    older records change nothing, and a busy user is one row per task.
    """
    spark = stream.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        store = NamedStore(df.sparkSession, folder, "state")
        if store.version > batch_id:
            return  # this batch was complete before a restart
        df = df.persist()
        moves = merge_latest(store, "users", df)
        left = moves.select(F.col("old_value").alias("city"), F.lit(-1).cast("long").alias("users"))
        entered = moves.select(F.col("new_value").alias("city"), F.lit(1).cast("long").alias("users"))
        named = df.where("key IS NOT NULL").select(F.col("value").alias("city"), F.lit(0).cast("long").alias("users")).distinct()
        changes = left.unionByName(entered).unionByName(named).where("city IS NOT NULL").withColumn("updated", F.lit(True))
        before = store.table("counts", CITY_COUNTS).withColumn("updated", F.lit(False))
        both = before.unionByName(changes).groupBy("city").agg(F.sum("users").alias("users"), F.max("updated").alias("updated"))
        counts = store.write("counts", both)
        write_batch_lines(counts.where("updated"), kv_line(F.col("city"), F.col("users")), f"{folder}/printed", batch_id)
        store.commit(df.sparkSession.createDataFrame([(batch_id,)], "batch_id long").coalesce(1))
        df.unpersist()

    run_available(stream.select("key", "offset", "value"), f"{folder}/checkpoint", "city_user_count", batch=batch)
    return NamedStore(spark, folder, "state").table("counts", CITY_COUNTS).select("city", "users")


def location_history(stream: DataFrame, folder: str) -> DataFrame:
    """Each user's cities in offset order, kept as streaming aggregate state.

    The state holds a set of (offset, partition, city) per user, so copies
    collapse; every update is printed as user:history. The state of a user
    grows with its history, as the history itself does.
    """
    spark = stream.sparkSession
    kept = stream.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    histories = kept.groupBy("key").agg(F.collect_set(F.struct("offset", "partition", "value")).alias("h"))
    ordered = histories.select(
        F.col("key").alias("user"), F.transform(F.sort_array("h"), lambda e: e["value"]).alias("cities")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df, f"{folder}/updates", batch_id)
        write_batch_lines(
            df, kv_line(F.col("user"), F.concat_ws(",", F.col("cities"))), f"{folder}/printed", batch_id
        )
        df.unpersist()

    run_available(ordered, f"{folder}/checkpoint", "location_history", mode="update", batch=batch)
    updates = read_batches(spark, f"{folder}/updates")
    return latest_updates(updates, ["user"], ["cities"])


def changelog_table(stream: DataFrame, folder: str, key: str = "key", value: str = "value") -> DataFrame:
    """A changelog read as a table, kept by merging: (key, value) of every live key.

    Each micro-batch merges its latest record per key (by offset) into the
    parts of the table that it touches. A tombstone stays with its offset, so
    an older record landing later can't bring a deleted key back. Null keys
    are skipped.
    """
    table = PartedTable(stream.sparkSession, f"{folder}/table", f"{key} string, offset long, {value} string", key)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.keep_latest(df, [key], ["offset"])

    run_available(stream.select(key, "offset", value), f"{folder}/checkpoint", "changelog_table", batch=batch)
    return table.read().where(F.col(value).isNotNull()).select(key, value)


def location_periods(stream: DataFrame, folder: str) -> DataFrame:
    """The history of users' cities as a table of stays: (user, city, valid_from, valid_to).

    Records apply at their own time, in whatever order they land: a late one
    splits, shortens or joins earlier stays. Both the records and the stays
    lie in parts by user, and a micro-batch rewrites only the parts of its users.
    """
    spark = stream.sparkSession
    applied = PartedTable(spark, f"{folder}/applied", "key string, timestamp timestamp, offset long, value string", "key")
    periods = PartedTable(spark, f"{folder}/periods", "user string, city string, valid_from timestamp, valid_to timestamp", "user")

    def batch(df: DataFrame, batch_id: int) -> None:
        parts = applied.keep_latest(df, ["key", "timestamp"], ["offset"])
        if parts:
            periods.replace(stays(applied.read(parts)), parts)

    run_available(stream.select("key", "timestamp", "offset", "value"), f"{folder}/checkpoint", "location_periods", batch=batch)
    return periods.read()


STUDENTS = "id string, timestamp timestamp, partition int, offset long, name string, age int, course string, latitude double, longitude double"


def _students(spark: SparkSession, folder: str) -> PartedTable:
    """The state table of students in a job folder."""
    return PartedTable(spark, f"{folder}/students", STUDENTS, "id")


def tracked_students(spark: SparkSession, folder: str) -> DataFrame:
    """The latest entity per id, with its position, as the last micro-batch left it."""
    return _students(spark, folder).read().select(*STUDENT_FIELDS, "partition", "offset")


def latest_entities(stream: DataFrame, folder: str) -> DataFrame:
    """The latest student entity per payload id, merged into a state table each micro-batch.

    Null entities and bad payloads never delete a student; the order is
    (timestamp, partition, offset).
    """
    spark = stream.sparkSession
    ents = TR.entities(TR.decoded(TR.classify(stream)))

    def batch(df: DataFrame, batch_id: int) -> None:
        _students(df.sparkSession, folder).keep_latest(df, ["id"], TR.ENTITY_ORDER)

    run_available(ents.select(*TR.ENTITY_ORDER, *STUDENT_FIELDS), f"{folder}/checkpoint", "latest_students", batch=batch)
    return tracked_students(spark, folder)


def quarantine_payloads(stream: DataFrame, folder: str) -> DataFrame:
    """Append every undecodable entity record, with its reason, to a quarantine folder."""
    bad = TR.quarantine(TR.classify(stream.dropDuplicates(RECORD_ID)))
    out = f"{folder}/quarantine"
    run_available(bad, f"{folder}/quarantine_checkpoint", "quarantine", sink_format="parquet", sink_path=out)
    return stream.sparkSession.read.parquet(out)


def _with_neighbours(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """The `new` entities and those `earlier` ones whose movement, or whose successor's, depends on them.

    Per id with new entities these are the earlier ones between the first and
    the last new one, and the nearest on either side.
    """
    order = F.struct(*TR.ENTITY_ORDER)
    span = new.groupBy("id").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    side = F.when(order < F.col("first"), -1).when(order > F.col("last"), 1).otherwise(0)
    placed = earlier.join(span, "id").select(*new.columns, side.alias("side"))
    row = F.struct(*TR.ENTITY_ORDER, *[c for c in new.columns if c not in TR.ENTITY_ORDER])
    nearest = (
        placed.where("side != 0")
        .groupBy("id", "side")
        .agg(F.max(row).alias("latest"), F.min(row).alias("earliest"))
        .select(F.when(F.col("side") < 0, F.col("latest")).otherwise(F.col("earliest")).alias("row"))
    )
    return new.unionByName(placed.where("side = 0").drop("side")).unionByName(nearest.select("row.*"))


def track_students(stream: DataFrame, folder: str) -> DataFrame:
    """Movements of every student and its latest state, under one checkpoint.

    Each batch writes its records once, parsed, with bad payloads told apart,
    and merges the changed students into a state table. Movements are
    computed for the batch's entities and the earlier ones beside them, so an
    entity that lands late gets its movement and corrects its successor's.
    Returns the latest movement of every record, with its report line.
    """
    spark = stream.sparkSession
    parsed = TR.sorted_out(TR.classify(stream.dropDuplicates(RECORD_ID)))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{folder}/records", batch_id)
        records = read_batches(df.sparkSession, f"{folder}/records")
        landed = records.where(F.col(BATCH_ID) == batch_id)
        write_batch(landed.where("status = 'bad'").select("partition", "offset", "key", "reason"), f"{folder}/quarantine", batch_id)
        good = TR.entities(records.where("status = 'ok'")).select(BATCH_ID, *TR.ENTITY_ORDER, *STUDENT_FIELDS)
        new = good.where(F.col(BATCH_ID) == batch_id)
        position = ["id", *TR.ENTITY_ORDER, "latitude", "longitude"]
        touched = _with_neighbours(new.select(*position), good.where(F.col(BATCH_ID) < batch_id).select(*position))
        write_batch(TR.movement_lines(TR.movements(touched)), f"{folder}/moves", batch_id)
        _students(df.sparkSession, folder).keep_latest(new, ["id"], TR.ENTITY_ORDER)

    run_available(parsed, f"{folder}/checkpoint", "track_students", batch=batch)
    return latest_updates(read_batches(spark, f"{folder}/moves"), ["partition", "offset"], ["id", "distance", "line"])


def latest_students_listing(stream: DataFrame, folder: str) -> DataFrame:
    """After every poll, the full current state of all students: (batch_id, id, fields, partition, offset).

    Complete mode re-emits the whole state each micro-batch, which is what a
    per-poll listing is; its output grows with state size times batches.
    """
    spark = stream.sparkSession
    ents = TR.entities(TR.decoded(TR.classify(stream.dropDuplicates(RECORD_ID))))
    state = TR.latest_state(ents)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{folder}/listings", batch_id)

    run_available(state, f"{folder}/checkpoint", "state_listing_per_poll", mode="complete", batch=batch)
    return read_batches(spark, f"{folder}/listings")


def enrich_stream(locations: DataFrame, temperatures: DataFrame, folder: str, bucket_ms: int = config.TIME_BUCKET_MS) -> DataFrame:
    """Location events enriched with city temperatures on two live streams.

    Both streams are tagged and unioned, and copies of a record count once
    whenever they land. An event takes the value that is current when it is
    processed: the last one at or before its time, of those that landed with
    it and the newest of those before. A table carries that one from batch to
    batch, a row per city; an event older than all of them takes it too.
    Events are looked up by time bucket, so those of a busy city spread over
    many tasks.
    """
    spark = locations.sparkSession
    columns = ["key", "value", "partition", "offset", "timestamp"]
    events = locations.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("topic", *columns, F.lit(1).alias("side"))
    changes = temperatures.where(F.col("key").isNotNull()).select("topic", *columns, F.lit(0).alias("side"))

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        both = df.persist()
        landed = both.where("side = 0").select("key", "value", "offset", "timestamp")
        table = landed
        if batch_id > 0:
            earliest = F.lit("0001-01-01 00:00:00").cast("timestamp")
            before = read_version(session, f"{folder}/temperatures", batch_id - 1).select("key", "value", "offset", "timestamp")
            # At its own time it competes with what landed now; events older than all of that take it too.
            table = landed.unionByName(before).unionByName(before.withColumn("timestamp", earliest))
        joined = as_of_join(both.where("side = 1").select(*columns), table, event_key="value", bucket_ms=bucket_ms).select(
            "partition",
            "offset",
            F.col("key").alias("user"),
            F.col("value").alias("city"),
            F.col("table_value").alias("temperature"),
            "timestamp",
        )
        write_batch(joined, f"{folder}/enriched", batch_id)
        upsert_latest(session, f"{folder}/temperatures", landed, ["key"], ["timestamp", "offset"], ["value"], batch_id)
        written = session.read.parquet(f"{folder}/enriched/{BATCH_ID}={batch_id}")
        write_batch_lines(written, kv_line(F.col("user"), F.col("temperature")), f"{folder}/printed", batch_id)
        both.unpersist()

    distinct = events.unionByName(changes).dropDuplicates(["side", *RECORD_ID])
    run_available(distinct, f"{folder}/checkpoint", "user_temperature_stream", batch=batch)
    return read_batches(spark, f"{folder}/enriched")


def enrich_as_of(locations: DataFrame, temperatures: DataFrame, folder: str, bucket_ms: int = config.TIME_BUCKET_MS) -> DataFrame:
    """Location events from a stream, each enriched as of its time from the temperature changelog.

    The changelog is read as a table, so every micro-batch of events is
    joined to the whole history of temperatures with the as-of rule: the
    last temperature record of the city at or before the event. Copies of an
    event are written once; each output row is also printed as user:temperature.
    """
    spark = locations.sparkSession
    events = (
        locations.dropDuplicates(RECORD_ID)
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select("partition", "offset", "key", "value", "timestamp")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        joined = as_of_join(df, temperatures, event_key="value", bucket_ms=bucket_ms).select(
            "partition",
            "offset",
            F.col("key").alias("user"),
            F.col("value").alias("city"),
            F.col("table_value").alias("temperature"),
        )
        write_batch(joined, f"{folder}/enriched", batch_id)
        written = df.sparkSession.read.parquet(f"{folder}/enriched/{BATCH_ID}={batch_id}")
        write_batch_lines(written, kv_line(F.col("user"), F.col("temperature")), f"{folder}/printed", batch_id)

    run_available(events, f"{folder}/checkpoint", "user_temperature", batch=batch)
    return read_batches(spark, f"{folder}/enriched").drop(BATCH_ID)


def incremental_word_count(stream: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """One incremental run of the word-count table over files landed since the last run.

    The checkpoint holds the file-source log (which files were read), the
    seen record ids (copies landing in different runs count once) and the
    counts; each micro-batch upserts the changed counts into a table version.
    Returns the table after the run and its version (-1 before any batch).
    """
    spark = stream.sparkSession
    words = T.lower_tokens(stream.dropDuplicates(RECORD_ID))

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_batch(df.sparkSession, f"{folder}/table", df, ["word"], batch_id)

    run_available(T.count_words(words), f"{folder}/checkpoint", "incremental_word_count", mode="update", batch=batch)
    version = current_version(spark, f"{folder}/table")
    if version < 0:
        return spark.createDataFrame([], "word string, count bigint"), version
    return read_version(spark, f"{folder}/table", version), version


__all__ = [
    "copy_records",
    "split_lines",
    "feed_topics",
    "filter_tokens",
    "route_tokens",
    "word_count",
    "initial_count",
    "count_updates",
    "windowed_word_count",
    "watermark_word_count",
    "city_user_count",
    "location_history",
    "quarantine_payloads",
    "changelog_table",
    "latest_entities",
    "location_periods",
    "track_students",
    "latest_students_listing",
    "enrich_stream",
    "enrich_as_of",
    "incremental_word_count",
    "tracked_students",
]
