"""Jobs that are started anew for every landed batch and go on where their last run stopped."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import config
from keyflow.plans import sql_parts as S
from keyflow.sources.batches import landed_batches
from keyflow.sources.topics import TOPIC_TABLES, read_table
from keyflow.streaming.followed import RESULT_CHANGES, TABLE_CHANGES, amend_temperatures, follow_table
from keyflow.streaming.named import NamedStore, poll, resume

# The topic of each landing.
TOPICS = {
    "line_records": "text-lines",
    "location_updates": "user-locations",
    "temperature_updates": "city-temperatures",
    "student_messages": "student-positions",
}

# The landing and topic that feed each named store.
STORES = {
    "count-store": ("line_records", "text-lines"),
    "total-count-store": ("line_records", "text-lines"),
    "aggregated-table-store": ("location_updates", "user-locations"),
}


def resume_named_jobs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the three counting jobs once per landed batch and log what each run read and stored.

    Stores lie in the folder `root` (by default a fresh one). Calling this
    again with the same folder continues the stores, so batches that an
    earlier call has read give no row. The jobs don't depend on each other
    and run side by side.
    """
    root = root or config.run_folder(spark, "stores")
    batches = landed_batches(read_table(spark, tables_dir, "landing_batches"))

    def runs(store: str) -> list[tuple]:
        table, topic = STORES[store]
        landing = read_table(spark, tables_dir, table)
        done = [(landed.batch, resume(spark, root, store, topic, landing, landed)) for landed in batches]
        return [(store, batch, *run) for batch, run in done if run]

    with ThreadPoolExecutor(len(STORES)) as side_by_side:
        log = [row for rows in side_by_side.map(runs, STORES) for row in rows]
    return spark.createDataFrame(log, "store string, batch long, records long, keys long, total long")


def _batched(table: str) -> str:
    """SQL for the distinct records of `table` with the batch that brought each."""
    return (
        f"SELECT r.*, coalesce((SELECT min(b.batch) FROM landing_batches b WHERE b.topic = r.topic "
        'AND b."partition" = r."partition" AND b.end_offset > r."offset"), (SELECT max(batch) FROM landing_batches)) AS batch '
        f"FROM (SELECT DISTINCT * FROM {table}) r"
    )


RESUME_NAMED_JOBS_SQL = f"""
WITH {S.WORDS}, lines AS ({_batched("line_records")}), cities AS ({_batched("location_updates")}),
landed AS (SELECT w.word, l.batch FROM words w JOIN lines l ON w."partition" = l."partition" AND w."offset" = l."offset"),
line_runs AS (SELECT batch, count(*) AS records FROM lines GROUP BY batch),
city_runs AS (SELECT batch, count(*) AS records FROM cities GROUP BY batch),
latest AS (SELECT r.batch, c.key, last(c.value ORDER BY c."offset") AS city FROM city_runs r
  JOIN cities c ON c.batch <= r.batch AND c.key IS NOT NULL GROUP BY r.batch, c.key)
SELECT 'count-store' AS store, batch, records, (SELECT count(DISTINCT word) FROM landed l WHERE l.batch <= r.batch) AS keys,
  (SELECT count(*) FROM landed l WHERE l.batch <= r.batch) AS total FROM line_runs r
UNION ALL SELECT 'total-count-store', batch, records,
  (SELECT count(DISTINCT substr(word, 1, 1)) FROM landed l WHERE l.batch <= r.batch AND word <> ''),
  (SELECT count(*) FROM landed l WHERE l.batch <= r.batch AND word <> '') FROM line_runs r
UNION ALL SELECT 'aggregated-table-store', batch, records,
  (SELECT count(DISTINCT value) FROM cities c WHERE c.batch <= r.batch AND key IS NOT NULL),
  (SELECT count(city) FROM latest l WHERE l.batch = r.batch) FROM city_runs r
"""


def resume_consumers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Let all consumer groups poll their topics after each landed batch, from the positions they saved last.

    Positions lie in the folder `root` (by default a fresh one). Calling this
    again with the same folder reads only what no group has read yet.
    """
    root = root or config.run_folder(spark, "consumers")
    commits = read_table(spark, tables_dir, "committed_offsets")
    topics = {topic: read_table(spark, tables_dir, table) for table, topic in TOPICS.items()}
    polls = None
    for landed in landed_batches(read_table(spark, tables_dir, "landing_batches")):
        read = poll(NamedStore(spark, root, "positions"), topics, commits, landed).withColumn("batch", F.lit(landed.batch).cast("long"))
        polls = read if polls is None else polls.unionByName(read)
    return polls.select("group_id", "topic", "partition", "batch", "records", "position")


RESUME_CONSUMERS_SQL = f"""
WITH ids AS ({" UNION ALL ".join(f'SELECT topic, "partition", "offset", batch FROM ({_batched(t)})' for t in TOPIC_TABLES)}),
commits AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position
  FROM committed_offsets GROUP BY ALL),
unread AS (SELECT g.group_id, i.* FROM ids i JOIN (SELECT DISTINCT group_id, topic FROM committed_offsets) g ON g.topic = i.topic
  LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = i.topic AND c."partition" = i."partition"
  WHERE c.position IS NULL OR i."offset" >= c.position)
SELECT group_id, topic, "partition", batch, count(*) AS records, max("offset") + 1 AS position FROM unread GROUP BY ALL
"""


def publish_table_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the tables of user locations and city temperatures up to date batch by batch; returns all changes published.

    Tables and changes lie in the folder `root` (by default a fresh one).
    Calling this again with the same folder goes on behind the last batch.
    """
    root = root or config.run_folder(spark, "tables")
    batches = landed_batches(read_table(spark, tables_dir, "landing_batches"))

    def follow(table: str) -> DataFrame:
        topic, landing = TOPICS[table], read_table(spark, tables_dir, table)
        store = NamedStore(spark, root, topic)
        for landed in batches:
            follow_table(store, topic, landing, landed)
        return store.log("changes", TABLE_CHANGES).select(F.lit(topic).alias("topic"), "batch", "key", "old_value", "new_value")

    with ThreadPoolExecutor(2) as side_by_side:
        locations, temperatures = side_by_side.map(follow, ["location_updates", "temperature_updates"])
    return locations.unionByName(temperatures)


def _table_changes(table: str) -> str:
    return (
        f"SELECT '{TOPICS[table]}' AS topic, upto AS batch, key, lag(value) OVER (PARTITION BY key ORDER BY upto) AS old_value, value AS new_value "
        f'FROM (SELECT upto, key, last(value ORDER BY "offset") AS value FROM ({_batched(table)}) JOIN '
        "(SELECT DISTINCT batch AS upto FROM landing_batches) ON batch <= upto WHERE key IS NOT NULL GROUP BY upto, key)"
    )


PUBLISH_TABLE_CHANGES_SQL = (
    f"SELECT * FROM ({_table_changes('location_updates')} UNION ALL {_table_changes('temperature_updates')}) "
    "WHERE old_value IS DISTINCT FROM new_value"
)


def amend_user_temperatures(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Location events with their city's temperature as batches land, and every correction that late records call for.

    Results and changes lie in the folder `root` (by default a fresh one).
    Calling this again with the same folder goes on behind the last batch.
    """
    store = NamedStore(spark, root or config.run_folder(spark, "amended"), "user-temperatures")
    tables = ["location_updates", "temperature_updates"]
    topics, landings = tuple(TOPICS[t] for t in tables), [read_table(spark, tables_dir, t) for t in tables]
    for landed in landed_batches(read_table(spark, tables_dir, "landing_batches")):
        amend_temperatures(store, topics, *landings, landed)
    return store.log("changes", RESULT_CHANGES)


AMEND_USER_TEMPERATURES_SQL = f"""
WITH ends AS (SELECT DISTINCT batch AS upto FROM landing_batches),
both_sides AS (SELECT upto, value AS city, "timestamp" AS ts, 1 AS side, "offset" AS off, "partition" AS p, key AS u, NULL::STRUCT(v VARCHAR) AS tv
    FROM ({_batched("location_updates")}) JOIN ends ON batch <= upto WHERE key IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT upto, key, "timestamp", 0, "offset", "partition", NULL, {{'v': value}}
    FROM ({_batched("temperature_updates")}) JOIN ends ON batch <= upto WHERE key IS NOT NULL),
looked AS (SELECT *, last_value(tv IGNORE NULLS) OVER (PARTITION BY upto, city ORDER BY ts, side, off
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known FROM both_sides),
results AS (SELECT upto, p, off, u, city, known.v AS now, lag(known.v) OVER (PARTITION BY p, off ORDER BY upto) AS before FROM looked WHERE side = 1)
SELECT upto AS batch, p AS "partition", off AS "offset", u AS "user", city,
  CASE WHEN before IS NULL THEN 'new' WHEN now IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change, now AS temperature
FROM results WHERE now IS DISTINCT FROM before
"""
