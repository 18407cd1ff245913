"""Jobs over the landings as topics: publishing, consuming from saved positions, lag, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.render import null_text
from keyflow.operators import offsets as O
from keyflow.plans import sql_parts as S
from keyflow.sources.positions import current_positions, from_position, next_positions
from keyflow.sources.sinks import publish, write_lines
from keyflow.sources.topics import TOPIC_TABLES, distinct_records, read_table

READER_GROUP = "lines-reader"
TEXT_TOPIC = "text-lines"


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text records published as keyless messages; the delivered count is checked."""
    records = distinct_records(read_table(spark, tables_dir, "line_records")).select("partition", "offset", "value")
    out = publish(records, config.run_folder(spark, "publish_messages") + "/topic")
    landed = spark.read.parquet(out.path)
    if out.delivered != landed.count():
        raise RuntimeError(f"delivered {out.delivered}, found {landed.count()}")
    return landed


PUBLISH_MESSAGES_SQL = f'WITH {S.DISTINCT_LINES} SELECT "partition", "offset", value FROM rec'


def consume_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the text topic from group lines-reader's position, print each record, commit.

    Returns the records read; the printed lines and the new commits (last
    read offset + 1 per partition) are written beside them.
    """
    run = config.run_folder(spark, "consume_messages")
    positions = current_positions(read_table(spark, tables_dir, "committed_offsets")).where(
        (F.col("group_id") == READER_GROUP) & (F.col("topic") == TEXT_TOPIC)
    )
    records = distinct_records(read_table(spark, tables_dir, "line_records"))
    scanned = from_position(records, positions).select("partition", "offset", "key", "value", "timestamp")
    out = publish(scanned, run + "/records")
    consumed = spark.read.parquet(out.path)
    line = F.concat(
        F.lit("offset = "),
        F.col("offset").cast("string"),
        F.lit(", key = "),
        null_text(F.col("key")),
        F.lit(", value = "),
        null_text(F.col("value")),
    )
    write_lines(consumed, line, run + "/printed")
    publish(next_positions(consumed, READER_GROUP, TEXT_TOPIC), run + "/commits")
    return consumed


_POSITIONS = (
    "pos AS (SELECT group_id, topic, \"partition\", "
    "arg_max(committed_offset, (committed_at, committed_offset)) AS c FROM committed_offsets GROUP BY 1, 2, 3), "
    "pos2 AS (SELECT group_id, topic, \"partition\", CASE WHEN c = -1 THEN NULL ELSE c END AS position FROM pos)"
)

CONSUME_MESSAGES_SQL = (
    f"WITH {S.DISTINCT_LINES}, {_POSITIONS} "
    "SELECT r.\"partition\", r.\"offset\", r.key, r.value, r.\"timestamp\" FROM rec r LEFT JOIN "
    "(SELECT * FROM pos2 WHERE group_id = 'lines-reader' AND topic = 'text-lines') p ON r.\"partition\" = p.\"partition\" "
    "WHERE p.position IS NULL OR r.\"offset\" >= p.position"
)


def _ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.record_ids(*[read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def scan_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every group and topic it reads, the records still to read from its saved position."""
    return O.pending(_ids(spark, tables_dir), read_table(spark, tables_dir, "committed_offsets"))


_ALL_IDS = (
    "ids AS (SELECT DISTINCT topic, \"partition\", \"offset\" FROM (SELECT topic, \"partition\", \"offset\" FROM line_records "
    "UNION ALL SELECT topic, \"partition\", \"offset\" FROM location_updates "
    "UNION ALL SELECT topic, \"partition\", \"offset\" FROM temperature_updates "
    "UNION ALL SELECT topic, \"partition\", \"offset\" FROM student_messages)), "
    "readers AS (SELECT DISTINCT group_id, topic FROM committed_offsets), "
    "joined AS (SELECT r.group_id, i.topic, i.\"partition\", i.\"offset\", p.position FROM ids i "
    "JOIN readers r ON i.topic = r.topic LEFT JOIN pos2 p ON p.group_id = r.group_id AND p.topic = i.topic "
    "AND p.\"partition\" = i.\"partition\")"
)

SCAN_FROM_OFFSETS_SQL = (
    f"WITH {_POSITIONS}, {_ALL_IDS} SELECT group_id, topic, \"partition\", \"offset\" FROM joined "
    "WHERE position IS NULL OR \"offset\" >= position"
)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's position, end offset and lag in records per read partition."""
    return O.lag(_ids(spark, tables_dir), read_table(spark, tables_dir, "committed_offsets"))


CONSUMER_LAG_SQL = (
    f"WITH {_POSITIONS}, {_ALL_IDS} SELECT group_id, topic, \"partition\", max(position) AS position, "
    "max(\"offset\") + 1 AS end_offset, count(*) FILTER (WHERE position IS NULL OR \"offset\" >= position) AS lag "
    "FROM joined GROUP BY 1, 2, 3"
)


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every topic partition of the four landings, in one pass over their union."""
    light = None
    for t in TOPIC_TABLES:
        part = O.profile_columns(read_table(spark, tables_dir, t))
        light = part if light is None else light.unionByName(part)
    return O.partition_profile(light)


def _profile_sql(table: str) -> str:
    return (
        f"SELECT r.topic, r.\"partition\", r.rows, count(*) AS records, r.rows - count(*) AS copies, "
        "min(d.\"offset\") AS min_offset, max(d.\"offset\") AS max_offset, min(d.\"timestamp\") AS min_time, "
        "max(d.\"timestamp\") AS max_time, count(*) FILTER (WHERE d.key IS NULL) AS null_keys, "
        "count(*) FILTER (WHERE d.value IS NULL) AS null_values, count(*) FILTER (WHERE d.\"timestamp\" < d.before) AS late "
        f"FROM (SELECT topic, \"partition\", count(*) AS rows FROM {table} GROUP BY 1, 2) r JOIN "
        "(SELECT *, max(\"timestamp\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\" "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM (SELECT DISTINCT * FROM {table})) d "
        "ON r.topic = d.topic AND r.\"partition\" = d.\"partition\" GROUP BY r.topic, r.\"partition\", r.rows"
    )


PARTITION_SUMMARY_SQL = " UNION ALL ".join(_profile_sql(t) for t in TOPIC_TABLES)


def copy_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text record copied unchanged: key, value, partition, offset, timestamp."""
    return distinct_records(read_table(spark, tables_dir, "line_records")).select(
        "key", "value", "partition", "offset", "timestamp"
    )


COPY_TOPIC_SQL = f'WITH {S.DISTINCT_LINES} SELECT key, value, "partition", "offset", "timestamp" FROM rec'
