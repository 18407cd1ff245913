"""Streaming jobs over the landed tables, each run to completion in a fresh job folder.

The landing is read with readStream and a fixed schema; the job keeps its
checkpoint, sinks and printed lines under a folder below the session's
checkpoint directory and returns its sink contents. Running a job function
of keyflow.streaming.jobs again on the same folder continues it. Each stream
starts with one state partition per core of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow import config
from keyflow.operators.text import outgoing
from keyflow.plans.text import FILTER_SUBSTRINGS, ROUTE_BRANCHES
from keyflow.sources.topics import read_table, read_table_stream
from keyflow.streaming import jobs as J
from keyflow.streaming.runner import stream_partitions


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "line_records")


def copy_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text record copied unchanged to a topic folder by a checkpointed stream."""
    with stream_partitions(spark):
        return J.copy_records(_lines(spark, tables_dir), config.run_folder(spark, "copy_topic"))


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept tokens streamed to a topic folder and printed as key:token."""
    with stream_partitions(spark):
        return J.split_lines(_lines(spark, tables_dir), config.run_folder(spark, "split_lines"))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens containing 'estruturas' or 'dados' streamed to a topic folder."""
    with stream_partitions(spark):
        return J.filter_tokens(_lines(spark, tables_dir), config.run_folder(spark, "filter_tokens"), FILTER_SUBSTRINGS)


def route_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens routed to Branch-kafka or Branch-ED, one topic folder per branch."""
    with stream_partitions(spark):
        return J.route_tokens(_lines(spark, tables_dir), config.run_folder(spark, "route_tokens"), ROUTE_BRANCHES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time word counts kept as named streaming state, published as count records."""
    with stream_partitions(spark):
        return J.word_count(_lines(spark, tables_dir), config.run_folder(spark, "word_count"))


def initial_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by first character kept as named streaming state, published as count records."""
    with stream_partitions(spark):
        return J.initial_count(_lines(spark, tables_dir), config.run_folder(spark, "initial_count"))


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second window on a stream, late records dropped by the exact no-grace rule."""
    with stream_partitions(spark):
        return J.windowed_word_count(_lines(spark, tables_dir), config.run_folder(spark, "windowed_word_count"))


def city_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users currently in each city, maintained on a stream with retractions."""
    stream = read_table_stream(spark, tables_dir, "location_updates")
    with stream_partitions(spark):
        return J.city_user_count(stream, config.run_folder(spark, "city_user_count"))


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's history of cities, maintained on a stream."""
    stream = read_table_stream(spark, tables_dir, "location_updates")
    with stream_partitions(spark):
        return J.location_history(stream, config.run_folder(spark, "location_history"))


def track_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student movements reported as lines on a stream, with the latest state upserted per batch."""
    stream = read_table_stream(spark, tables_dir, "student_messages")
    with stream_partitions(spark):
        return J.track_students(stream, config.run_folder(spark, "track_students"))


def user_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location events read as a stream, enriched as of their time from the temperature table."""
    stream = read_table_stream(spark, tables_dir, "location_updates")
    temperatures = read_table(spark, tables_dir, "temperature_updates")
    with stream_partitions(spark):
        return J.enrich_as_of(stream, temperatures, config.run_folder(spark, "user_temperature"))


def current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current city, kept as a table upserted per micro-batch, tombstones deleting."""
    stream = read_table_stream(spark, tables_dir, "location_updates")
    with stream_partitions(spark):
        table = J.changelog_table(stream, config.run_folder(spark, "current_locations"))
    return table.select(table["key"].alias("user"), table["value"].alias("city"))


def current_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's current temperature text, kept as a table upserted per micro-batch."""
    stream = read_table_stream(spark, tables_dir, "temperature_updates")
    with stream_partitions(spark):
        table = J.changelog_table(stream, config.run_folder(spark, "current_temperatures"))
    return table.select(table["key"].alias("city"), table["value"].alias("temperature"))


def latest_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest entity per student id, kept in a state table upserted per micro-batch."""
    stream = read_table_stream(spark, tables_dir, "student_messages")
    with stream_partitions(spark):
        return J.latest_entities(stream, config.run_folder(spark, "latest_students"))


def location_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which user was in which city from when to when, kept as a table that late records amend."""
    stream = read_table_stream(spark, tables_dir, "location_updates")
    with stream_partitions(spark):
        return J.location_periods(stream, config.run_folder(spark, "location_periods"))


def _outgoing(records: DataFrame) -> DataFrame:
    branches = [(f"{label.lower()}-topic", substring) for label, substring in ROUTE_BRANCHES]
    filtered = ("streams-linesplitfilter-output", FILTER_SUBSTRINGS)
    return outgoing(records, "streams-pipe-output", "streams-linesplit-output", filtered, branches)


def feed_output_topics(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """One read of the text stream feeds the output topics of all text jobs: live ones if `servers` is given."""
    counted = {"word": "streams-wordcount-output", "initial": "streams-totalwordcount-output"}
    with stream_partitions(spark):
        return J.feed_topics(_lines(spark, tables_dir), config.run_folder(spark, "feed_output_topics"), _outgoing, counted, servers)
