"""Streams against batch, restarts against one uninterrupted run."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import streams, text
from keyflow.sources.topics import SCHEMAS, read_table, read_topic_stream
from keyflow.streaming import jobs as J
from tests import support
from tests.records import landing


def _land(spark, tables_dir, name, folder, parts, newest_first=False):
    """Write `parts` slices of a table, each as its own file, in row order or from the latest record time back."""
    order = -F.unix_micros("timestamp") if newest_first else F.monotonically_increasing_id()
    df = read_table(spark, tables_dir, name).withColumn("_i", order)
    n = df.count()
    ids = sorted(r._i for r in df.select("_i").collect())
    edges = [ids[(k * n) // parts] for k in range(parts)] + [ids[-1] + 1]
    for k in range(parts):
        part = df.where((F.col("_i") >= edges[k]) & (F.col("_i") < edges[k + 1])).drop("_i")
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(parts)]


def _stream(spark, folder, name):
    return read_topic_stream(spark, folder, SCHEMAS[name])


def test_copy_topic_resumes_without_loss_or_duplication(spark, sf001, scratch, duck_sf001):
    slices = _land(spark, sf001, "line_records", scratch + "/slices", 3)
    landing = scratch + "/landing"
    os.makedirs(landing)
    for k, src in enumerate(slices):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{k}-{f}"))
        out = J.copy_records(_stream(spark, landing, "line_records"), scratch + "/job")
    from keyflow.plans.topics import COPY_TOPIC_SQL

    support.assert_same_rows(out, duck_sf001, COPY_TOPIC_SQL)


def test_word_count_restart_equals_one_run(spark, sf001, scratch, duck_sf001):
    slices = _land(spark, sf001, "line_records", scratch + "/slices", 2)
    landing = scratch + "/landing"
    os.makedirs(landing)
    result = None
    for k, src in enumerate(slices):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{k}-{f}"))
        result = J.word_count(_stream(spark, landing, "line_records"), scratch + "/job")
    support.assert_same_rows(result, duck_sf001, text.WORD_COUNT_SQL)


def test_windowed_stream_equals_batch(spark, sf001, scratch, duck_sf001):
    _land(spark, sf001, "line_records", scratch + "/lines", 3)
    stream = read_topic_stream(spark, scratch + "/lines/*", SCHEMAS["line_records"], max_files_per_trigger=1)
    counts = J.windowed_word_count(stream, scratch + "/job")
    support.assert_same_rows(counts, duck_sf001, text.WINDOWED_WORD_COUNT_SQL)


def test_partitions_and_cities_are_not_gathered_in_one_python_task(spark, scratch, monkeypatch):
    runs, run = [], J.run_available
    monkeypatch.setattr(J, "run_available", lambda *a, **kw: runs.append(run(*a, **kw)))

    def landed(name, *batches):
        for k, rows in enumerate(batches):
            landing(spark, rows).select(SCHEMAS[name].fieldNames()).coalesce(1).write.parquet(f"{scratch}/{name}/{k}")
        return read_topic_stream(spark, f"{scratch}/{name}/*", SCHEMAS[name], max_files_per_trigger=1)

    # Windows last 5 seconds: "c" is late after "b", "e" after the batch before.
    lines = landed("line_records", [("k", "a", 0, 0, 1), ("k", "b", 0, 1, 6), ("k", "c", 0, 2, 2)], [("k", "e", 0, 3, 3), ("k", "b", 0, 4, 7)])
    counts = J.windowed_word_count(lines, scratch + "/words").collect()
    assert sorted((r["word"], r["count"]) for r in counts) == [("a", 1), ("b", 2)]

    temperatures = landed("temperature_updates", [("x", "10", 0, 0, 5), ("y", "20", 0, 1, 5)], [("x", "11", 0, 2, 20), ("y", None, 0, 3, 20)], [("z", "1", 0, 4, 40)])
    moves = landed(
        "location_updates",
        [("u", "x", 0, 0, 4), ("u", "x", 0, 1, 5)],
        [("v", "x", 0, 2, 19), ("v", "x", 0, 3, 21), ("v", "y", 0, 4, 19), ("v", "y", 0, 5, 21)],
        [("w", "x", 0, 6, 1), ("w", "y", 0, 7, 50)],
    )
    enriched = J.enrich_stream(moves, temperatures, scratch + "/enriched").collect()
    assert sorted((r["offset"], r["temperature"]) for r in enriched) == [(1, "10"), (2, "10"), (3, "11"), (4, "20"), (6, "11")]
    operators = {o["operatorName"] for query in runs for p in query.recentProgress for o in p["stateOperators"]}
    assert operators <= {"dedupe"}


def test_incremental_runs_keep_one_table(spark, sf001, scratch, duck_sf001):
    slices = _land(spark, sf001, "line_records", scratch + "/slices", 3)
    landing = scratch + "/landing"
    os.makedirs(landing)
    versions = []
    for k, src in enumerate(slices):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{k}-{f}"))
        table, version = J.incremental_word_count(_stream(spark, landing, "line_records"), scratch + "/job")
        versions.append(version)
    # A run with nothing new keeps the table as it is.
    again, same = J.incremental_word_count(_stream(spark, landing, "line_records"), scratch + "/job")
    assert versions == sorted(set(versions)) and same == versions[-1]
    support.assert_same_rows(table, duck_sf001, text.WORD_COUNT_SQL)
    support.assert_same_rows(again, duck_sf001, text.WORD_COUNT_SQL)


def _run_in_slices(spark, sf001, scratch, name, parts, job, newest_first=False):
    """Land `parts` slices one at a time and run `job` on the same folder after each."""
    slices = _land(spark, sf001, name, scratch + "/slices", parts, newest_first)
    landing = scratch + "/landing"
    os.makedirs(landing)
    result = None
    for k, src in enumerate(slices):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{k}-{f}"))
        result = job(_stream(spark, landing, name), scratch + "/job")
    return result


def _landed(spark, scratch, name, *batches):
    for k, rows in enumerate(batches):
        landing(spark, rows).coalesce(1).write.parquet(f"{scratch}/{name}/{k}")
    return read_topic_stream(spark, f"{scratch}/{name}/*", SCHEMAS[name], max_files_per_trigger=1)


def test_lower_offsets_may_land_later(spark, scratch):
    # Windows last 5 seconds. "b" at offset 9 closes the first one for what lies behind it, not for offsets 1 and 2.
    lines = _landed(
        spark, scratch, "line_records",
        [("k", "a", 0, 0, 1), ("k", "b", 0, 9, 6)],
        [("k", "a", 0, 1, 2), ("k", "c", 0, 2, 3), ("k", "a", 0, 0, 1), ("k", "late", 0, 10, 4)],
        [("k", None, 0, 11, 99), ("k", "...", 0, 12, 99)],
        [("k", "b", 0, 13, 7), ("k", "other", 1, 3, 1)],
    )
    counts = J.windowed_word_count(lines, scratch + "/job").collect()
    assert sorted((r["word"], r["count"]) for r in counts) == [("a", 2), ("b", 2), ("c", 1), ("other", 1)]


def test_copies_on_live_streams_change_nothing(spark, scratch):
    old, event = ("x", "10", 0, 0, 5), ("u", "x", 0, 0, 30)
    temperatures = _landed(spark, scratch, "temperature_updates", [old, ("x", "11", 0, 2, 20)], [old], [("x", "9", 0, 1, 4)])
    moves = _landed(spark, scratch, "location_updates", [event, event], [event], [("v", "x", 0, 1, 40)], [("w", "x", 0, 2, 50)])
    rows = J.enrich_stream(moves, temperatures, scratch + "/job").collect()
    assert sorted((r["offset"], r["temperature"]) for r in rows) == [(0, "11"), (1, "11"), (2, "11")]


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.split_lines, text.SPLIT_LINES_SQL),
        (streams.filter_tokens, text.FILTER_TOKENS_SQL),
        (streams.route_tokens, text.ROUTE_TOKENS_SQL),
        (streams.initial_count, text.INITIAL_COUNT_SQL),
    ],
)
def test_streamed_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    support.assert_same_rows(job(spark, sf001), duck_sf001, sql)
