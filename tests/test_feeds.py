"""One stream feeding many topics, the nearest other student, and the roster beside the topic."""

import math
import random

from keyflow.functions.codec import decode_long
from keyflow.operators.joins import reconciled
from keyflow.operators.nearest import nearest_others
from keyflow.plans import streams, text
from keyflow.sources.kafka import live_records
from keyflow.sources.topics import SCHEMAS, read_topic_stream
from keyflow.streaming import jobs as J
from tests import support
from tests.records import landing


def test_all_topics_from_one_read(spark, sf001, odd, duck_sf001, duck_odd):
    for tables, con in ((sf001, duck_sf001), (odd, duck_odd)):
        support.assert_same_rows(streams.feed_output_topics(spark, tables), con, text.FEED_OUTPUT_TOPICS_SQL)


def test_counts_go_on_after_a_restart(spark, scratch):
    for k, rows in enumerate([[("k", "a b A", 0, 0, 1), ("k", None, 0, 1, 1)], [("k", "a c", 0, 2, 1), ("k", "a b A", 0, 0, 1)]]):
        landing(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        stream = read_topic_stream(spark, f"{scratch}/in/*", SCHEMAS["line_records"])
        sent = J.feed_topics(stream, scratch + "/job", streams._outgoing, {"word": "words", "initial": "initials"})
    assert sent.where("topic = 'streams-pipe-output'").count() == 3
    counts = spark.read.parquet(scratch + "/job/count_topics").select("topic", "batch_id", "key", decode_long("value").alias("n"))
    assert {tuple(r) for r in counts.where("topic = 'words'").drop("topic").collect()} == {(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "c", 1)}
    live = live_records(sent.where("pos = 1 AND value = 'c'"), ["offset", "pos"]).first()
    assert bytes(live["value"]) == b"c" and [(h["key"], bytes(h["value"])) for h in live["headers"]] == [("offset", b"2"), ("pos", b"1")]


def test_nearest_others_equal_all_pairs(spark):
    rng = random.Random(1)
    places = [(0.0, 0.0)] * 5 + [(-0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (80.0, -170.0), (1e300, 5.0), (-1e300, 5.0)]
    places += [(rng.gauss(40, 1e-6), rng.gauss(9, 1e-6)) for _ in range(600)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(50 + i / 8, 50 + j / 8) for i in range(9) for j in range(9)]  # ties
    rows = [(f"s{rng.random()}", *p, "x") for p in places]
    got = nearest_others(spark.createDataFrame(rows, "id string, latitude double, longitude double, first string")).collect()
    expected = {}
    for a, y, x, _ in rows:
        expected[a] = min((math.sqrt((v - y) * (v - y) + (u - x) * (u - x)), b) for b, v, u, _ in rows if b != a)
    assert {r["id"]: (r["distance"], r["nearest_id"]) for r in got} == expected and len(got) == len(rows)


def test_nobody_near(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0)], "id string, latitude double, longitude double")
    assert [tuple(r) for r in nearest_others(rows).collect()] == [("a", None, None)]
    assert nearest_others(rows.limit(0)).count() == 0


def test_reconciled_nulls(spark):
    schema = "id string, name string, age int"
    listed = spark.createDataFrame([("a", None, 1), ("b", "x", None), ("c", "x", 1)], schema)
    seen = spark.createDataFrame([("a", None, 1), ("b", "y", 0), ("d", None, None)], schema)
    rows = sorted(map(tuple, reconciled(listed, seen, ["name", "age"]).collect()))
    assert rows == [("a", "same", []), ("b", "differs", ["name", "age"]), ("c", "silent", []), ("d", "unknown", [])]
