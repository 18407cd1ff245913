"""Stays of users in cities, and how many were in a city at once."""

import random

from keyflow.operators.periods import _ended, latest_of_instant, peaks, stays
from keyflow.sources.topics import SCHEMAS, read_topic_stream
from keyflow.streaming import jobs as J
from keyflow.streaming.parted import PartedTable
from tests.records import at, landing


def expected_stays(rows):
    """Second by second: where every user was."""
    found = []
    for user in {r[0] for r in rows} - {None}:
        own = sorted((r for r in rows if r[0] == user), key=lambda r: (r[4], r[3]))
        city, since = None, None
        for second in sorted({r[4] for r in own}):
            now = [r[1] for r in own if r[4] == second][-1]
            if now != city:
                if city is not None:
                    found.append((user, city, at(since), at(second)))
                city, since = now, second
        if city is not None:
            found.append((user, city, at(since), None))
    return found


def test_stays_and_peaks_equal_a_walk_through_time(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["u", "u", "v", "w", None]), rng.choice(["x", "x ", "y", None]), 0, i, rng.randint(0, 60)) for i in range(400)]
    found = stays(latest_of_instant(landing(spark, rows + rows[:20]))).cache()
    expected = expected_stays(rows)
    plain = lambda r: tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r)
    assert sorted(map(plain, found.collect()), key=str) == sorted(map(plain, expected), key=str)
    most = {}
    for second in range(61):
        for city in ("x", "x ", "y"):
            users = sum(c == city and a <= at(second) and (b is None or at(second) < b) for _, c, a, b in expected)
            if users > most.get(city, (0,))[0]:
                most[city] = (users, at(second).timestamp())
    assert {r["city"]: (r["peak_users"], r["peak_at"].timestamp()) for r in peaks(found).collect()} == most


def test_late_records_amend_the_history(spark, scratch):
    batches = [[("u", "x", 0, 5, 10), ("u", "y", 0, 6, 20), ("v", "x", 0, 7, 5)], [("u", "x", 0, 8, 20), ("u", None, 0, 9, 15)], [("v", None, 0, 10, 5), ("u", "x", 0, 8, 20)]]
    for k, rows in enumerate(batches):
        landing(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        stream = read_topic_stream(spark, f"{scratch}/in/*", SCHEMAS["location_updates"], max_files_per_trigger=1)
        table = J.location_periods(stream, scratch + "/job")
        rows = [r for b in batches[: k + 1] for r in b]
        plain = lambda r: tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r)
        assert sorted(map(plain, table.collect()), key=str) == sorted(map(plain, expected_stays(rows)), key=str)


def test_a_change_rewrites_only_its_parts(spark, scratch):
    table = PartedTable(spark, scratch + "/t", "k string, n long, v string", "k", parts=8)
    rows = lambda *r: spark.createDataFrame(r, "k string, n long, v string")
    table.keep_latest(rows(*[(f"k{i}", 1, "old") for i in range(100)]), ["k"], ["n"])
    files = {f for f in spark.read.parquet(scratch + "/t").inputFiles()}
    for _ in range(2):  # the same change twice
        (part,) = table.keep_latest(rows(("k7", 2, "new"), ("k7", 0, "older"), (None, 5, "x")), ["k"], ["n"])
    kept = {f for f in spark.read.parquet(scratch + "/t").inputFiles()} & files
    assert kept == {f for f in files if f"part={part}/" not in f}
    got = {r["k"]: (r["n"], r["v"]) for r in table.read().collect()}
    assert got == {f"k{i}": (2, "new") if i == 7 else (1, "old") for i in range(100)}


def test_busy_and_calm_users_have_the_same_kind_of_history(spark):
    rng = random.Random(2)
    rows = [(user, rng.choice(["x", "y", None]), 0, 100 * k + i, rng.randint(0, 90)) for k, (user, n) in enumerate({"busy": 80, "calm": 6, "new": 1}.items()) for i in range(n)]
    found = stays(latest_of_instant(landing(spark, rows)), busy=10).collect()
    plain = lambda r: tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r)
    assert sorted(map(plain, found), key=str) == sorted(map(plain, expected_stays(rows)), key=str)


def test_one_shuffle_puts_the_history_of_calm_users_in_order(spark, capsys):
    events = landing(spark, [("u", "x", 0, 1, 1), ("v", "y", 0, 2, 2)]).select("key", "timestamp", "value")
    _ended(events).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
