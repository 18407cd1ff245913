"""Jobs and consumers that go on where their last run stopped."""

import pytest

from keyflow.operators import offsets as O
from keyflow.plans import resuming, topics
from keyflow.sources.batches import Landed
from keyflow.streaming.named import NamedStore, resume
from tests import support
from tests.records import landing


def test_named_jobs_log_every_batch(spark, sf001, scratch, duck_sf001):
    log = resuming.resume_named_jobs(spark, sf001, scratch)
    support.assert_same_rows(log, duck_sf001, resuming.RESUME_NAMED_JOBS_SQL)
    # A later call finds the stores by name and has nothing left to read.
    assert resuming.resume_named_jobs(spark, sf001, scratch).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_consumers_follow_their_topics(spark, scratch, tables):
    sf, con = support.tables_dir(tables), support.duck(support.tables_dir(tables))
    polls = resuming.resume_consumers(spark, sf, scratch)
    support.assert_same_rows(polls, con, resuming.RESUME_CONSUMERS_SQL)
    lag = {(r["group_id"], r["topic"], r["partition"]): r["lag"] for r in topics.consumer_lag(spark, sf).collect() if r["lag"]}
    read = polls.groupBy("group_id", "topic", "partition").sum("records").collect()
    assert {tuple(r)[:3]: r[3] for r in read} == lag
    assert resuming.resume_consumers(spark, sf, scratch).count() == 0


def test_a_run_that_died_is_repeated(spark, scratch):
    records = landing(spark, [("u", "x", 0, 0, 1), ("v", "x", 0, 1, 2), ("v", "x", 0, 1, 2), ("u", "y", 0, 7, 3), (None, "z", 1, 0, 3)])
    first, last = Landed(1, {("t", 0): 2}, False), Landed(2, {("t", 0): 2}, True)
    name = "aggregated-table-store"
    assert resume(spark, scratch, name, "t", records, first) == (2, 1, 2)
    store = NamedStore(spark, scratch, name)
    store.write("counts", spark.createDataFrame([("broken", 9)], "city string, count long"))  # dies before its positions
    assert NamedStore(spark, scratch, name).version == 1
    assert resume(spark, scratch, name, "t", records, first) is None
    assert resume(spark, scratch, name, "t", records, last) == (2, 2, 2)
    counts = NamedStore(spark, scratch, name).table("counts", "city string, count long")
    assert sorted(map(tuple, counts.collect())) == [("x", 1), ("y", 1)]


def test_groups_of_one_partition_share_the_count(spark):
    ids = spark.createDataFrame([("t", 0, o) for o in (0, 2, 5, 9)] + [("t", 1, 3)], "topic string, partition int, offset long")
    groups = spark.createDataFrame([("a", "t"), ("b", "t"), ("c", "u")], "group_id string, topic string")
    positions = spark.createDataFrame([("a", "t", 0, 2), ("b", "t", 0, 6), ("b", "t", 1, 9)], "group_id string, topic string, partition int, position long")
    rows = sorted(map(tuple, O.progress(ids, groups, positions).collect()))
    assert rows == [("a", "t", 0, 2, 10, 3), ("a", "t", 1, None, 4, 1), ("b", "t", 0, 6, 10, 1), ("b", "t", 1, 9, 4, 0)]
