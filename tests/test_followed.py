"""Tables that follow their topics, and the changes that they publish."""

from keyflow.plans import resuming
from keyflow.sources.batches import Landed
from keyflow.streaming.followed import TABLE_CHANGES, amend_temperatures, follow_table
from keyflow.streaming.named import NamedStore
from tests import support
from tests.records import landing


def test_changes_of_all_batches(spark, scratch):
    sf = support.tables_dir("sf0.001")
    con = support.duck(sf)
    changes = resuming.publish_table_changes(spark, sf, scratch)
    support.assert_same_rows(changes, con, resuming.PUBLISH_TABLE_CHANGES_SQL)
    amended = resuming.amend_user_temperatures(spark, sf, scratch)
    support.assert_same_rows(amended, con, resuming.AMEND_USER_TEMPERATURES_SQL)
    # A later call finds nothing new and returns the same log.
    assert resuming.publish_table_changes(spark, sf, scratch).count() == changes.count()


def test_a_run_that_died_publishes_its_changes_once(spark, scratch):
    records = landing(spark, [("u", "x", 0, 0, 1), ("v", "x", 0, 1, 1), ("u", "y", 0, 2, 2), ("u", "x", 0, 3, 3), ("v", None, 0, 4, 3), (None, "z", 0, 5, 3)])
    first, last = Landed(1, {("t", 0): 2}, False), Landed(2, {("t", 0): 6}, True)
    follow_table(NamedStore(spark, scratch, "t"), "t", records, first)
    store = NamedStore(spark, scratch, "t")
    store.write("changes", spark.createDataFrame([(2, "made up", None, "x")], TABLE_CHANGES))  # dies before its positions
    for _ in range(2):
        follow_table(NamedStore(spark, scratch, "t"), "t", records, last)
    log = NamedStore(spark, scratch, "t").log("changes", TABLE_CHANGES)
    # u moves away and back within the second batch, which is no net change.
    assert sorted(map(tuple, log.collect())) == [(1, "u", None, "x"), (1, "v", None, "x"), (2, "v", "x", None)]


def test_late_temperatures_amend_results(spark, scratch):
    events = landing(spark, [("u", "x", 0, 0, 10), ("v", "x", 0, 1, 20), ("w", "q", 0, 2, 20)], "events")
    degrees = landing(spark, [("x", "5", 0, 0, 1), ("x", "7", 0, 1, 15), ("x", None, 0, 2, 9), ("q", "1", 0, 3, 20)], "degrees")
    store = NamedStore(spark, scratch, "results")
    for batch, end in ((1, 1), (2, 2), (3, 4)):
        ends = {("events", 0): 3, ("degrees", 0): end}
        amend_temperatures(store, ("events", "degrees"), events, degrees, Landed(batch, ends, batch == 3))
    log = store.log("changes", "batch long, user string, change string, temperature string")
    assert sorted(map(tuple, log.collect()), key=str) == [
        (1, "u", "new", "5"), (1, "v", "new", "5"), (2, "v", "corrected", "7"), (3, "u", "withdrawn", None), (3, "w", "new", "1"),
    ]


def test_only_hours_that_a_temperature_reaches_are_rewritten(spark, scratch):
    hour = 3600
    events = landing(spark, [("u", "x", 0, 0, 1), ("u", "x", 0, 1, 2 * hour), ("v", "q", 0, 2, 2 * hour), ("u", "x", 0, 3, 5 * hour)], "events")
    degrees = landing(spark, [("x", "5", 0, 0, 0), ("x", "6", 0, 1, 3 * hour), ("q", "1", 0, 2, 0), ("x", "7", 0, 3, hour)], "degrees")
    store = NamedStore(spark, scratch, "results")
    for batch, end in ((1, 3), (2, 4)):
        ends = {("events", 0): 4, ("degrees", 0): end}
        amend_temperatures(store, ("events", "degrees"), events, degrees, Landed(batch, ends, batch == 2))
    first = min(store.part_versions("results"))
    assert {part - first: version for part, version in store.part_versions("results").items()} == {0: 1, 2: 2, 5: 1}
    parts = store.parts("results", "user string, offset long, temperature string", set(store.part_versions("results")))
    assert sorted(map(tuple, parts.collect())) == [("u", 0, "5"), ("u", 1, "7"), ("u", 3, "6"), ("v", 2, "1")]
