"""The bucketed scans against a brute force over small random inputs."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.ordered import offset_bucket, previous_values, running_aggregates

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(-5, 5)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _brute(data):
    df = pd.DataFrame(data, columns=["k", "o", "v"]).sort_values(["k", "o"])
    g = df.groupby("k")
    df["run_sum"] = g["v"].cumsum()
    df["before_max"] = g["v"].transform(lambda s: s.cummax().shift(1))
    df["prev"] = g["v"].shift(1)
    return {(r.k, r.o): r for r in df.itertuples()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([1, 3, 100]), fanout=st.sampled_from([2, 3, 1024]))
def test_scans_match_brute_force(spark, data, width, fanout):
    df = spark.createDataFrame(data, "k string, o bigint, v bigint")
    bucket = offset_bucket("o", width)
    scanned = running_aggregates(
        df, ["k"], ["o"], bucket, {"run_sum": ("sum", F.col("v")), "before_max": ("max", F.col("v"))},
        inclusive=True, fanout=fanout,
    )
    exclusive = running_aggregates(
        df, ["k"], ["o"], bucket, {"before_max": ("max", F.col("v"))}, inclusive=False, fanout=fanout
    )
    prev = previous_values(df, ["k"], ["o"], bucket, ["v"], fanout=fanout)
    want = _brute(data)
    for r in scanned.collect():
        assert r.run_sum == want[(r.k, r.o)].run_sum
    for r in exclusive.collect():
        w = want[(r.k, r.o)].before_max
        assert (r.before_max is None and pd.isna(w)) or r.before_max == w
    for r in prev.collect():
        w = want[(r.k, r.o)].prev
        assert (r.prev is None and pd.isna(w)) or r.prev.v == w


events = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 30)), min_size=1, max_size=15)
table = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 30), st.sampled_from(["1", "2", None])),
    max_size=15,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, tbl=table, width=st.sampled_from([1, 7, 1000, 60_000]))
def test_as_of_join_matches_brute_force(spark, evs, tbl, width):
    from datetime import datetime, timedelta, timezone

    from keyflow.operators.joins import as_of_join
    from keyflow.sources.topics import TEXT_RECORDS

    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    ev_rows = [("u", k, "e", 0, i, t0 + timedelta(milliseconds=10 * s)) for i, (k, s) in enumerate(evs)]
    tb_rows = [(k, v, "t", 0, i, t0 + timedelta(milliseconds=10 * s)) for i, (k, s, v) in enumerate(tbl)]
    ev_df = spark.createDataFrame(ev_rows, TEXT_RECORDS).select("offset", "value", "timestamp")
    tb_df = spark.createDataFrame(tb_rows, TEXT_RECORDS)
    got = {r.offset: r.table_value for r in as_of_join(ev_df, tb_df, "value", bucket_ms=width).collect()}
    want = {}
    for i, (k, s) in enumerate(evs):
        before = [(ts, j, v) for j, (tk, ts, v) in enumerate(tbl) if tk == k and ts <= s]
        if before:
            value = max(before)[2]
            if value is not None:
                want[i] = value
    assert got == want


def test_hot_key_spreads_over_tasks(spark):
    # One key with a third of all rows, made up for the test.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string"))).alias("k"),
        F.col("id").alias("o"),
        F.lit(1).alias("v"),
    )
    staged = df.withColumn("b", offset_bucket("o", 500)).repartition(16, "k", "b")
    per_task = [r["count"] for r in staged.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 12 and max(per_task) < 0.25 * sum(per_task)
    counted = running_aggregates(df, ["k"], ["o"], offset_bucket("o", 500), {"n": ("sum", F.col("v"))})
    hot = counted.where("k = 'hot'").agg(F.max("n"), F.count(F.lit(1))).first()
    assert hot[0] == hot[1] == n // 3
