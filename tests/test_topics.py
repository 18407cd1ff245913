import pytest

from keyflow.operators import offsets as O
from keyflow.plans import topics as plans
from tests import support
from tests.records import landing


def support_time(h):
    from datetime import datetime, timezone

    return datetime(2026, 3, 2, h, tzinfo=timezone.utc)


def test_lag_counts_records_not_offsets(spark):
    ids = landing(spark, [(None, "x", 0, o, 0) for o in (0, 10, 20, 30)])
    commits = spark.createDataFrame(
        [("g", "t", 0, 15, support_time(0))],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp",
    )
    row = O.lag(O.record_ids(ids), commits).first()
    assert (row.position, row.end_offset, row.lag) == (15, 31, 2)


JOBS = [
    ("publish_messages", "PUBLISH_MESSAGES_SQL"),
    ("consume_messages", "CONSUME_MESSAGES_SQL"),
    ("scan_from_offsets", "SCAN_FROM_OFFSETS_SQL"),
    ("consumer_lag", "CONSUMER_LAG_SQL"),
    ("partition_summary", "PARTITION_SUMMARY_SQL"),
    ("copy_topic_batch", "COPY_TOPIC_SQL"),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_topic_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    support.assert_same_rows(getattr(plans, job)(spark, sf001), duck_sf001, getattr(plans, sql))


@pytest.mark.parametrize("job,sql", JOBS)
def test_topic_jobs_on_odd_tables(spark, odd, duck_odd, job, sql):
    support.assert_same_rows(getattr(plans, job)(spark, odd), duck_odd, getattr(plans, sql))
