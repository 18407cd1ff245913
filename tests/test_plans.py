"""Plan shape: batch jobs stay inside the JVM, and filters and columns reach the scan."""

import pytest

from keyflow.plans import  text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumer_position_reaches_the_scan(spark, sf001):
    from keyflow.sources.positions import current_positions, from_position
    from keyflow.sources.topics import read_table

    positions = current_positions(read_table(spark, sf001, "committed_offsets")).where(
        "group_id = 'lines-reader' AND topic = 'text-lines'"
    )
    plan = _plan(from_position(read_table(spark, sf001, "line_records"), positions))
    assert "PushedFilters: [Or(" in plan and "In(partition" in plan
    assert "BroadcastHashJoin" not in plan
