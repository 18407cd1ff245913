import json

from keyflow.sources.kafka import kafka_sink_frame, starting_offsets
from keyflow.sources.topics import read_table, read_table_stream


def test_starting_offsets_from_positions(spark):
    positions = spark.createDataFrame([(0, 40), (1, None)], "partition int, position bigint")
    assert json.loads(starting_offsets(positions, "text-lines")) == {"text-lines": {"0": 40, "1": -2}}


def test_kafka_sink_frame_routes_by_topic(spark):
    df = spark.createDataFrame([("k", "v", "Branch-ED")], "key string, value string, branch string")
    row = kafka_sink_frame(df, "branch").first()
    assert (row.key, row.value, row.topic) == ("k", "v", "Branch-ED")


def test_landings_read_with_fixed_schema(spark, sf001):
    batch = read_table(spark, sf001, "line_records")
    stream = read_table_stream(spark, sf001, "line_records")
    assert stream.isStreaming and stream.schema == batch.schema
    assert [f.name for f in batch.schema] == ["key", "value", "topic", "partition", "offset", "timestamp"]


def test_command_line_runs_a_job(spark, sf001, scratch):
    import pytest

    from keyflow.__main__ import main, resolve

    assert main(["text.top_words", sf001, scratch + "/top"]) == 0
    assert spark.read.parquet(scratch + "/top").count() == 20
    with pytest.raises(SystemExit):
        resolve("text.no_such_job")


def test_stream_partitions_restore_the_session_setting(spark):
    import pytest

    from keyflow.streaming.runner import stream_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_partitions(spark, 3) as n:
        assert n == 3 and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with pytest.raises(RuntimeError):
        with stream_partitions(spark, 5):
            raise RuntimeError("stop")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
