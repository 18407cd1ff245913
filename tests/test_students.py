import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from keyflow.functions.render import five_decimals
from keyflow.operators import tracking as TR
from keyflow.plans import streams
from keyflow.sources.topics import BINARY_RECORDS
from tests.records import landing


def _payloads(spark, values):
    rows = [(None, v if v is None else bytearray(v), 0, i, i) for i, v in enumerate(values)]
    return TR.classify(landing(spark, rows, binary=True))


def test_golden_payload_classes(spark):
    # Payloads made up for the test, deliberately broken to cover each class of the strict decoder.
    values = [
        None,
        b" null\n",
        b'{"id":"a"}',
        b'{"id":"a","x":1}',
        b"{bad",
        b'[{"id":"a"}]',
        b"",
        b"  ",
        b'{"id":"a","age":"21"}',
        b'{"id":"a","age":20.7}',
        b'{"id":"a"} x',
        b"\xff\xfe",
        b'{ "longitude" : 1.5, "id" : "q\\"\\u00e9" }\n',
        b'{"id":"a"}], [1',
        b'{"id":"a"},{"id":"b"}',
    ]
    got = {r.offset: (r.is_null, r.reason) for r in _payloads(spark, values).collect()}
    assert got == {
        0: (True, None),
        1: (True, None),
        2: (False, None),
        3: (False, "unknown_field"),
        4: (False, "malformed"),
        5: (False, "not_object"),
        6: (False, "empty"),
        7: (False, "empty"),
        8: (False, "wrong_type"),
        9: (False, "wrong_type"),
        10: (False, "malformed"),
        11: (False, "not_utf8"),
        12: (False, None),
        13: (False, "malformed"),
        14: (False, "malformed"),
    }
    decoded = {r.offset: r for r in TR.decoded(_payloads(spark, values)).collect()}
    assert (decoded[2].id, decoded[2].name, decoded[2].age, decoded[2].latitude) == ("a", None, 0, 0.0)
    assert (decoded[12].id, decoded[12].longitude) == ('q"é', 1.5)
    assert decoded[0].id is None and decoded[0].is_null


def test_payloads_of_plain_meaning_are_mended(spark):
    # Deliberately faulty payloads made up for the test, with the age after mending or None if lost.
    faulty = {
        b'[{"id": "a", "age": "21", "nick": "x"}]': 21,
        b'{"id": "a", "age": 21.7}': 21,
        b'{"id": "a", "age": -0.5}': 0,
        b'{"id": "a", "age": 100.0}': 100,
        b'{"id": "a", "color": 3}': 0,
        b'{"id": "a", "age": "21.7"}': None,
        b'{"id": "a", "age": "021"}': None,
        b'{"id": "a", "age": "99999999999"}': None,
        b'{"id": null, "age": "3"}': None,
        b'{"id": 7, "age": "3"}': None,
        b'[{"id": "a"}, {"id": "b"}]': None,
        b"[]": None,
        b"[null]": None,
        b'"a"': None,
        b'{"id": "a"': None,
        b"": None,
    }
    rows = TR.repaired(_payloads(spark, [*faulty, b'{"id": "fine"}', None])).collect()
    assert {bytes(r.payload): r.age for r in rows} == faulty
    assert all(r.is_repaired == (r.age is not None) for r in rows)


def test_strict_decoding_fails_on_bad_payload(spark):
    with pytest.raises(Exception, match="undecodable payload"):
        TR.strict(_payloads(spark, [b'{"id":"a"}', b"{bad"])).collect()
    assert TR.strict(_payloads(spark, [b'{"id":"a"}', None])).count() == 2


def test_golden_movement(spark):
    # Entity updates made up for the test: s1 moves once, then stands still.
    payloads = [
        b'{"id":"s1","name":"Alice","age":20,"course":"CS","latitude":-20.3155,"longitude":-40.3128}',
        b'{"id":"s1","name":"Alice","age":20,"course":"CS","latitude":-20.3152,"longitude":-40.3124}',
        b'{"id":"s2","name":"Bob","age":21,"course":"CS","latitude":0.0,"longitude":0.0}',
        b'{"id":"s1","name":"Alice","age":20,"course":"CS","latitude":-20.3152,"longitude":-40.3124}',
    ]
    ents = TR.entities(TR.decoded(_payloads(spark, payloads)))
    lines = {r.offset: r.line for r in TR.movement_lines(TR.movements(ents)).collect()}
    assert lines == {1: "Student s1 moved 0.00050", 3: "Student s1 moved 0.00000"}
    latest = {r.id: r.offset for r in TR.latest_state(ents).collect()}
    assert latest == {"s1": 3, "s2": 2}


def test_five_decimals_round_the_exact_value(spark):
    rng = random.Random(1)
    values = [0.0, 0.015625, 0.0005, 0.000035, 12.999995, 1e-9, -0.5] + [(2 * rng.randrange(10**6) + 1) / 200_000 for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "d double").select("d", five_decimals(F.col("d"))).collect()
    for value, line in rows:
        assert line == str(Decimal(value).quantize(Decimal("0.00001"), ROUND_HALF_UP))


def test_latest_students_without_any_entity(spark, scratch):
    spark.createDataFrame([("k", b"{", "t", 0, 1, datetime(2026, 3, 2))], BINARY_RECORDS).write.parquet(f"{scratch}/student_messages.parquet")
    assert streams.latest_students(spark, scratch).count() == 0


def test_streams_read_folders_and_files_by_any_path(spark, scratch, sf001):
    spark.read.parquet(f"{sf001}/temperature_updates.parquet").write.parquet(f"{scratch}/temperature_updates.parquet")
    counts = {streams.current_temperatures(spark, scheme + path).count() for path in (scratch, sf001) for scheme in ("", "file://")}
    assert len(counts) == 1 and counts.pop() > 0
    with pytest.raises(Exception, match="FileNotFound"):
        streams.current_temperatures(spark, f"file://{scratch}/none")
