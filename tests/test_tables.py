import pytest
from keyflow.operators.joins import as_of_join
from tests.records import landing

# Locations (user -> city) and temperatures (city -> text) made up for the test, by second.
LOCATIONS = [
    ("u1", "vix", 0, 0, 1),
    ("u2", "vix", 0, 1, 3),
    ("u1", "rio", 0, 2, 4),
    ("u2", "vix", 0, 3, 6),
    ("u3", "rio", 0, 4, 8),
    ("u2", None, 0, 5, 9),
]
TEMPERATURES = [
    ("vix", "30", 0, 0, 2),
    ("rio", "35", 0, 1, 4),
    ("vix", "28", 0, 2, 5),
    ("rio", None, 0, 3, 7),
]


def test_golden_as_of_join(spark):
    events = landing(spark, LOCATIONS).where("value is not null")
    joined = as_of_join(events, landing(spark, TEMPERATURES), event_key="value", bucket_ms=2000)
    got = sorted((r.offset, r.key, r.table_value) for r in joined.collect())
    # u1@1 has no temperature yet; u1@4 wins the tie with rio@4; u3@8 sees rio deleted.
    assert got == [(1, "u2", "30"), (2, "u1", "35"), (3, "u2", "28")]


@pytest.mark.parametrize("bucket_ms", [1, 1000, 3_600_000])
def test_as_of_join_does_not_depend_on_bucket_width(spark, bucket_ms):
    events = landing(spark, LOCATIONS).where("value is not null")
    joined = as_of_join(events, landing(spark, TEMPERATURES), event_key="value", bucket_ms=bucket_ms)
    assert sorted((r.offset, r.table_value) for r in joined.collect()) == [(1, "30"), (2, "35"), (3, "28")]
