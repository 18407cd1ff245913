"""Landed batches: which offsets of a topic arrived together.

A table of batches says up to which offset each partition had landed after
each batch. It holds a row per partition and batch and is read by the driver.
A batch is read by a range of offsets, so the scan skips what other batches
brought, and copies of a record, which share its offset, stay together.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Landed(NamedTuple):
    """What had landed after a batch: the end offset by topic and partition, or everything after the last batch."""

    batch: int
    ends: dict[tuple[str, int], int]
    last: bool


def landed_batches(batches: DataFrame) -> list[Landed]:
    """The batches in order of arrival; the last one also brought what no batch names."""
    rows = batches.select("topic", "partition", "batch", "end_offset").distinct().orderBy("batch").collect()
    numbers = sorted({r["batch"] for r in rows})
    landed, ends = [], {}
    for number in numbers:
        for r in rows:
            if r["batch"] == number:
                key = (r["topic"], r["partition"])
                ends[key] = max(r["end_offset"], ends.get(key, 0))
        landed.append(Landed(number, dict(ends), number == numbers[-1]))
    return landed


def between(topic: str, starts: dict[int, int], landed: Landed) -> Column:
    """A predicate for the records of `topic` from each partition's start offset up to what had landed.

    Partitions without a start are read from their first record. The predicate
    is made of literals, so a Parquet scan skips row groups outside the ranges.
    """
    ends = {p: end for (t, p), end in landed.ends.items() if t == topic}
    offset, partition = F.col("offset"), F.col("partition")
    known = sorted({*starts, *ends})
    wanted = ~partition.isin(known) if landed.last and known else F.lit(landed.last)
    for p in known:
        here = partition == p
        if p in starts:
            here = here & (offset >= starts[p])
        if not landed.last:
            if p not in ends:
                continue
            here = here & (offset < ends[p])
        wanted = wanted | here
    return wanted
