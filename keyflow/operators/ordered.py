"""Skew-proof ordered scans: running aggregates and previous values per key.

A window partitioned by key puts a hot key, which may hold a third of all
rows, in one task. These scans split every key's order into buckets, a
column that never decreases along the order (an offset range, a time slice):

1. aggregate each (key, bucket) with partial aggregation;
2. take the prefix over buckets on that small table, partitioned by key,
   where a hot key has one row per bucket, not one per record;
3. finish inside each (key, bucket) and combine with the prefix.

The prepared rows are written once to the run folder. Steps 1 and 3 read from
there the columns they need, so the work that made the rows is done once, and
the join with the prefix table and the window in step 3 share one shuffle on
(key, bucket). When offsets or times are sparse a hot key can have a
bucket per record, so step 2 recurses: the bucket table is scanned the same
way over super-buckets. Keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.config import run_folder

# Buckets of the bucket table per super-bucket at the next level.
FANOUT = 1024


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a run folder and read back, so that the work that made it is done once."""
    path = run_folder(df.sparkSession, "ordered")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _prepared(df: DataFrame, level: int) -> DataFrame:
    """The rows of the outermost scan written and read back; those of inner scans as they are."""
    return df if level else stored(df)


def _bucket_name(level: int) -> str:
    return f"_bucket{level}"


def offset_bucket(offset: Column | str, width: int) -> Column:
    """Bucket of an integer order column: floor(offset / width)."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(width)).cast("bigint")


def time_bucket(ts: Column | str, width_ms: int) -> Column:
    """Bucket of a timestamp order column: floor(epoch millis / width)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(width_ms)).cast("bigint")


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, prefix: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(within, F.lit(0))
    if how == "max":
        return F.greatest(prefix, within)
    return F.least(prefix, within)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    aggs: dict[str, tuple[str, Column | str]],
    inclusive: bool = True,
    levels: int = 2,
    fanout: int = FANOUT,
    _level: int = 0,
) -> DataFrame:
    """Add running aggregates per `keys` in `order`.

    `aggs` maps an output name to (how, value) with how in sum/max/min; a
    running count is ("sum", lit(1)). With `inclusive` the current row counts,
    otherwise only strictly earlier rows do (null before the first row for
    max and min, 0 for sum). `order` must be total within a key.

    The prefix over a key's buckets is itself computed this way, over
    super-buckets of `fanout` buckets, for `levels` levels; so even when a
    hot key has a bucket per record, no task holds more than `fanout` of its
    bucket rows below the top level.
    """
    keys = list(keys)
    b = _bucket_name(_level)
    parts = keys + [b]
    staged = _prepared(df.withColumn(b, bucket), _level).repartition(*parts)
    values = {name: (how, F.col(v) if isinstance(v, str) else v) for name, (how, v) in aggs.items()}

    totals = staged.groupBy(*parts).agg(
        *[_AGG[how](v).alias(f"_t_{name}") for name, (how, v) in values.items()]
    )
    if levels > 1:
        prefix = running_aggregates(
            totals,
            keys=keys,
            order=[b],
            bucket=F.floor(F.col(b) / F.lit(fanout)).cast("bigint"),
            aggs={f"_p_{name}": (how, F.col(f"_t_{name}")) for name, (how, _) in values.items()},
            inclusive=False,
            levels=levels - 1,
            fanout=fanout,
            _level=_level + 1,
        ).select(*parts, *[f"_p_{name}" for name in values])
    else:
        earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        prefix = totals.select(
            *parts,
            *[_AGG[how](F.col(f"_t_{name}")).over(earlier).alias(f"_p_{name}") for name, (how, _) in values.items()],
        )

    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    joined = staged.join(prefix, parts)
    return joined.select(
        *[c for c in staged.columns if c != b],
        *[
            _combine(how, F.col(f"_p_{name}"), _AGG[how](v).over(inside)).alias(name)
            for name, (how, v) in values.items()
        ],
    )


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    values: Sequence[str],
    name: str = "prev",
    levels: int = 2,
    fanout: int = FANOUT,
    _level: int = 0,
) -> DataFrame:
    """Add `name`, a struct of `values` from the previous row of the same key.

    Null on a key's first row. Inside a bucket it is a plain lag; the first
    row of a bucket takes the last row of the nearest earlier bucket of the
    key, found the same way over super-buckets for `levels` levels.
    """
    keys = list(keys)
    b = _bucket_name(_level)
    parts = keys + [b]
    staged = _prepared(df.withColumn(b, bucket), _level).repartition(*parts)
    payload = F.struct(*[F.col(v) for v in values])
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])

    lasts = staged.groupBy(*parts).agg(F.max_by(payload, order_key).alias("_last"))
    if levels > 1:
        carried = previous_values(
            lasts,
            keys=keys,
            order=[b],
            bucket=F.floor(F.col(b) / F.lit(fanout)).cast("bigint"),
            values=["_last"],
            name="_before",
            levels=levels - 1,
            fanout=fanout,
            _level=_level + 1,
        ).select(*parts, F.col("_before._last").alias("_carried"))
    else:
        carried = lasts.select(*parts, F.lag("_last").over(Window.partitionBy(*keys).orderBy(b)).alias("_carried"))

    inside = Window.partitionBy(*parts).orderBy(*order)
    joined = staged.join(carried, parts)
    return joined.select(
        *[c for c in staged.columns if c != b],
        F.coalesce(F.lag(payload).over(inside), F.col("_carried")).alias(name),
    )
