"""As-of enrichment of an event stream from a changelog table.

Each event takes the table value of its key that was current at the event's
time: the last table record with timestamp <= the event's, in (timestamp,
offset) order, table records winning ties. A tombstone means no value. Table
records never emit rows, and later values never reach earlier events.

A plain join to the final snapshot would give old events future values, and
one window per key would put a popular key in one task. Both sides are
tagged and unioned, then cut into (key, time bucket) slices: the last table
value of every slice is carried forward over the slice table (a bucketed
running max, so a dominant key is spread too), and each event looks back
inside its own slice first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow import config
from keyflow.operators.ordered import FANOUT, running_aggregates, time_bucket

_TABLE, _EVENT = 0, 1


def as_of_join(
    events: DataFrame,
    table: DataFrame,
    event_key: str,
    bucket_ms: int = config.TIME_BUCKET_MS,
    keep_all: bool = False,
) -> DataFrame:
    """Events with `table_value`, the as-of value of table key == events[event_key].

    `events` keeps all its columns; `table` is a changelog with key, value,
    offset and timestamp. Events with no current value are dropped, or
    with `keep_all` have a null.
    """
    ev_cols = events.columns
    ev = events.select(
        F.col(event_key).alias("_k"),
        F.col("timestamp").alias("_ts"),
        F.lit(_EVENT).alias("_side"),
        F.col("offset").alias("_off"),
        F.struct(*ev_cols).alias("_event"),
        F.lit(None).cast("struct<v:string>").alias("_tv"),
    )
    tb = table.where(F.col("key").isNotNull()).select(
        F.col("key").alias("_k"),
        F.col("timestamp").alias("_ts"),
        F.lit(_TABLE).alias("_side"),
        F.col("offset").alias("_off"),
        F.lit(None).cast(ev.schema["_event"].dataType).alias("_event"),
        F.struct(F.col("value").alias("v")).alias("_tv"),
    )
    both = ev.unionByName(tb).withColumn("_b", time_bucket("_ts", bucket_ms))
    order = [F.col("_ts"), F.col("_side"), F.col("_off")]

    # The last table record of each slice, then the last one of all earlier
    # slices: an exclusive running max of (time, side, offset, value) over the
    # slice table, itself bucketed so a dominant key spreads over tasks.
    last_table = F.when(F.col("_side") == _TABLE, F.struct(*order, F.col("_tv").alias("tv")))
    slices = both.groupBy("_k", "_b").agg(F.max(last_table).alias("_last"))
    carried = running_aggregates(
        slices,
        keys=["_k"],
        order=["_b"],
        bucket=F.floor(F.col("_b") / F.lit(FANOUT)).cast("bigint"),
        aggs={"_before": ("max", F.col("_last"))},
        inclusive=False,
    ).select("_k", "_b", F.col("_before.tv").alias("_carried"))

    inside = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = both.join(carried, ["_k", "_b"]).select(
        "_side",
        "_event",
        F.coalesce(F.last("_tv", ignorenulls=True).over(inside), F.col("_carried")).alias("_value"),
    )
    valued = F.lit(keep_all) | F.col("_value.v").isNotNull()
    return looked.where((F.col("_side") == _EVENT) & valued).select(
        "_event.*", F.col("_value.v").alias("table_value")
    )


def reconciled(listed: DataFrame, seen: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """(key, status, differences): two tables with one row per key, side by side.

    A key is `silent` if only listed, `unknown` if only seen, and else `same`
    or `differs`, with the names of the differing fields in the given order.
    """
    side = lambda df, name: df.select(key, F.struct(*fields).alias(name))
    both = side(listed, "listed").join(side(seen, "seen"), key, "full")
    differing = [F.when(~F.col(f"listed.{f}").eqNullSafe(F.col(f"seen.{f}")), F.lit(f)) for f in fields]
    known = F.col("listed").isNotNull() & F.col("seen").isNotNull()
    differences = F.when(known, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("seen").isNull(), "silent")
        .when(F.col("listed").isNull(), "unknown")
        .when(F.size("differences") > 0, "differs")
        .otherwise("same")
    )
    return both.withColumn("differences", differences).select(key, status.alias("status"), "differences")
