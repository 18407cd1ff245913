"""Tumbling windows of record time and the exact no-grace late rule.

A windowed count without grace drops a record once its window has closed,
that is when window end <= stream time, the largest record time seen so far.
Stream time advances with every record, which a micro-batch watermark cannot
express, so the rule is computed exactly: a running maximum of the record
time per topic partition in offset order, over records that bear tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.text import has_tokens, lowered
from keyflow.operators.ordered import offset_bucket, running_aggregates
from keyflow.operators.text import lower_tokens


def tumbling_counts(words: DataFrame, width: str = config.WINDOW) -> DataFrame:
    """(window_start, window_end, word, count) per epoch-aligned [start, start + width)."""
    return (
        words.groupBy(F.window("timestamp", width).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "word",
            "count",
        )
    )


def with_stream_time(
    records: DataFrame,
    width: str = config.WINDOW,
    offset_width: int = config.OFFSET_BUCKET,
) -> DataFrame:
    """Token-bearing records with window_end, stream_time and is_late.

    stream_time is the largest timestamp of token-bearing records of the same
    topic partition with a lower offset (null for the first); a record is
    late when its window end is at or before it.
    """
    bearing = records.where(has_tokens(lowered(F.col("value"))))
    scanned = running_aggregates(
        bearing,
        keys=["topic", "partition"],
        order=["offset"],
        bucket=offset_bucket("offset", offset_width),
        aggs={"stream_time": ("max", F.col("timestamp"))},
        inclusive=False,
    )
    window_end = F.window("timestamp", width).end
    return scanned.withColumn("window_end", window_end).withColumn(
        "is_late", F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False))
    )


def late_records(records: DataFrame, **kw) -> DataFrame:
    """(partition, offset, timestamp, window_end, stream_time) of every late record."""
    return (
        with_stream_time(records, **kw)
        .where("is_late")
        .select("partition", "offset", "timestamp", "window_end", "stream_time")
    )


def on_time_words(records: DataFrame, **kw) -> DataFrame:
    """Lower-cased tokens of the records a no-grace window keeps."""
    kept = with_stream_time(records, **kw).where(~F.col("is_late")).drop("window_end", "stream_time", "is_late")
    return lower_tokens(kept)


def window_changelog(words: DataFrame, width: str = config.WINDOW) -> DataFrame:
    """For each token, its (window, word) running count in occurrence order.

    A key holds one word's tokens of one window, so a plain window function does.
    """
    so_far = Window.partitionBy("window_start", "word").orderBy("timestamp", "partition", "offset", "pos")
    staged = words.withColumn("window_start", F.window("timestamp", width).start)
    count = F.row_number().over(so_far).cast("bigint").alias("count")
    return staged.select("partition", "offset", "pos", "window_start", "word", count)
