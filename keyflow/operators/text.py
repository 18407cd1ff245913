"""Tokens of text records and the counts built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.text import initial, lowered, split_words
from keyflow.operators.ordered import running_aggregates, time_bucket

# Order of token occurrences across partitions: record time, then log position.
OCCURRENCE_ORDER = ["timestamp", "partition", "offset", "pos"]


def tokens(
    records: DataFrame,
    lower: bool = False,
    name: str = "token",
    keep: Sequence[str] = ("partition", "offset", "key"),
) -> DataFrame:
    """One row per token: `keep` columns, pos (0-based) and the token.

    With `lower` the value is lower-cased before splitting. Null values and
    values without an ASCII word character (other than '') give no rows.
    """
    text = lowered(F.col("value")) if lower else F.col("value")
    return records.select(*keep, F.posexplode(split_words(text)).alias("pos", name))


def lower_tokens(records: DataFrame) -> DataFrame:
    """Lower-cased word tokens with their record's position and time."""
    return tokens(records, lower=True, name="word", keep=("partition", "offset", "key", "timestamp")).select(
        "partition", "offset", "pos", "key", "timestamp", "word"
    )


def containing(token: Column, substrings: Sequence[str]) -> Column:
    """True when `token` contains any of `substrings`, case-sensitively."""
    cond = F.lit(False)
    for s in substrings:
        cond = cond | token.contains(s)
    return cond


def filter_tokens(records: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Tokens (case kept) that contain one of `substrings`; pos counts all tokens.

    A token is a substring of its value, so lines without any of the
    substrings are dropped before they are split.
    """
    candidates = records.where(containing(F.col("value"), substrings))
    toks = tokens(candidates)
    return toks.where(containing(F.col("token"), substrings)).select("partition", "offset", "pos", "key", "token")


def route_tokens(records: DataFrame, branches: Sequence[tuple[str, str]], prefix: str = "Branch-") -> DataFrame:
    """Route each token to the first branch whose substring it contains.

    `branches` is an ordered list of (label, substring); the branch name is
    prefix + label. Tokens matching no branch are dropped.
    """
    candidates = records.where(containing(F.col("value"), [s for _, s in branches]))
    toks = tokens(candidates)
    branch = None
    for label, s in branches:
        branch = (F if branch is None else branch).when(F.col("token").contains(s), F.lit(prefix + label))
    return (
        toks.withColumn("branch", branch)
        .where(F.col("branch").isNotNull())
        .select("partition", "offset", "pos", "key", "token", "branch")
    )


def outgoing(
    records: DataFrame,
    copies: str,
    splits: str,
    filtered: tuple[str, Sequence[str]],
    branches: Sequence[tuple[str, str]],
) -> DataFrame:
    """(topic, partition, offset, pos, key, value): everything that goes out for each record, split once.

    The record itself goes to topic `copies` and each of its tokens to
    `splits`; also to the `filtered` topic if it contains one of that topic's
    substrings, and to the first of the `branches` (topic, substring) it contains.
    """
    token = F.col("token")
    name, substrings = filtered
    branch = F.coalesce(*[F.when(token.contains(s), F.lit(topic)) for topic, s in branches])
    topics = F.array_compact(F.array(F.lit(splits), F.when(containing(token, substrings), F.lit(name)), branch))
    position = ["partition", "offset"]
    whole = records.select(F.lit(copies).alias("topic"), *position, F.lit(0).alias("pos"), "key", "value")
    return whole.unionByName(tokens(records).select(F.explode(topics).alias("topic"), *position, "pos", "key", token.alias("value")))


def count_words(words: DataFrame, word: str = "word") -> DataFrame:
    """(word, count): all-time count of each word; partial aggregation absorbs hot words."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def count_initials(words: DataFrame) -> DataFrame:
    """(initial, count) over non-empty tokens."""
    return (
        words.where(F.col("word") != "")
        .groupBy(initial(F.col("word")).alias("initial"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_counts(
    occurrences: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = tuple(OCCURRENCE_ORDER),
    bucket_ms: int = config.TIME_BUCKET_MS,
) -> DataFrame:
    """Add `count`: occurrences of the same key at or before each row in `order`.

    `order` must start with the record timestamp; buckets are slices of it.
    """
    return running_aggregates(
        occurrences,
        keys=keys,
        order=list(order),
        bucket=time_bucket(order[0], bucket_ms),
        aggs={"count": ("sum", F.lit(1).cast("bigint"))},
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words, ties by word; rank 1..k without gaps.

    orderBy + limit plans as a top-k per partition merged once, never a full sort.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def heavy_hitters(counts: DataFrame, share: float) -> DataFrame:
    """Words making up at least `share` of all tokens, with their counts.

    The total is a scalar subquery over the count table; counts are exact,
    so they are well inside any relative error bound.
    """
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").cast("double").alias("count_estimate")
    )
