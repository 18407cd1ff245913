"""Where every user was from when to when, and how many were in a city at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow import config
from keyflow.operators.ordered import previous_values, running_aggregates, time_bucket


def latest_of_instant(records: DataFrame) -> DataFrame:
    """(key, timestamp, offset, value): of a key's records with the same time, only the last applies."""
    last = records.where("key IS NOT NULL").groupBy("key", "timestamp").agg(F.max(F.struct("offset", "value")).alias("last"))
    return last.select("key", "timestamp", "last.*")


# Records of a user that one task puts in order; the users with more are few.
BUSY = 100_000


def stays(events: DataFrame, bucket_ms: int = config.TIME_BUCKET_MS, busy: int = BUSY) -> DataFrame:
    """(user, city, valid_from, valid_to): the unbroken stays that `latest_of_instant` rows describe.

    A value sets the city, a null clears it, a repeated value changes nothing.
    valid_to is null while a stay lasts. Every change ends the stay before it.

    The history of most users is put in order in one place, with one shuffle.
    Only that of users with more than `busy` rows is cut by time and spread
    over many tasks. `events` is read several times.
    """
    rows = events.select("key", "timestamp", "value")
    crowded = F.broadcast(rows.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > busy).select("key"))
    ended = _ended(rows.join(crowded, "key", "left_anti")).unionByName(_ended_by_slices(rows.join(crowded, "key", "left_semi"), bucket_ms))
    return ended.where("value IS NOT NULL").select(
        F.col("key").alias("user"), F.col("value").alias("city"), F.col("timestamp").alias("valid_from"), F.col("until").alias("valid_to")
    )


def _ended(rows: DataFrame) -> DataFrame:
    """(key, timestamp, value, until): every change of a key's value, and when the next one came."""
    in_time = Window.partitionBy("key").orderBy("timestamp")
    known = rows.withColumn("before", F.lag("value").over(in_time))
    changes = known.where("NOT value <=> before").drop("before")
    return changes.withColumn("until", F.lead("timestamp").over(in_time))


def _ended_by_slices(rows: DataFrame, bucket_ms: int) -> DataFrame:
    """As `_ended`, with each key's history cut by time; scanned backwards, a change finds the next one in the row before."""
    bucket = time_bucket("timestamp", bucket_ms)
    known = previous_values(rows, ["key"], ["timestamp"], bucket, ["value"])
    changes = known.where(~F.col("value").eqNullSafe(F.col("prev.value"))).drop("prev")
    backwards = changes.withColumn("back", -F.unix_micros("timestamp"))
    ended = previous_values(backwards, ["key"], ["back"], -bucket, ["timestamp"], name="next")
    return ended.select("key", "timestamp", "value", F.col("next.timestamp").alias("until"))


def peaks(periods: DataFrame, bucket_ms: int = config.TIME_BUCKET_MS) -> DataFrame:
    """(city, peak_users, peak_at): the most users in a city at one instant, and the first such instant.

    Arrivals and departures of one instant are set off against each other.
    The sum is carried from one time bucket to the next, so a busy city is
    spread over many tasks.
    """
    arrived = periods.select("city", F.col("valid_from").alias("at"), F.lit(1).alias("change"))
    left = periods.where("valid_to IS NOT NULL").select("city", F.col("valid_to").alias("at"), F.lit(-1).alias("change"))
    changes = arrived.unionByName(left).groupBy("city", "at").agg(F.sum("change").alias("change"))
    counted = running_aggregates(changes, ["city"], ["at"], time_bucket("at", bucket_ms), {"users": ("sum", "change")})
    most = F.max(F.struct("users", (-F.unix_micros("at")).alias("earliest"))).alias("peak")
    peak = counted.groupBy("city").agg(most)
    return peak.select("city", F.col("peak.users").alias("peak_users"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))


def origins(periods: DataFrame, until: int) -> DataFrame:
    """(home, city, users, hours): where the visitors of every city come from, and how long they stay.

    A user's home is the city where its stays add up to the longest time; of
    several, the first by code point. Stays without end last until `until`, in
    epoch microseconds.
    """
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(until))
    spent = periods.groupBy("user", "city").agg(F.sum(end - F.unix_micros("valid_from")).alias("micros"))
    home = F.first("city").over(Window.partitionBy("user").orderBy(F.desc("micros"), "city")).alias("home")
    hours = (F.sum("micros") / F.lit(3.6e9)).alias("hours")
    return spent.select("*", home).groupBy("home", "city").agg(F.count("*").alias("users"), hours)
