"""Keyed tables maintained by micro-batch upserts, one immutable version per batch.

Without a table format that offers MERGE, a keyed table is kept
copy-on-write: batch N reads version N-1, replaces the changed keys (or
deletes them on a tombstone) and writes version N under `v=N`. A replayed
batch rewrites its own version from the same predecessor, so upserts are
idempotent and readers of an older version are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "v"


def _version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION}={version}"


def upsert_batch(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    keys: list[str],
    batch_id: int,
    deleted: str | None = None,
) -> None:
    """Write version `batch_id` = version `batch_id - 1` with `changes` applied.

    `changes` holds one row per changed key. When `deleted` names a boolean
    column, rows where it is true remove their key instead of replacing it.
    """
    upserts = changes if deleted is None else changes.where(~F.col(deleted)).drop(deleted)
    if batch_id > 0:
        previous = spark.read.parquet(_version_path(table, batch_id - 1))
        kept = previous.join(changes.select(*keys), keys, "left_anti")
        new = kept.unionByName(upserts)
    else:
        new = upserts
    new.write.mode("overwrite").parquet(_version_path(table, batch_id))


def upsert_latest(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    batch_id: int,
) -> None:
    """Write version `batch_id`: per key, the latest row by `order` of the old version and `changes`.

    Rows whose values are all null are tombstones. They stay in the table
    with their order, so an older record landing later cannot bring a deleted
    key back; readers skip them.
    """
    latest = changes.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_r"))
    rows = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + values])
    if batch_id > 0:
        rows = rows.unionByName(spark.read.parquet(_version_path(table, batch_id - 1)))
        rows = rows.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_r")).select(
            *keys, *[F.col(f"_r.{c}").alias(c) for c in order + values]
        )
    rows.write.mode("overwrite").parquet(_version_path(table, batch_id))


def current_version(spark: SparkSession, table: str) -> int:
    """The highest version written under `table`, or -1 when there is none.

    Only the partition column is read, which Spark answers from the file
    listing and footers.
    """
    try:
        versions = spark.read.parquet(table).agg(F.max(VERSION)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return -1
        raise
    return -1 if versions is None else int(versions)


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """One version of a keyed table."""
    return spark.read.parquet(_version_path(table, version))
