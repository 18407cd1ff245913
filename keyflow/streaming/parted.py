"""Keyed tables in parts, of which a change rewrites only those it touches.

A row's part is a hash of its key. Merging keeps the latest row of every key,
so it may be repeated and come in any order: a micro-batch that is replayed
after a failure, or that brings older records, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 16


class PartedTable:
    """A table at `path` whose rows lie in folders by a hash of the column `by`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str, parts: int = PARTS) -> None:
        self.spark, self.path, self.by, self.parts = spark, path, by, parts
        self.schema = StructType.fromDDL(schema)
        self.stored = StructType.fromDDL(f"{schema}, part int")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files, self._folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder

    def part(self):
        """The part of each row."""
        return F.pmod(F.xxhash64(self.by), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of `rows`; at most `parts` numbers."""
        return [r["part"] for r in rows.select(self.part().alias("part")).distinct().collect()]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table, or some of its parts."""
        if not self._files.exists(self._folder):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.stored).parquet(self.path)
        if parts is not None:
            rows = rows.where(F.col("part").isin(parts))
        return rows.where(F.col(self.by).isNotNull()).select(*self.schema.names)

    def replace(self, rows: DataFrame, parts: list[int]) -> None:
        """Replace the given parts by `rows`. A large part is written by several tasks."""
        # A row without a key stands in every part, so that a part without other rows is replaced too.
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        marks = self.spark.createDataFrame([(p,) for p in parts], "part int").select(*blank, "part")
        both = rows.select(*self.schema.names, self.part().alias("part")).unionByName(marks)
        writer = both.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(self.path)

    def keep_latest(self, rows: DataFrame, keys: list[str], order: list[str]) -> list[int]:
        """Merge `rows`, keeping the last row by `order` for each of `keys`; returns the parts that were rewritten."""
        rows = rows.where(F.col(self.by).isNotNull())
        parts = self.touched(rows)
        if parts:
            others = [c for c in self.schema.names if c not in keys and c not in order]
            both = rows.select(*self.schema.names).unionByName(self.read(parts))
            last = both.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("last"))
            self.replace(last.select(*keys, "last.*"), parts)
        return parts
