"""Token ids stored as ORC, in ascending document order.

ORC keeps integer lists run-length encoded, in stripes that tasks read in
parallel. Row indexes and a Bloom filter on the document id let a lookup skip
the stripes and row groups that can't hold it. Each file is one range of
document ids; a document carries its start within the file, so its start in
the whole corpus needs only the sizes of the files before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.config import run_folder
from keyflow.llm.encoding import SPACED, encoder
from keyflow.llm.tables import read_table, tokenizer_text

STORED = "doc_id long, file_start long, n_tokens long, token_ids array<int>"

# Ids handed over at a time.
BATCH_BYTES = 4 << 20


def write_token_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, chunks: str = SPACED) -> None:
    """Encode the documents (doc_id, text), append `end_id` to each, and write them to `path` by doc_id.

    A null text is empty: its document holds the end id alone. Null ids come
    first, and rows that share an id stay side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_json, chunks)
        end = end_id.to_bytes(4, "little")
        written = 0

        def batch_of(doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal written
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            ends = np.cumsum(sizes)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            starts = written + ends - sizes
            written += int(ends[-1])
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                names=["doc_id", "file_start", "n_tokens", "token_ids"],
            )

        for batch in batches:
            doc_ids, ids, size = [], [], 0
            encoded = (ids_of.encode(t.as_py()) for t in batch.column("text"))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                ids.append(own + end)
                size += len(ids[-1])
                if size > BATCH_BYTES:
                    yield batch_of(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
            if ids:
                yield batch_of(doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encode, STORED)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    A filter on doc_id reaches the files, where it skips stripes and row groups.
    """
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("file")
    stored = spark.read.schema(STORED).orc(path).select("*", number)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, numbered in document order.
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    starts = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # Two numbers per file are sent to every executor, so the ids themselves aren't shuffled.
    return stored.join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "token_ids")


def with_checksum(stored: DataFrame) -> DataFrame:
    """Replace token_ids by the crc32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            values, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a fresh ORC folder and return what it holds, with checksums."""
    path = run_folder(spark, "token_store")
    write_token_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return with_checksum(read_token_ids(spark, path))
