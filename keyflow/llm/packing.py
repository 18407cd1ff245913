"""Packing of documents into fixed-length training sequences, best fit first.

Best-fit packing looks at one document at a time. Here it runs over the
histogram of lengths instead, which has at most `capacity` bars however many
documents there are. The plan says, for the documents of one length ranked
from 0, which ranks go to which sequences at which offset; each document then
finds its place by looking up (length, rank). Nothing grows with the corpus
on the driver: the plan's size depends on the capacity only.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.encoding import WORDS, encoder
from keyflow.llm.tables import read_table, saved, tokenizer_text

# The documents of one length are ranked in so many independent groups.
RANK_GROUPS = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"

# Bits for the rank of a piece among those of its length, and for the number of a sequence among those of its group.
RANK_BITS = 36
SEQUENCE_BITS = 40


class Slots(NamedTuple):
    """Places for the pieces of one length with ranks from `rank` on.

    The piece of rank `rank + i` goes to sequence `sequence + i // each`, at
    `offset + (i % each) * length`.
    """

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit-decreasing over counts: each length, longest first, fills the tightest open sequences."""
    slots: list[Slots] = []
    open_: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, how many)
    rooms: list[int] = []  # the keys of open_ in order
    sequences = 0

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((first, many))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            rest = min(left - full * each, each - 1) if full < many else 0
            slots.append(Slots(length, rank, first, each, capacity - room))
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + bool(rest), many - full - bool(rest))
            left -= full * each + rest
            rank += full * each + rest
    return slots


def encode_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, chunks: str = WORDS) -> DataFrame:
    """Each document's ids with `end_id` appended, in pieces of at most `capacity`: place, length and crc32.

    `docs` holds doc_id, text and its documents' `together`, which every piece keeps.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_json, chunks)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            encoded = (ids_of.encode(t.as_py()) for t in batch.column("text"))
            for doc_id, together, ids in zip(batch.column("doc_id").to_pylist(), batch.column("together").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), together))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "together"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", "together").mapInArrow(encode, f"{PIECES}, together string")


def with_rank(pieces: DataFrame) -> DataFrame:
    """Add each piece's rank among those of its length that are packed together, from 0.

    One length may hold a third of all pieces, so a length is ranked in
    groups, and each group starts after the sizes of those before it.
    """
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)))
    alike = ["together", "length"]
    within = Window.partitionBy(*alike, "rank_group").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy(*alike).orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        grouped.groupBy(*alike, "rank_group")
        .count()
        .select(*alike, "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    ranked = grouped.withColumn("within", F.row_number().over(within) - 1).join(first, [*alike, "rank_group"])
    return ranked.withColumn("rank", F.col("first") + F.col("within")).drop("rank_group", "first", "within")


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, chunks: str = WORDS, by: str | None = None) -> DataFrame:
    """Pack the documents (doc_id, text) into sequences of at most `capacity` ids.

    One row per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id and offset, gapless from 0 within a
    sequence. Only documents longer than `capacity` are cut. A null or empty
    text is a document of its end id alone; repeated rows are packed each.

    With `by`, a text column of few values such as the language, a sequence
    only holds documents of one value, which its rows name; null is a value too.
    """
    # The mark tells null from an empty text.
    together = F.lit("") if by is None else F.coalesce(F.concat(F.lit("="), by), F.lit(""))
    pieces = saved(encode_pieces(docs.withColumn("together", together), tokenizer_json, end_id, capacity, chunks), "packing")
    histograms: dict[str, dict[int, int]] = {}
    for r in pieces.groupBy("together", "length").count().collect():
        histograms.setdefault(r["together"], {})[r["length"]] = r["count"]
    groups = {together: k for k, together in enumerate(sorted(histograms))}
    bars = capacity + 1  # lengths of one group
    slots = sorted(
        s._replace(length=groups[together] * bars + s.length, sequence=(groups[together] << SEQUENCE_BITS) + s.sequence)
        for together, histogram in histograms.items()
        for s in plan_slots(histogram, capacity)
    )
    plan = np.array(slots, dtype=np.int64).reshape(-1, len(Slots._fields))
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = shared.value
        keys = (slots[:, 0] << np.int64(RANK_BITS)) + slots[:, 1]
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame.pop("rank").to_numpy()
            bar = frame["together"].map(groups).to_numpy(np.int64) * bars + length
            at = np.searchsorted(keys, (bar << np.int64(RANK_BITS)) + rank, side="right") - 1
            _, first, sequence, each, offset = slots[at].T
            yield frame.assign(
                sequence_id=sequence + (rank - first) // each,
                offset=offset + (rank - first) % each * length,
            )

    columns = [f.split()[0] for f in PIECES.split(", ")]
    ordered = with_rank(pieces).select(*columns, "together", "rank")
    placed = ordered.mapInPandas(place, f"{PIECES}, together string, {PLACES}")
    value = [] if by is None else [F.when(F.col("together") != "", F.expr("substr(together, 2)")).alias(by)]
    return placed.select(*columns, "sequence_id", "offset", *value)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, each document closed by id 1."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=1, capacity=4096)
