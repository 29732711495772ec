"""Packing documents into sequences by shortest-pack-first over lengths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.bpe import small_batches, word_encoder

#: Pieces of one length are numbered in slices, one more for so many pieces.
PIECES_PER_SLICE = 1_000_000
LEAST_SLICES = 64


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) per piece of every document.

    A document is the ids of its whole text, then ``end_id``. It is cut every
    ``capacity`` ids, so at most its last piece is shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text is its
    ``end_id`` alone; rows with repeated or null doc_ids are cut each for itself.
    """
    last = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            encoded = word_encoder(tokenizer).encode_all(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += last
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used: (lengths, count).

    Lengths are placed longest first. Each goes into the pack that is shortest
    so far if it fits there, else into a new pack. Packs with the same lengths
    are one pattern with a count, so the work depends on the capacity, not on
    the number of pieces.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                each = capacity // length
                full, rest = divmod(left, each)
                for pieces, count in ((each, full), (rest, 1)):
                    if pieces and count:
                        by_room[capacity - pieces * length].append(((length,) * pieces, count))
                break
            pattern, count = by_room[room].pop()
            used = min(count, left)
            if count > used:
                by_room[room].append((pattern, count - used))
            by_room[room - length].append((pattern + (length,), used))
            left -= used
    return [pack for packs in by_room.values() for pack in packs]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence and the offset there of each piece.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``) and should be
    stored or checkpointed, as it is read three times. Sequence ids count from
    0; pieces lie in a sequence without gaps. The plan over the histogram of
    lengths is made on the driver, where it has at most ``capacity`` entries.
    Pieces are numbered within their length and take the plan's places in that
    order. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, taken, sequence = [], defaultdict(int), 0
    for pattern, count in plan_packs(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    places = spark.createDataFrame(
        places, "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )

    slices = LEAST_SLICES + sum(histogram.values()) // PIECES_PER_SLICE
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    counts = counts.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    ranked = (
        sliced.withColumn("rank", F.row_number().over(in_slice) - 1)
        .join(counts, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    # One place per length of a pattern: some thousands at this capacity, whatever the input.
    fits = (ranked["length"] == places["length"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    return ranked.join(F.broadcast(places), fits).select(
        *(ranked[name] for name in pieces.columns),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
