"""Pack documents into training sequences of a fixed number of tokens, leaving as little room as possible.

A sequence is filled greedily with the longest document that still fits.  Its
smallest document is then replaced by two others if these fill the room that
it leaves more tightly.  Documents are dealt at random to groups of a fixed size,
and each group is packed on its own, which costs one partly filled sequence for
each group at most.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.batches import spaced, without_spaces
from postflow.llm.encoding import encoder, read_model, text_slices, tokenizer_path
from postflow.session import run_dir, table_path

GROUP = 100_000  # pieces packed by one task


def best_pair(sizes: list[int], left: np.ndarray, room: int) -> tuple[int, int]:
    """The two sizes with the largest sum up to ``room`` among sorted ``sizes``, of which ``left`` are there; (0, 0) if none."""
    best, low, high = (0, 0), 0, bisect_right(sizes, room) - 1
    while low <= high:
        a, b = sizes[low], sizes[high]
        if a + b > room or (low == high and left[a] < 2):
            high -= 1
            continue
        if a + b > sum(best):
            best = (b, a)
            if a + b == room:
                break
        low += 1
    return best


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For items of 1 to ``capacity`` tokens: the number of each one's sequence, and its place there."""
    left = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.flatnonzero(left).tolist()
    by_size = np.argsort(lengths, kind="stable")
    next_item = np.cumsum(left) - left
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> int:
        left[size] -= 1
        if not left[size]:
            del sizes[bisect_right(sizes, size) - 1]
        return size

    number = 0
    while sizes:
        chosen, gap = [], capacity
        while gap and (k := bisect_right(sizes, gap)):
            chosen.append(take(sizes[k - 1]))
            gap -= chosen[-1]
        if gap and sizes:
            pair = best_pair(sizes, left, gap + chosen[-1])
            if sum(pair) > chosen[-1]:
                back = chosen.pop()
                chosen += [take(pair[0]), take(pair[1])]
                if not left[back]:
                    sizes.insert(bisect_right(sizes, back), back)
                left[back] += 1
        at = 0
        for size in chosen:
            item = by_size[next_item[size]]
            next_item[size] += 1
            sequence[item], offset[item] = number, at
            at += size
        number += 1
    return sequence, offset


def _pieces(model: bytes, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(without_spaces(batches)):
            ids, first = encoder(model).tokens(data, offsets)
            ids, first = np.insert(ids, first[1:], end_id).astype("<u4"), first + np.arange(len(first))
            count = -(-np.diff(first) // capacity)
            row = np.repeat(np.arange(len(rows)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = first[row] + piece * capacity
            end = np.minimum(begin + capacity, first[row + 1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            made = [piece.astype(np.int32), piece * capacity, end - begin, np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, made)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pack_documents(docs: DataFrame, model_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Deal all rows of ``docs`` out to sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null or empty text has the end id only.  Documents longer than
    ``capacity`` are cut into pieces of that length and a shorter last one.  One row for each piece: ``doc_id``,
    ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit
    integers, ``sequence_id``, and ``offset``, its place in the sequence.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "packing")
    columns = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    made = spaced(docs.select("doc_id", "text")).mapInArrow(_pieces(read_model(model_path), end_id, capacity), columns)
    made.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)  # read back, so that row numbers stay
    pieces = spark.read.schema(columns + ", row long").parquet(path)
    groups = max(1, -(-pieces.count() // GROUP))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["group"] * GROUP * 16 + sequence, offset=offset).drop(columns=["group", "row"])

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(packed, columns + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens under the lower-case vocabulary."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path("word_bpe_49k.json"), end_id=1)
