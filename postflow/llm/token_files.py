"""Store token ids so that any single token can be read without decoding its neighbours.

Ids are cut into chunks of 8 bits.  The first level holds the lowest chunk of
every id, the next level the next chunk of those that have one, and so on.  A
bitmap for each level marks the ids that go on, and a directory of counts every
512 bits gives the place of a marked id in the next level.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.encoding import encoder, read_model, text_slices, tokenizer_path
from postflow.session import run_dir, table_path

_GROUP = 64  # bytes of bitmap for each count in the directory
_HEAD = struct.Struct("<Q")
_SET = np.array([i.bit_count() for i in range(256)], np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """The levels of an array of ids below 2**32: size, chunks, bitmap and directory of each."""
    out, rest = [], ids.astype(np.uint32)
    while len(rest) or not out:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % _GROUP))
        before = np.cumsum(_SET[bitmap].reshape(-1, _GROUP).sum(axis=1, dtype=np.uint64), dtype=np.uint64)
        out += [_HEAD.pack(len(rest)), (rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(), np.r_[np.uint64(0), before[:-1]].astype("<u8").tobytes() if len(before) else b""]
        rest = rest[more] >> 8
    return b"".join(out)


def _levels(packed: bytes) -> Iterator[tuple[int, int, int, int]]:
    """For each level: number of chunks, and where chunks, bitmap and directory start."""
    at = 0
    while at < len(packed):
        n = _HEAD.unpack_from(packed, at)[0]
        groups = -(-n // (8 * _GROUP))
        chunks = at + _HEAD.size
        yield n, chunks, chunks + n, chunks + n + groups * _GROUP
        at = chunks + n + groups * (_GROUP + 8)


def id_at(packed: bytes, i: int) -> int:
    """The id at place ``i``, from one chunk, one bitmap group and one count for each level."""
    value, shift = 0, 0
    for n, chunks, bitmap, directory in _levels(packed):
        if not 0 <= i < n:
            raise IndexError(i)
        value |= packed[chunks + i] << shift
        byte, bit = divmod(i, 8)
        if not packed[bitmap + byte] >> bit & 1:
            break
        group = byte // _GROUP
        i = _HEAD.unpack_from(packed, directory + 8 * group)[0] + sum(x.bit_count() for x in packed[bitmap + group * _GROUP : bitmap + byte])
        i += (packed[bitmap + byte] & ((1 << bit) - 1)).bit_count()
        shift += 8
    return value


def unpack_ids(packed: bytes) -> np.ndarray:
    """All ids, as unsigned 32-bit integers."""
    out, places = np.zeros(0, np.uint32), None
    for level, (n, chunks, bitmap, _) in enumerate(_levels(packed)):
        values = np.frombuffer(packed, np.uint8, n, chunks).astype(np.uint32) << np.uint32(8 * level)
        if places is None:
            out, places = values, np.arange(n)
        else:
            out[places] |= values
        more = np.unpackbits(np.frombuffer(packed, np.uint8, -(-n // 8), bitmap), count=n, bitorder="little")
        places = places[more.view(bool)]
    return out


def write_tokens(docs: DataFrame, path: str, model_path: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to the new folder ``path`` in ascending order of doc_id.

    Each row of the Parquet files is a segment: the ids of some neighbouring documents packed by ``pack_ids``, with
    the documents' ids and numbers of tokens.  Segments are in order of ``(part, nth)``.  A null text has the end id
    only, rows without a doc_id come first, and rows with equal doc_id are in order of their text.
    """
    model = read_model(model_path)
    kind = dict(docs.dtypes)["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for nth, (rows, data, offsets) in enumerate(text_slices(batches)):
            ids, first = encoder(model).tokens(data, offsets)
            ids = np.insert(ids, first[1:], end_id)
            names = pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type))
            sizes = pa.array([np.diff(first) + 1], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([nth]), pa.array([len(ids)]), names, sizes, pa.array([pack_ids(ids)], pa.binary())],
                ["part", "nth", "n_tokens", "doc_ids", "sizes", "packed"],
            )

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"part long, nth long, n_tokens long, doc_ids array<{kind}>, sizes array<long>, packed binary"
    rows.mapInArrow(encode, schema).write.option("compression", "none").parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files at ``path``, from the ids stored there."""
    segments = spark.read.parquet(path)
    kind = dict(segments.dtypes)["doc_ids"][6:-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = unpack_ids(batch.column("packed")[i].as_py()).astype("<u4")
                names, sizes = batch.column("doc_ids")[i].values, batch.column("sizes")[i].values.to_numpy()
                first = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), sizes.tolist(), strict=True)]
                same = [pa.repeat(batch.column(k)[i], len(names)) for k in ("part", "nth")]
                yield pa.RecordBatch.from_arrays([*same, names, pa.array(first), pa.array(sizes), pa.array(sums, pa.int64())], ["part", "nth", "doc_id", "first", "n_tokens", "ids_crc32"])

    docs = segments.select("part", "nth", "doc_ids", "sizes", "packed").mapInArrow(
        decode, f"part long, nth long, doc_id {kind}, first long, n_tokens long, ids_crc32 long"
    )
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each writing task
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("nth")) - F.col("n_tokens")
    places = segments.select("part", "nth", earlier.alias("earlier")).join(parts, "part")
    return docs.join(places, ["part", "nth"]).select("doc_id", (F.col("before") + F.col("earlier") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(wanted: DataFrame, path: str) -> DataFrame:
    """``(doc_id, place, id)``: single ids from the files at ``path``, for the rows ``(doc_id, place)`` of ``wanted``.

    ``place`` counts from 0 within the document.  Only the segments that hold wanted ids are opened, and no other ids are
    decoded there.  Places outside a document and unknown documents have no row; a doc_id stored more than once gives
    the id of each.
    """
    segments = wanted.sparkSession.read.parquet(path)
    docs = segments.select("part", "nth", "sizes", F.posexplode("doc_ids").alias("i", "doc_id"))
    first = F.aggregate(F.slice("sizes", 1, F.col("i")), F.lit(0).cast("long"), lambda total, n: total + n)
    docs = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    docs = docs.select("part", "nth", "doc_id", first.alias("first"), F.element_at("sizes", F.col("i") + 1).alias("size"))
    places = wanted.select("doc_id", F.col("place").cast("long").alias("place")).join(docs, "doc_id").where("place >= 0 and place < size")
    kind = dict(wanted.dtypes)["doc_id"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [id_at(memoryview(packed.as_buffer()).cast("B"), i) for packed, i in zip(batch.column("packed"), batch.column("at").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("place"), pa.array(ids, pa.int64())], ["doc_id", "place", "id"])

    rows = places.withColumn("at", F.col("first") + F.col("place")).join(segments.select("part", "nth", "packed"), ["part", "nth"])
    return rows.select("doc_id", "place", "at", "packed").mapInArrow(look_up, f"doc_id {kind}, place long, id long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files and report, from these files, where each document's ids are and their checksum."""
    path = run_dir(spark, "token-files")
    write_tokens(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_index(spark, path)
