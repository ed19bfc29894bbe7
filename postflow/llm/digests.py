"""Checksums of texts that are spread over many rows, without joining these rows in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``(key, sha256)``: the SHA-256 of each key's texts joined by ``separator``, in lower-case hexadecimal.

    All rows of a key must follow each other in one partition, in the order wanted.  They are read as a stream, so a
    key may have any number of rows.  Null texts count as empty; null is a key like any other.
    """
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            names, sums = [], []
            for name, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or name != last:
                    if digest is not None:
                        names.append(last)
                        sums.append(digest.hexdigest())
                    last, digest = name, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((one or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.field(0).type), pa.array(sums, pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch.schema.field(0).type), pa.array([digest.hexdigest()])], [key, "sha256"])

    return rows.select(key, text).mapInArrow(run, f"{key} {dict(rows.dtypes)[key]}, sha256 string")
