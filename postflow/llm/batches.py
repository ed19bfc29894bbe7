"""Send texts to Python in batches of few bytes, however long they are.

Spark sends a fixed number of rows at a time, 10,000 unless set otherwise, and
holds them more than once outside of its heap.  Here long texts are followed by
empty rows, so that such a batch has about 5 MB of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import unique_name

ROW = 512  # bytes of text for each row


def spaced(docs: DataFrame) -> DataFrame:
    """``docs`` with an empty row for every ``ROW`` bytes of ``text`` right after the text's own row."""
    place = unique_name("place")
    more = F.coalesce(F.floor(F.octet_length("text") / ROW).cast("int"), F.lit(0))
    rows = docs.select("*", F.explode(F.sequence(F.lit(0), more)).alias(place))
    return rows.select(*(F.when(F.col(place) == 0, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def without_spaces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`spaced` was given, in a task that maps its result."""
    at = 0
    for batch in batches:
        steps = (pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy() // ROW + 1).tolist()
        kept = []
        while at < len(steps):
            kept.append(at)
            at += steps[at]
        at -= len(steps)
        if kept:
            yield batch.take(pa.array(kept))
