"""Count the tokens of documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.encoding import encoder, read_model, text_slices, tokenizer_path
from postflow.session import table_path


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``, by the tokenizer in the file ``model_path``.

    No begin, end or padding tokens are counted, and nothing is cut off.  A null text has no bytes and no tokens.
    """
    model = read_model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            tokens = encoder(model).counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text")).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary, and whether a window of 4096 is too short for it."""
    return token_counts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path("piece_bpe_32k.model"))
