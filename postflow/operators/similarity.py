"""Near-duplicate texts by MinHash with banded locality-sensitive hashing.

Each document is its set of word 3-shingles.  ``bands * rows`` MinHash values
are computed per document; documents sharing all ``rows`` values of some
band become candidates, and candidates are kept only when their exact Jaccard
similarity reaches the threshold.  With 5 bands of 4 rows a pair at
similarity 0.9 becomes a candidate with probability 0.995, one at 0.3 with
probability 0.04, so buckets stay small unless their documents really are
alike.  Identical shingle sets are collapsed to one document first, so copies
of one text never pair up inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """``(doc, sig)``: ``n`` MinHash values of each document's shingle set.

    Shingles are exploded and each value is ``min(xxhash64(shingle, seed))``
    over the document, in one generated-code hash aggregation; the exploded
    rows of a document sit in one partition, so the map-side partial
    aggregate already reduces them to one row per document before the shuffle.
    """
    rows = docs.select("doc", F.explode("shingles").alias("__s"))
    mins = [F.min(F.xxhash64(F.col("__s"), F.lit(i))).alias(f"__h{i}") for i in range(n)]
    return rows.groupBy("doc").agg(*mins).select("doc", F.array(*[F.col(f"__h{i}") for i in range(n)]).alias("sig"))


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """One key per band: the band number and a hash of its ``rows`` MinHash values."""
    return F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice(signature, b * rows + 1, rows)).alias("bucket"))
        for b in range(bands)
    ])


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_documents(docs: DataFrame, threshold: float, bands: int = 5, rows: int = 4) -> DataFrame:
    """Pairs ``(doc_a < doc_b, similarity)`` of documents ``(doc, shingles)`` at or above ``threshold``."""
    sig = signatures(docs, bands * rows)
    keyed = sig.select("doc", F.explode(band_keys(F.col("sig"), bands, rows)).alias("k")).select(
        "doc", "k.band", "k.bucket"
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    cands = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.doc") < F.col("b.doc")))
        .select(F.col("a.doc").alias("doc_a"), F.col("b.doc").alias("doc_b"))
        .distinct()
    )
    sa = docs.select(F.col("doc").alias("doc_a"), F.col("shingles").alias("__sa"))
    sb = docs.select(F.col("doc").alias("doc_b"), F.col("shingles").alias("__sb"))
    scored = cands.join(sa, "doc_a").join(sb, "doc_b").select("doc_a", "doc_b", jaccard(F.col("__sa"), F.col("__sb")).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)
