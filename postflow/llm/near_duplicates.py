"""Group documents whose sets of word shingles are nearly equal.

A document's signature has 24 symbols of 16 bits, one for each of 24 minimum
hashes.  Two sets with Jaccard similarity s agree in a symbol with probability
s.  The signature is split into 6 chunks of 4 symbols.  If two signatures
differ in at most 11 symbols, some chunk has at most one difference, and then
the two share a key made of that chunk without one of its symbols.  All keys
with one symbol left out are stored, so no pair within that distance is missed;
at similarity 0.8 a pair goes unseen about once in 30,000 times.

Within a key, all documents are first compared with one of them.  Only where
that leaves more than one connected group are the others compared as well, each
with those that share such a key with it or are placed beside them.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.words import BLOCK, mixed, row_slices, seeds, shingle_sets, utf8
from postflow.operators.graph import connected_components
from postflow.session import run_dir, table_path

SYMBOLS, CHUNK = 24, 4
MEMBERS = 500  # documents compared with one other in a task
PAIR_BLOCK = 1000
FILTER_BITS = 1 << 25


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit symbols for each non-empty set of hashes."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for k, (a, b) in enumerate(zip(seeds(SYMBOLS, 21), seeds(SYMBOLS, 22), strict=True)):
        out[:, k] = mixed(np.minimum.reduceat((values ^ b) * a, first)) >> np.uint64(48)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature, its chunks with one symbol left out, as 64-bit keys."""
    keys = []
    for chunk in range(0, SYMBOLS, CHUNK):
        for out in range(chunk, chunk + CHUNK):
            key = np.full(len(signature), out, np.uint64)
            for k in range(chunk, chunk + CHUNK):
                if k != out:
                    key = key << np.uint64(16) | signature[:, k]
            keys.append(mixed(key))
    return np.stack(keys, axis=1).view(np.int64)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            for low, high in row_slices(offsets, BLOCK):
                part = batch.slice(low, high - low)
                sets = list(shingle_sets(part.column("text"), width))
                size = np.array([len(x) for x in sets])
                full = np.flatnonzero(size)
                names = np.full(len(sets), None, object)
                keys = [[]] * len(sets)
                if len(full):
                    for i, k in zip(full.tolist(), chunk_keys(signatures([sets[i] for i in full])), strict=True):
                        names[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                        keys[i] = k
                columns = [part.column(k) for k in ("doc_id", "key_1", "key_2")]
                made = [pa.array(size, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, *made], ["doc_id", "key_1", "key_2", "n_shingles", "set_id", "keys"])

    return run


def _confirm(width: int, percent: int):
    """Links of each set to the member sets that follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center, base = None, None
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            for low, high in row_slices(offsets, BLOCK):
                part = batch.slice(low, high - low)
                src, dst = [], []
                for a, b, one in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), shingle_sets(part.column("text"), width), strict=True):
                    if b is None:
                        center, base = a, one
                        continue
                    assert a == center
                    least, most = sorted((len(one), len(base)))
                    if 100 * least < percent * most:
                        continue
                    both = np.concatenate([base, one])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (least + most - common):
                        src.append(a)
                        dst.append(b)
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])

    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two different sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0) :]
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out


def _link_groups(width: int, percent: int):
    """Links that join connected groups among the documents of two places."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["component"].nunique() == 1:
            return pd.DataFrame({"src": [], "dst": []}, dtype=object)
        sets = list(shingle_sets(pa.array(rows["text"].tolist(), pa.string()), width))
        size = np.array([len(x) for x in sets])
        common = common_shingles(sets)
        linked = 100 * common >= percent * (size[:, None] + size - common)
        group, links = np.unique(rows["component"].to_numpy(), return_inverse=True)[1], []
        for i, j in zip(*np.nonzero(np.triu(linked & (group[:, None] != group), 1)), strict=True):
            if group[i] != group[j]:
                links.append((rows["set_id"].iloc[i], rows["set_id"].iloc[j]))
                group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["src", "dst"])

    return run


def _with_key_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key_1`` is in ``wanted``, and some others, without a shuffle of ``rows``.

    ``wanted`` becomes a bitmap of ``FILTER_BITS`` bits, however many keys it has.
    """
    place = F.pmod("key_1", F.lit(FILTER_BITS))
    word, bit = (place / 64).cast("int"), F.expr(f"shiftleft(1L, cast(pmod(key_1, {FILTER_BITS}) % 64 as int))")
    bitmap = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    rows = rows.withColumn("word", word).withColumn("bit", bit)
    return rows.join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).drop("word", "bit", "bits")


def compared_groups(keys: DataFrame) -> DataFrame:
    """The sets that share keys, in groups that a task can compare: ``low``, ``high``, ``set_id`` and ``component``.

    ``keys`` has a row for each ``key`` of each ``set_id``.  A set's place is the most frequent of its keys, or a part of
    it with about ``PAIR_BLOCK`` sets.  Two sets with a common key meet in the group of their two places (``low`` and
    ``high``), which has only those sets of a place that share a key with the other place.
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("n"))
    most = keys.join(sizes, "key").groupBy("set_id").agg(F.max(F.struct("n", "key"))["key"].alias("most"))
    parts = most.groupBy("most").agg(F.ceil(F.count("*") / PAIR_BLOCK).alias("parts"))
    places = most.join(parts, "most").select("set_id", F.xxhash64("most", F.pmod(F.xxhash64("set_id"), "parts")).alias("place"))
    placed = keys.join(places, "set_id").select("key", "set_id", "component", "place")
    others = placed.select("key", F.col("place").alias("other")).distinct()
    ends = F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")
    return placed.join(others, "key").select(*ends, "set_id", "component").distinct()


def _groups(keyed: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketch of every row, and the group of every set of shingles that is linked with another."""
    spark, folder = keyed.sparkSession, run_dir(keyed.sparkSession, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    schema = f"doc_id {dict(keyed.dtypes)['doc_id']}, key_1 long, key_2 long, n_shingles long, set_id binary, keys array<long>"
    sketch = saved(keyed.select("doc_id", "key_1", "key_2", "text").mapInArrow(_sketch(width), schema), "sketch")
    keys = sketch.where("n_shingles > 0").groupBy("set_id").agg(F.first("keys").alias("keys")).select("set_id", F.explode(F.array_distinct("keys")).alias("key"))
    centers = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("key", "a")
    members = saved(keys.join(centers, "key"), "members")

    one = sketch.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
    one = one.agg(F.min(F.struct("key_1", "key_2")).alias("k"))
    one = saved(one.select("set_id", "k.*"), "sets")
    copies = _with_key_among(keyed.select("key_1", "key_2", "text"), one).join(one, ["key_1", "key_2"]).groupBy("set_id").agg(F.first("text").alias("text"))
    texts = saved(copies, "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("a", "b").distinct()
        blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"))
        right = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), "blocks").cast("int").alias("block"), "b")
        right = right.join(texts.withColumnRenamed("set_id", "b"), "b").select("a", "block", "b", "text")
        left = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        left = left.join(texts.withColumnRenamed("set_id", "a"), "a").select("a", "block", F.lit(None).cast("binary").alias("b"), "text")
        rows = left.unionByName(right).repartition("a", "block").sortWithinPartitions("a", "block", F.col("b").asc_nulls_first())
        return rows.mapInArrow(_confirm(width, percent), "src binary, dst binary")

    links = saved(confirmed(members.where("set_id <> a").select("a", F.col("set_id").alias("b"))), "links")
    groups = connected_components(links)

    component = F.coalesce("component", "set_id").alias("component")
    labelled = saved(members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("key", "a", "set_id", component), "labelled")
    apart = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    apart = saved(labelled.join(apart.where("x <> y and n > 2").select("key"), "key", "left_semi"), "apart")
    if apart.isEmpty():
        return sketch, groups
    near = compared_groups(apart).join(texts, "set_id").groupBy("low", "high")
    more = saved(near.applyInPandas(_link_groups(width, percent), "src binary, dst binary"), "more")
    return sketch, connected_components(links.unionByName(more))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return docs.select(F.struct("*").alias("row")).select(
        "row", "row.doc_id", text.alias("text"), F.xxhash64(text).alias("key_1"), F.xxhash64(F.lit(1), text).alias("key_2")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than white space, A-Z read as a-z; a document's set holds its distinct runs
    of ``width`` words, or its whole sequence if that is shorter.  Documents are linked when 100 * common shingles
    >= ``percent`` * all shingles of the two.  ``component_id`` is the smallest doc_id reachable over links, and
    ``kept`` marks the document of that id.  A document without words (or with a null text) is linked with nothing.
    """
    return _assigned(*_groups(_keyed(docs), width, percent)).select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def _assigned(sketch: DataFrame, groups: DataFrame) -> DataFrame:
    rows = sketch.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").drop("keys")
    rows = rows.withColumn("component", F.coalesce("component", "set_id"))
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").withColumn("component_id", F.coalesce("first", "doc_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without words all stay.  Where several rows of a group have the smallest doc_id, one of them stays.
    """
    keyed = _keyed(docs)
    rows = _assigned(*_groups(keyed, width, percent)).where("n_shingles > 0")
    best = rows.groupBy("component").agg(F.min(F.struct("doc_id", "key_1", "key_2")).alias("best")).select("best.*")
    same = [keyed[k].eqNullSafe(best[k]) for k in ("doc_id", "key_1", "key_2")]
    kept = keyed.join(best, same, "left_semi").dropDuplicates(["doc_id", "key_1", "key_2"])
    wordless = docs.where(F.coalesce(F.trim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit("")) == "")
    return kept.select("row.*").unionByName(wordless)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=4)
