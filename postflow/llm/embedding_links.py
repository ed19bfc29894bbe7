"""Link embeddings of the same label whose cosine is at least a given value.

Vectors are scaled to length 1 and turned so that their dimensions stand in
order of variance (principal components).  Two vectors that far apart in the
first dimension cannot be similar, so a vector is compared only with those of
its own and the neighbouring ranges of that dimension.  These are compared in
tiles: the products of the leading dimensions are added up first, the rest can
add no more than the product of what is left of the two lengths, and a pair is
given up as soon as that cannot reach the threshold.  The cosines of the pairs
that remain are computed in full from the vectors as given.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.blocks import block_pairs
from postflow.operators.graph import connected_components
from postflow.session import run_dir, table_path

TILE = 1024
STEPS = (8, 24)  # leading dimensions after which pairs are given up


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of all vectors, scaled to length 1, in order of variance; shorter vectors count as filled up with zeros."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _unit(_matrix(batch.column("vector"), size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int64()), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    for at, value in sums:
        total[at] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return _in_range(out)


def _in_range(rows: np.ndarray) -> np.ndarray:
    """Rows times a power of two each, so that their squares neither overflow nor vanish."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def close_pairs(one: np.ndarray, two: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sets of turned unit vectors whose product may reach ``cosine``."""
    slack = cosine - 1e-6
    left, right = np.zeros(0, int), np.zeros(0, int)
    done = 0
    for stop in (*STEPS, one.shape[1]):
        stop = min(stop, one.shape[1])
        rest_1, rest_2 = (np.sqrt(np.maximum(0, 1 - (x[:, :stop] ** 2).sum(axis=1))) for x in (one, two))
        if not done:
            sums = one[:, :stop] @ two[:, :stop].T
            left, right = np.nonzero(sums + np.outer(rest_1, rest_2) >= slack)
            sums = sums[left, right]
        elif stop > done:
            kept = []
            for at in range(0, len(left), 1 << 18):
                part = slice(at, at + (1 << 18))
                sums[part] += np.einsum("ij,ij->i", one[left[part], done:stop], two[right[part], done:stop])
                kept.append(sums[part] + rest_1[left[part]] * rest_2[right[part]] >= slack)
            if kept:
                keep = np.concatenate(kept)
                left, right, sums = left[keep], right[keep], sums[keep]
        done = stop
    return left, right


def _compare(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        near, far = rows["near"].iloc[0], rows["far"].iloc[0]
        if near == far:
            one, two = rows[rows.block == low], rows[rows.block == high]
        else:  # a range and the next one
            one, two = rows[rows.cell == near], rows[rows.cell == far]
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": [], "n_a": []})
        turned = [np.stack(x.turned.to_numpy()) for x in (one, two)]
        given = [_in_range(np.stack(x.vector.to_numpy()).astype(np.float64)) for x in (one, two)]
        left, right = close_pairs(*turned, cosine)
        if near == far and low == high:
            once = left < right
        else:
            once = (one.block.to_numpy()[left] != two.block.to_numpy()[right]) == (low != high)
        left, right = left[once], right[once]
        length = [np.sqrt((x * x).sum(axis=1)) for x in given]
        keep = [np.zeros(0, bool)]
        for at in range(0, len(left), 1 << 18):
            i, j = left[at : at + (1 << 18)], right[at : at + (1 << 18)]
            keep.append(np.einsum("ij,ij->i", given[0][i], given[1][j]) / (length[0][i] * length[1][j]) >= cosine)
        keep = np.concatenate(keep)
        left, right = left[keep], right[keep]
        return _tile_links(one, two, left, right)

    return run


def _tile_links(one: pd.DataFrame, two: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links of a tile: how many each vector has, and as edges only enough to keep linked vectors connected."""
    counts = [np.bincount(i, y.copies.to_numpy()[j], len(x)) for x, y, i, j in ((one, two, left, right), (two, one, right, left))]
    names = np.concatenate([one.node.to_numpy(), two.node.to_numpy()])
    parent = np.arange(len(names))
    i, j = left, right + len(one)
    while len(i):  # the smallest place in each connected group, by hooking and jumping
        np.minimum.at(parent, np.maximum(parent[i], parent[j]), np.minimum(parent[i], parent[j]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        apart = parent[i] != parent[j]
        i, j = i[apart], j[apart]
    ends = (pd.Series(x, dtype=object) for x in (names, names[parent]))
    out = pd.DataFrame(dict(zip("ab", ends, strict=True)) | {"n_a": np.concatenate(counts).astype(np.int64)})
    return out[(out.n_a > 0) | (out.a != out.b)]


def embedding_links(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and its connected group.

    Two rows are linked if their labels are equal and not null, their vectors have the same number of dimensions, and
    the cosine in double precision is at least ``cosine``.  Vectors that are null, empty, zero or have a null or
    non-finite component are linked with nothing.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id reachable over links, and ``kept`` marks the row of that id.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "embedding-links")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Equal vectors of a label are compared once and counted with their number.
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    value = F.transform("vector", lambda x: x.cast("double"))
    most = F.array_max(F.transform(value, F.abs))
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & whole & (most > 0), F.lit(False))
    digest = F.unhex(F.md5(F.concat_ws(",", F.col("label").cast("string"), F.to_json("vector"))))
    rows = saved(rows.withColumn("node", F.when(usable, digest)), "rows")
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = saved(nodes, "nodes")

    axes = principal_axes(nodes)
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _unit(_matrix(batch.column("vector"), len(axes))) @ axes
            cell = pa.array(np.floor(turned[:, 0] / reach).astype(np.int64))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(axes))
            keep = [batch.column(k) for k in ("node", "label", "vector", "copies")]
            yield pa.RecordBatch.from_arrays([*keep, pa.ListArray.from_arrays(ends, pa.array(turned.ravel())), cell], ["node", "label", "vector", "copies", "turned", "cell"])

    kinds = dict(nodes.dtypes)
    turned = nodes.mapInArrow(
        turn, f"node binary, label {kinds['label']}, vector {kinds['vector']}, copies long, turned array<double>, cell long"
    )
    # Each range meets itself and the next one.
    turned = turned.withColumn("size", F.size("vector")).withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    turned = turned.withColumns({"near": F.least("cell", F.col("cell") + F.col("shift")), "far": F.greatest("cell", F.col("cell") + F.col("shift"))}).drop("shift")
    tiles = block_pairs(turned, ["label", "size", "near", "far"], F.col("node"), TILE)
    found = tiles.groupBy("label", "size", "near", "far", "low", "high").applyInPandas(_compare(cosine), "a binary, b binary, n_a long")
    found = saved(found, "found")
    counts = found.groupBy("a").agg(F.sum("n_a").alias("n")).withColumnRenamed("a", "node")
    groups = connected_components(found.where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")))

    copies = nodes.select("node", "copies")
    named = rows.select("vec_id", "node").join(copies, "node", "left").join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = named.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    named = named.join(first, "component", "left").withColumn("component_id", F.coalesce("first", "vec_id"))
    links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))
    return named.select("vec_id", links.cast("long").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label, at a cosine of 0.98."""
    return embedding_links(spark.read.parquet(table_path(data_dir, "embeddings")))
