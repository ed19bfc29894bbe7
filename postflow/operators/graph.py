"""Iterative graph algorithms on edge DataFrames: components, PageRank, label propagation.

Each iteration is a join of the edge list with the current node values and a
grouped aggregate.  Node values are saved with a reliable checkpoint every few
iterations, which cuts the lineage (a lost executor recomputes at most a few
iterations) and keeps plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import reliable_checkpoint


def undirected(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Both directions of each ``(src, dst[, weight])`` edge."""
    cols = ["src", "dst"] + ([weight] if weight else [])
    fwd = edges.select(*cols)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *([weight] if weight else []))
    return fwd.unionByName(back)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable from it.

    Every node hooks onto its smallest neighbour, chains of hooks are shortened
    by pointer jumping, and the edges are then contracted to the roots.  This
    repeats until no edge joins two roots, so the number of steps grows with
    the logarithm of a chain's length, and the result is always complete.
    """
    labels = reliable_checkpoint(undirected(edges).select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node")))
    links = edges.select("src", "dst")
    while True:
        links = reliable_checkpoint(undirected(links).where("src <> dst").distinct())
        if links.isEmpty():
            return labels
        roots = links.groupBy("src").agg(F.min("dst").alias("low")).select(F.col("src").alias("node"), F.least("src", "low").alias("root"))
        jumps = 1
        while jumps:
            roots = reliable_checkpoint(roots)
            up = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            ahead = roots.join(up, "root").select("node", "root", "above")
            jumps = ahead.where("above <> root").count()
            roots = ahead.select("node", F.col("above").alias("root")) if jumps else roots
        to = roots.withColumnRenamed("node", "component")
        labels = reliable_checkpoint(
            labels.join(to, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        )
        for end in ("src", "dst"):
            links = links.join(roots.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iterations: int = 300,
    block: int = 5,
) -> DataFrame:
    """Weighted PageRank over undirected weighted edges ``(src, dst, weight)``; ranks sum to 1.

    A node spreads its rank over its links in proportion to their weights.
    Rounds run in blocks of ``block``: each block is one lazy plan, saved with
    a reliable checkpoint (cutting lineage), after which the largest relative
    change of any rank over the block is compared with ``tol``.  With damping
    0.85 the remaining error is then at most about 1.5 x ``tol``.
    """
    # Saved once: the edge list is read by both link directions, the degrees and the transitions.
    edges = reliable_checkpoint(edges.select("src", "dst", "weight"))
    adj = undirected(edges, "weight")
    out_w = adj.groupBy("src").agg(F.sum("weight").alias("__total"))
    trans = reliable_checkpoint(adj.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("__total")).alias("p")))
    stats = out_w.agg(F.count("*").alias("n"), F.sum("__total").alias("w")).first()
    if not stats["n"]:
        return out_w.select(F.col("src").alias("node"), F.lit(0.0).alias("rank"))
    n, total = stats["n"], float(stats["w"])
    base = (1.0 - damping) / n
    # Start from the undamped stationary vector (weighted degree share), close to the answer.
    ranks = reliable_checkpoint(out_w.select(
        F.col("src").alias("node"), (F.lit(base) + F.lit(damping) * F.col("__total") / F.lit(total)).alias("rank")
    ))
    done = 0
    while done < max_iterations:
        new = ranks
        for _ in range(min(block, max_iterations - done)):
            # Links are undirected, so every node receives from its neighbours: no outer join needed.
            new = trans.join(new, trans["src"] == new["node"]).groupBy(F.col("dst").alias("node")).agg(
                (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")
            )
            done += 1
        new = reliable_checkpoint(new)
        delta = new.join(ranks.withColumnRenamed("rank", "__old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank")).alias("d")
        ).first()["d"]
        ranks = new
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after {max_iterations} rounds")


def label_propagation(edges: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Weighted label propagation communities: ``(node, community)``.

    Each node starts in its own community and repeatedly adopts the community
    with the largest total link weight among its neighbours (ties to the
    smallest label).  Stops when no label changes or after ``max_iterations``.
    """
    edges = reliable_checkpoint(edges.select("src", "dst", "weight"))
    adj = reliable_checkpoint(undirected(edges, "weight"))
    labels = reliable_checkpoint(adj.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for _ in range(max_iterations):
        votes = (
            adj.join(labels, adj["src"] == labels["node"])
            .groupBy(F.col("dst").alias("node"), F.col("label"))
            .agg(F.sum("weight").alias("w"))
        )
        top = votes.groupBy("node").agg(F.max("w").alias("__w"))
        choice = votes.join(top, "node").where(F.col("w") == F.col("__w")).groupBy("node").agg(
            F.min("label").alias("label")
        )
        new = reliable_checkpoint(labels.select("node").join(choice, "node", "left").select(
            "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
        ))
        changed = new.join(labels.withColumnRenamed("label", "__old"), "node").where(F.col("label") != F.col("__old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("community"))


def settled_communities(edges: DataFrame) -> DataFrame:
    """Label propagation until nothing changes or labels swap to and fro: ``(node, community)``.

    In a round every node takes the label with the largest total weight among its neighbours' labels of the round
    before; ties go to the smallest.  Rounds end when all labels equal those of one or two rounds earlier; the
    community is the smaller of a node's last two labels.
    """
    links = reliable_checkpoint(undirected(edges, "weight"))
    labels = links.select(F.col("src").alias("node")).distinct().select("node", F.col("node").alias("label"), F.lit(None).cast("string").alias("before"))
    while True:
        labels = reliable_checkpoint(labels)
        votes = links.join(labels.select(F.col("node").alias("dst"), "label"), "dst").groupBy(F.col("src").alias("node"), "label").agg(F.sum("weight").alias("w"))
        heaviest = votes.join(votes.groupBy("node").agg(F.max("w").alias("w")), ["node", "w"])
        chosen = heaviest.groupBy("node").agg(F.min("label").alias("new"))
        after = reliable_checkpoint(labels.join(chosen, "node"))
        moved = after.agg(F.count_if(F.col("new") != F.col("label")).alias("last"), F.count_if(~F.col("new").eqNullSafe(F.col("before"))).alias("second")).first()
        if not moved["last"] or not moved["second"]:
            return after.select("node", F.least("new", "label").alias("community"))
        labels = after.select("node", F.col("new").alias("label"), F.col("label").alias("before"))
