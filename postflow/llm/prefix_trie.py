"""The tree of shared beginnings of conversations.

Every node is a distinct sequence of first turns.  Turns are dealt into blocks of
fixed length, and conversations are grouped by the digests of their first blocks,
one block after the other.  All conversations of a group share every turn of its
block.  So only where the groups after one common beginning differ are single
turns compared, one row for each group instead of one for each conversation.

Sums over the part of the tree below a node need no walk over the tree: every
conversation adds its own share to each node on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import run_dir

BLOCK = 4


def _xor(one: str, two: str) -> Column:
    return F.struct(F.col(f"{one}.a").bitwiseXOR(F.col(f"{two}.a")).alias("a"), F.col(f"{one}.b").bitwiseXOR(F.col(f"{two}.b")).alias("b"))


def _after(start: Column, turns: Column, k: str) -> Column:
    """Half ``k`` of the digest ``start`` after some turns more."""
    return F.aggregate(turns, start[k], lambda digest, t: digest.bitwiseXOR(t[k])).alias(k)


def _sum(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t.chars)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node where each conversation ends, as ``(node, conv_id)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty.  Turns are in order of
    ``turn``, null first; equal ones are in an order that only depends on their role and text.  ``conversations`` may name
    conversations without turns in column ``conv_id``; they end at the root.  Without any conversation there are no nodes.

    Nodes: ``node`` (a digest), ``conv_id`` (the smallest conversation that begins with these turns), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (how many begin so), ``n_children``, ``n_leaves`` (nodes without
    children below or at this one) and ``saved_chars``: the characters that need not be stored or read again below this
    node's parent, as turns that several conversations share are kept once.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation-trie")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    rows = rows.withColumn("place", F.row_number().over(order)).drop("turn")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    rows = rows.unionByName(ids.distinct().select("conv_id", zero.alias("x"), zero.alias("y"), zero.alias("chars"), F.lit(0).alias("place")))
    one = F.struct("place", F.xxhash64("place", "x", "y").alias("a"), F.xxhash64("y", "x", "place").alias("b"), "chars")

    # Each conversation's blocks, with digests of all turns before and after.
    blocks = rows.select("conv_id", F.floor(F.col("place") / block).cast("int").alias("nth"), one.alias("turn")).groupBy("conv_id", "nth")
    blocks = blocks.agg(F.array_sort(F.collect_list("turn")).alias("turns"), F.struct(F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b")).alias("own"))
    along = Window.partitionBy("conv_id").orderBy("nth")
    blocks = blocks.withColumn("end", F.struct(F.bit_xor("own.a").over(along).alias("a"), F.bit_xor("own.b").over(along).alias("b")))
    blocks = saved(blocks.withColumn("last", F.lead("nth").over(along).isNull()), "blocks")

    # Groups of conversations with the same turns up to the end of a block.  Groups with the same start are siblings.
    groups = blocks.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.first("own").alias("own"), F.first("turns").alias("turns"))
    groups = groups.withColumn("start", _xor("end", "own"))
    siblings = groups.groupBy("start").agg((F.count("*") > 1).alias("apart"))
    groups = saved(groups.join(siblings, "start").drop("own"), "groups")

    def steps(rows: DataFrame, *more: str) -> DataFrame:
        """One row for each turn of each group's block."""
        rows = rows.select("end", "start", "apart", "n", "least", "turns", *more, F.posexplode("turns").alias("i", "turn"))
        before = F.slice("turns", 1, F.col("i"))
        rows = rows.withColumn("parent", F.struct(_after(F.col("start"), before, "a"), _after(F.col("start"), before, "b")))
        return rows.withColumn("node", _xor("parent", "turn")).withColumn("depth", F.col("turn.place"))

    def refined(rows: DataFrame, **sums: Column) -> DataFrame:
        """One row for each node.  Only nodes in blocks whose groups differ need to be brought together."""
        alone = rows.where("not apart").select("node", *(F.expr(name).alias(name) for name in sums))
        return alone.unionByName(rows.where("apart").groupBy("node").agg(*(x.alias(name) for name, x in sums.items())))

    tree = steps(groups)
    nodes = refined(tree, n=F.sum("n"), least=F.min("least"), depth=F.first("depth"), parent=F.first("parent"))
    nodes = saved(nodes, "nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")

    # A group's smallest conversation keeps the turns of the nodes that it is the smallest of, and all others share theirs.
    kept = tree.where("apart").select("end", "node", "least", "depth").join(nodes.select("node", F.col("least").alias("first")), "node")
    kept = kept.where(F.col("least").eqNullSafe(F.col("first"))).groupBy("end").agg(F.min("depth").alias("kept_from"))
    groups = groups.join(kept, "end", "left").withColumn("kept_from", F.when(F.col("apart"), F.col("kept_from")).otherwise(F.element_at("turns", 1).place))
    groups = saved(groups, "kept")

    # What each conversation shares after each of its blocks, and whether it stands for a leaf.
    mine = F.filter("turns", lambda t: F.col("kept_from").isNull() | (t.place < F.col("kept_from")))
    stands = groups.select("end", "least", _sum(mine).alias("shared_least"), _sum(F.col("turns")).alias("shared"))
    tips = nodes.join(children, "node", "left_anti").select(F.col("node").alias("end"), F.col("least").alias("tip"), F.lit(1).alias("is_tip"))
    ways = blocks.select("conv_id", "nth", "end", "last").join(stands, "end")
    shared = F.when(F.col("conv_id").eqNullSafe(F.col("least")), F.col("shared_least")).otherwise(F.col("shared"))
    ways = ways.select("conv_id", "nth", "end", "last", shared.alias("shared")).join(tips, "end", "left")
    tip = F.col("last") & F.col("is_tip").isNotNull() & F.col("conv_id").eqNullSafe(F.col("tip"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("nth"))
    ways = ways.select(
        "end", F.coalesce(F.sum("shared").over(later.rowsBetween(Window.unboundedPreceding, -1)), zero).alias("later"),
        F.max(tip.cast("long")).over(later).alias("tips"),
    )
    ways = ways.groupBy("end").agg(F.sum("later").alias("later"), F.sum("tips").alias("tips"))

    rest = F.slice("turns", F.col("i") + 1, F.size("turns"))
    mine = F.filter(rest, lambda t: F.col("kept_from").isNull() | (t.place < F.col("kept_from")))
    below = steps(groups.join(ways, "end"), "kept_from", "later", "tips")
    below = below.withColumn("saved_chars", F.col("later") + (F.col("n") - 1) * _sum(rest) + _sum(mine)).withColumnRenamed("tips", "n_leaves")
    below = refined(below, saved_chars=F.sum("saved_chars"), n_leaves=F.sum("n_leaves"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(below, "node").join(parents, "parent", "left")
    nodes = nodes.select(
        "node", F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_chars",
    )
    return nodes, blocks.where("last").select(F.col("end").alias("node"), "conv_id")
