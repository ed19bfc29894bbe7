"""Mix documents of several sources to target weights, by a hash threshold for each source.

Every document has a fixed hash.  A source's share is filled with the documents
whose hash lies below a threshold.  The threshold comes from sums of sizes by
hash bucket: the bucket in which the share runs out is found, and only its
documents are summed again by finer buckets.  No documents are sorted, a rerun takes
the same ones, and those of a smaller share are among those of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.session import run_dir, table_path

WEIGHTS = (3, 1, 2)
LEVELS, BITS = 3, 12


def _hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - LEVELS * BITS)


def _source(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets for ``sizes`` (``source``, ``source_size``).

    Sources in order of their code points, null last, take the weights in turn.  Together the targets are
    ``share`` of all sizes; none is above ``most`` times its source, and what is cut there goes to the others
    by weight.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", nth.alias("nth"), weight.cast("double").alias("weight"), (F.lit(most) * F.col("source_size")).alias("cap"))
    # In order of cap by weight, the first source that its part of the rest does not fill sets the level for all after it.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    everything = Window.partitionBy()
    rest = F.lit(share) * F.sum("source_size").over(everything) - (F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    parts = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", rest / parts).withColumn("place", F.row_number().over(by_fill))
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)["level"]
    return rows.withColumn("open", open_level).select("source", "source_size", F.least("cap", F.coalesce(F.col("open") * F.col("weight"), "cap")).alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and for each source what the mix takes of it.

    Of a source, every document is taken ``whole`` times, and once more if its hash is below ``threshold``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", _source(F.col("source")).alias("name"), words.alias("size"), _hash(F.col("doc_id")).alias("hash"))
    schema = sized.schema
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.schema(schema).parquet(f"{folder}/sizes")

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("name", _source(F.col("source"))).withColumn("whole", whole)
    targets = targets.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.schema(targets.schema).parquet(f"{folder}/targets")

    rows, left = sized.where("size > 0").select("name", "hash", "size"), targets.select("name", "left")
    for level in reversed(range(LEVELS)):
        sums = rows.groupBy("name", F.shiftright("hash", level * BITS).alias("bucket")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("name").orderBy("bucket")) - F.col("size")
        edge = sums.withColumn("before", before).join(left, "name").where("before <= left and left < before + size")
        edge = edge.select("name", "bucket", "size", (F.col("left") - F.col("before")).alias("left"))
        left = edge.select("name", "left")
        if level:
            rows = rows.join(edge.select("name", "bucket"), "name").where(F.shiftright("hash", level * BITS) == F.col("bucket")).drop("bucket")
    # The last bucket hardly ever has more than one document, which is taken if that comes nearer to the target.
    threshold = edge.select("name", (F.col("bucket") + (2 * F.col("left") >= F.col("size")).cast("long")).alias("threshold"))
    plan = targets.join(threshold, "name", "left").select("name", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    plan.write.parquet(f"{folder}/plan")
    return sized, spark.read.schema(plan.schema).parquet(f"{folder}/plan")


def _times() -> Column:
    return F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it is taken, which may be none.

    Rows without words are not taken.  Rows of equal doc_id in a source are taken equally often.
    """
    _, plan = mix_plan(docs)
    rows = docs.select(F.struct("*").alias("row")).where(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"name": _source(F.col("row.source")), "hash": _hash(F.col("row.doc_id"))}).join(plan, "name")
    return rows.select(F.explode(F.array_repeat("row", _times())).alias("row")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 3, 1, 2 takes."""
    sized, plan = mix_plan(spark.read.parquet(table_path(data_dir, "documents")))
    return sized.join(plan, "name").select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))
