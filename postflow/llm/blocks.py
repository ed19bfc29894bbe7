"""Split the rows of a group into blocks, so that all its pairs can be compared in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: list[str], by: Column, size: int) -> DataFrame:
    """``rows`` once for each pair of blocks that they take part in, with columns ``low``, ``high`` and ``block``.

    A group of n rows has n / ``size`` blocks, dealt by the hash of ``by``.  The rows that share a group, ``low``
    and ``high`` hold two blocks (one, where these are equal); every pair of a group's rows meets in one such set.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    rows = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(by), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other", "blocks")
