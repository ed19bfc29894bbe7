"""An update-mode result table kept as a changelog of micro-batch updates.

File sinks only append, so an update-mode aggregation writes each micro-batch's
changed rows under ``batch_id=<n>``; a replayed batch whose folder is already
committed is skipped, which keeps the table exact after a restart.  Readers take, per key, the row
of the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import folder_exists


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing one batch's updates exactly once.

    A batch replayed after a restart finds its folder already committed and is
    skipped, so the log never holds a batch twice and no file is rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        if not folder_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            batch.write.mode("append").parquet(folder)

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Current table: for every key, its row from the latest batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.option("basePath", path).parquet(f"{path}/batch_id=*")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col("__v")[c].alias(c) for c in values])
