"""Session-level helpers: the shared work folder, and table paths.

Jobs that must cut lineage or keep state write into the folder named by the
cluster's ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a private folder is created and registered as the checkpoint folder; on a
    cluster an unset value is an error, since a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="postflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/postflow/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The path by which a stream reads a table, be it one file or a folder of files.

    A stream takes a single file only through a pattern, so the name stands in braces.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` to the checkpoint folder and return a DataFrame reading it back.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the files.  The result
    survives lost executors and has no lineage before the checkpoint.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` once, in as few files as its size asks for, and read it from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its source has fewer splits.

    A large table already scans in many more splits than there are cores, and
    is returned unchanged (no shuffle).  A small file, or one written as a
    single row group, would otherwise leave all text work to one task.
    Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
