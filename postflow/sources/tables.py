"""External catalog tables over file folders, written by column name.

Writes always match columns by name, never by position, so a table declared
with its columns in another order still receives each value in the column of
its own name.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postflow.schema import HASHTAG_TABLE_SCHEMA, STORED_SCHEMA
from postflow.session import run_dir


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    path: str,
    fmt: str = "parquet",
    partitioned_by: tuple[str, ...] = (),
    options: dict | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` an external table over ``path``."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt}{opts}{parts} LOCATION '{path}'"
    )


def table_posts(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Declare the enriched posts table (partitioned by post date) if absent."""
    declare_table(spark, name, STORED_SCHEMA, path, fmt, partitioned_by=("post_date",))


def table_hashtags(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> None:
    """Declare the hashtag table ``(post_hour int, hashtag string)`` if absent."""
    declare_table(spark, name, schema or HASHTAG_TABLE_SCHEMA, path, fmt)


def table_drop(spark: SparkSession, name: str) -> None:
    """Drop a table's catalog entry; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table, optionally only some columns (names are case-insensitive)."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def by_name(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Reorder ``df`` to the table's column order, matching by name."""
    target = spark.table(name).columns
    lookup = {c.lower(): c for c in df.columns}
    missing = [c for c in target if c.lower() not in lookup]
    if missing:
        raise ValueError(f"columns {missing} of table {name} are missing from the input")
    return df.select(*[df[lookup[c.lower()]].alias(c) for c in target])


def table_append(df: DataFrame, name: str) -> None:
    """Append rows to a table, each value in the column of its own name."""
    by_name(df, df.sparkSession, name).write.insertInto(name, overwrite=False)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def table_format(spark: SparkSession, name: str) -> str:
    """The file format of a catalog table, such as ``parquet`` or ``csv``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").collect()
    return rows[0]["data_type"]


def table_overwrite(df: DataFrame, name: str) -> None:
    """Replace a table's rows, matching columns by name, without deleting any file.

    The rows are written to a new version folder beside the current one and
    the table is pointed at it: readers of the table see the old rows or the
    new ones, and the old files stay for readers still scanning them.
    """
    spark = df.sparkSession
    rows = by_name(df, spark, name)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    first = re.sub(r"-v[0-9a-f]{12}$", "", table_location(spark, name).rstrip("/"))
    target = f"{first}-v{uuid.uuid4().hex[:12]}"
    writer = rows.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.format(table_format(spark, name)).save(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    if parts:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the rows of table ``name``, which is made in the shared folder if absent, and read it back."""
    declare_table(df.sparkSession, name, df.schema, run_dir(df.sparkSession, name))
    table_overwrite(df, name)
    return df.sparkSession.table(name)


def bucket_count(spark: SparkSession, name: str) -> int | None:
    """Into how many buckets a catalog table is laid out, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"]) if rows else None


def replace_keyed_table(df: DataFrame, name: str, key: str, buckets: int = 64) -> DataFrame:
    """Write ``df`` as the rows of table ``name``, laid out for joins and lookups by ``key``, and read it back.

    The key's hash deals the rows to ``buckets`` files, sorted by key and with a Bloom filter on it.  So tables with the
    same number of buckets are joined on their keys without a shuffle, and a lookup reads only the files and row groups
    that may hold its keys.  A rerun writes a new folder and points the table at it: readers see the old rows or the
    new ones, and no file is deleted.  A table keeps the number of buckets that it was made with.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and bucket_count(spark, name) != buckets:
        raise ValueError(f"table {name} is not laid out in {buckets} buckets")
    path, written = run_dir(spark, name), f"{name}_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("path", path).saveAsTable(written)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(df.schema)}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    table_drop(spark, written)
    spark.catalog.refreshTable(name)
    return spark.table(name)
