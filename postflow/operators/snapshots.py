"""Post snapshots: the feed re-delivers posts, and later snapshots carry higher counts.

``latest_rows`` reduces the feed to one row per post id.  It is a hash
aggregation on the id with map-side combining, so no id's rows are ever held
together in memory and hot accounts do not skew it (the key is the post id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.schema import POST_COLUMNS


def snapshot_order() -> F.Column:
    """Latest ``received_at`` wins; ties go to the larger ``retweet_count``."""
    return F.struct(F.col("received_at"), F.col("retweet_count"))


def latest_rows(posts: DataFrame, columns: list[str] | None = None, id_col: str = "id") -> DataFrame:
    """One row per post id: its latest snapshot, restricted to ``columns`` (default all)."""
    cols = [c for c in (columns or POST_COLUMNS) if c != id_col]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), snapshot_order()).alias("__r")
    out = posts.groupBy(id_col).agg(best)
    return out.select(F.col(id_col), *[F.col("__r")[c].alias(c) for c in cols])


def deleted_ids(notices: DataFrame) -> DataFrame:
    """Distinct post ids named by deletion notices."""
    return (
        notices.filter((F.col("notice_type") == "deletion") & F.col("status_id").isNotNull())
        .select(F.col("status_id").alias("id"))
        .distinct()
    )


def apply_deletions(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Every posts row whose id no deletion notice names, unchanged, repeats included."""
    return posts.join(deleted_ids(notices), "id", "left_anti")


def apply_geo_scrub(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Set ``user.location`` to NULL on rows covered by a location-scrub notice.

    A notice covers a user's posts with id up to ``up_to_status_id``.  Notices
    are reduced to the largest bound per user before the join, so the join
    side has one row per scrubbed user and each post row matches at most once.
    """
    bounds = (
        notices.filter(
            (F.col("notice_type") == "scrub_geo") & F.col("user_id").isNotNull() & F.col("up_to_status_id").isNotNull()
        )
        .groupBy(F.col("user_id").alias("__uid"))
        .agg(F.max("up_to_status_id").alias("__upto"))
    )
    joined = posts.join(bounds, F.col("user.id") == F.col("__uid"), "left")
    covered = F.col("user").isNotNull() & F.col("__upto").isNotNull() & (F.col("__upto") >= F.col("id"))
    scrubbed = F.col("user").withField("location", F.lit(None).cast("string"))
    return joined.select(*[
        (F.when(covered, scrubbed).otherwise(F.col("user")).alias("user") if c == "user" else F.col(c))
        for c in posts.columns
    ])
