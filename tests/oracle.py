"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["posts", "topic_messages", "legacy_posts", "feed_notices", "post_labels", "lexicon", "track_phrases"]
SQL_DIR = Path(__file__).resolve().parent.parent / "postflow" / "plans" / "sql"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A half-hour zone: the SQL statements must not depend on the session time zone.
    con.execute("SET TimeZone='Asia/Kolkata'")
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


class Approx(float):
    """A float that equals another within a relative tolerance (summation order differs)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0

    def __lt__(self, other):
        return float(self) < float(other) and not self == other


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    rows = df.collect()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only {only_a}\nsql-only {only_b}"
