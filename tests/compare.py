"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("status_readings", "status_snapshots", "station_info", "elevation_points", "documents")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v, places: int):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        r = round(v, places)
        return f"{0.0 if r == 0 else r:.{places}f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_canon(x, places) for x in v) + "]"
    if hasattr(v, "tolist"):
        return _canon(v.tolist(), places)
    return str(v)


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_canon(v, places) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_canon(v, places) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str, places: int = 6) -> None:
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
