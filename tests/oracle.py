"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["taxi_demand", "car_listings", "scoring_requests", "forest_nodes"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    return v


def normalized(rows) -> list[str]:
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_matches(df, folder: str, sql: str):
    got = normalized(df.collect())
    want = normalized(duckdb_rows(folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    missing = sorted(set(want) - set(got))[:3]
    extra = sorted(set(got) - set(want))[:3]
    assert got == want, f"missing {missing} extra {extra}"
