"""DuckDB over the same Parquet tables, registered as views under their names."""

from __future__ import annotations

import os

import duckdb

TABLES = ("posts", "post_lines", "post_updates", "text_lines", "documents", "orders", "lineitem")


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def query(base_dir: str, sql: str) -> list[tuple]:
    con = connect(base_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
