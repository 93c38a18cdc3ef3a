"""Comparison helpers for tests."""

from __future__ import annotations

import os

import duckdb

TABLE_NAMES = ("users", "campaigns", "ads", "ad_events", "landed_files", "ad_changes", "removals", "campaign_remaps")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over a table folder, each table a view under its own name."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((value is None, str(value)) for value in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=_key)


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(got, key=_key) == sorted(expected, key=_key)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return duck(tables_dir).execute(sql).fetchall()
