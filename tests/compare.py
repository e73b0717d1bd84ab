"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("ratings", "movies", "tags", "csv_lines")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads = 1")  # parallel scans of dictionary columns fail inside DuckDB now and then
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normalise_table(table: pa.Table) -> list[tuple]:
    columns = []
    for col in table.columns:
        if pa.types.is_date(col.type):
            col = col.cast(pa.int32())
        columns.append(col.to_pylist())
    rows = []
    for values in zip(*columns, strict=True) if columns else []:
        rows.append(tuple(_value(v) for v in values))
    return rows


def _value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, _normalise_table(table)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, _normalise_table(table)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    names, got = spark_rows(df)
    want_names, want = duckdb_rows(con, sql)
    assert names == want_names, (names, want_names)
    got_c, want_c = Counter(got), Counter(want)
    if got_c != want_c:
        extra = list((got_c - want_c).elements())[:5]
        missing = list((want_c - got_c).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
