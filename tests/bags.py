"""Helpers to compare a Spark result with a reference SQL statement run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


def duckdb_result(sql: str, root: str, tables: Iterable[str]):
    """Run ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def compare_bags(spark_df: DataFrame, sql: str, root: str, tables: Iterable[str], digits: int = 6) -> tuple[bool, str]:
    """True when the Spark result equals the DuckDB result as a bag of rows.

    Doubles are compared after rounding to ``digits`` places; column names must
    match in order.
    """
    cols, rows = duckdb_result(sql, root, tables)
    if list(cols) != list(spark_df.columns):
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    left, right = bag(spark_rows(spark_df), digits), bag(rows, digits)
    if left == right:
        return True, f"{sum(left.values())} rows equal"
    only_spark = list((left - right).items())[:3]
    only_sql = list((right - left).items())[:3]
    return False, (
        f"bags differ: spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
        f"only spark {only_spark}; only sql {only_sql}"
    )
