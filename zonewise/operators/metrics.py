"""Aggregates and reports.

Each report is one aggregation pass: many measures are computed side by side
in a single ``agg`` (with map-side partial aggregation, so a hot key is reduced
before the shuffle) and then, where one row per column is wanted, unpivoted
from that single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, cond: Column | None = None, name: str = "n") -> DataFrame:
    """One row: all rows, or rows meeting ``cond`` (a NULL condition does not count)."""
    measure = F.count(F.lit(1)) if cond is None else F.count_if(F.coalesce(cond, F.lit(False)))
    return df.agg(measure.alias(name))


def rate(numerator: Column, denominator: Column) -> Column:
    return (numerator.cast("double") / denominator.cast("double")).alias("rate")


def grouped_rate(
    df: DataFrame,
    keys: Sequence[Column | str],
    cond: Column,
    total_name: str = "flights",
    hit_name: str = "delayed",
    rate_name: str = "delay_rate",
) -> DataFrame:
    """Per group: rows, rows meeting ``cond`` (NULL counts as not met) and their share."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(F.coalesce(cond, F.lit(False))).alias(hit_name))
        .withColumn(rate_name, F.col(hit_name).cast("double") / F.col(total_name))
    )


def positive_count(c: str) -> Column:
    """Rows with ``c > 0``; NULL when ``c`` is NULL on every row (or there are no rows)."""
    return F.sum((F.col(c) > 0).cast("int")).alias(f"pos_{c}_count")


def positive_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One ``pos_<col>_count`` per column, in one pass, optionally per group."""
    measures = [positive_count(c) for c in cols]
    return df.groupBy(*keys).agg(*measures) if keys else df.agg(*measures)


def _stack(values: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """An array of structs, one per (label, measures) entry, to explode into rows."""
    return F.array(
        *[
            F.struct(F.lit(label).alias("column_name"), *[m.alias(n) for m, n in zip(measures, names)])
            for label, measures in values
        ]
    )


PROFILE_COLUMNS = ("column_name", "count", "mean", "stddev", "min", "max")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of numeric columns.

    One row per column: ``column_name string, count bigint, mean, stddev, min, max
    double``. NULLs are ignored; the standard deviation is NULL with fewer than
    two values; minimum and maximum compare numbers, not text. All columns are
    measured in a single aggregation pass.
    """
    measures = []
    for c in cols:
        v = F.col(c).cast("double")
        measures += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*measures)
    stacked = _stack(
        [(c, [F.col(f"{c}__{m}") for m in PROFILE_COLUMNS[1:]]) for c in cols], PROFILE_COLUMNS[1:]
    )
    return wide.select(F.explode(stacked).alias("p")).select("p.*")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` (rows where it is NULL), one pass."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols])
    stacked = _stack([(c, [F.col(f"{c}__nulls")]) for c in cols], ["null_count"])
    return wide.select(F.explode(stacked).alias("p")).select("p.*")


def top_by(df: DataFrame, order: Sequence[Column], k: int = 1, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows in a total ``order``.

    Runs as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition, never a global sort. With ``rank_name`` a 1-based position is
    added (computed over those ``k`` rows only).
    """
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    # The window runs over the k rows left after the limit, on one partition by design.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def distinct_group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Remove exact duplicate rows, then count rows per group."""
    return df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
