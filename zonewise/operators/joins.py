"""Joins of facts to dimensions.

Spark compares a dimension's size with its broadcast threshold, when planning and
again from the sizes measured at runtime, and picks a hash or sort-merge join by
it. Joins that depend on a few key values of the facts are driven by a
pre-aggregate of those keys, so the facts never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.cleansing import normalize_string


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attributes: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join one role of a dimension: ``facts.fact_key = dim.dim_key``.

    ``attributes`` maps dimension columns to the names they take in this role;
    the dimension key is dropped. Call once per role (origin, destination, ...).
    With a unique dimension key a left join keeps the fact row count.
    """
    key = f"__{fact_key}_key"
    role = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(a) for c, a in attributes.items()])
    return facts.join(role, facts[fact_key] == role[key], how).drop(key)


def using_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on shared column names, keeping one copy of the keys."""
    return left.join(right, list(keys), how)


def in_validity(at: Column, start: Column, end: Column) -> Column:
    """``start <= at <= end`` with a NULL end open; NULL ``at`` or ``start`` never match."""
    return (start <= at) & (end.isNull() | (end >= at))


def validity_join(
    facts: DataFrame,
    dim: DataFrame,
    keys: Mapping[str, str],
    at: Column,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to the dimension rows valid at ``at`` (equi-keys plus a period test).

    ``keys`` maps fact columns to dimension columns. A fact valid in two rows'
    periods (an overlap) pairs with both. The equality keys make this a hash
    join with a residual condition, never a nested loop.
    """
    cond = None
    for fact_col, dim_col in keys.items():
        eq = facts[fact_col] == dim[dim_col]
        cond = eq if cond is None else cond & eq
    cond = cond & in_validity(at, dim[start], dim[end])
    return facts.join(dim, cond, how)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str, max_name: str | None = None) -> DataFrame:
    """Rows whose ``col`` equals the maximum of their group; all ties kept.

    Rows with a NULL key or NULL ``col`` drop out, as in the equivalent inner
    self-join. The maximum is a partial (map-side) aggregate joined back on the
    keys, so a hot group is reduced before any shuffle and its rows are split
    by adaptive skew handling rather than buffered in one window partition.
    """
    name = max_name or f"__max_{col}"
    maxima = df.groupBy(*keys).agg(F.max(col).alias(name))
    cond = [df[k] == maxima[k] for k in keys] + [df[col] == maxima[name]]
    out = df.join(maxima, cond, "inner").select(df["*"], maxima[name])
    return out if max_name else out.drop(name)


def canonical_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
) -> DataFrame:
    """Join two free-text keys on their canonical forms (outer white space removed,
    lower-cased), so ``'  Brunn-Aster\\n'`` meets ``'brunn-aster'``."""
    lk, rk = "__left_norm", "__right_norm"
    lhs = left.withColumn(lk, normalize_string(left_key))
    rhs = right.withColumn(rk, normalize_string(right_key))
    return lhs.join(rhs, lhs[lk] == rhs[rk], how).drop(lk, rk)


def dimension_key(c: Column) -> Column:
    """A deterministic string key of a value: the same on every run and any split."""
    return F.sha2(c, 256)


def extract_dimension(df: DataFrame, colname: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Move a free-text categorical column into a dimension keyed by a hash.

    Returns ``(dimension, facts)``: the dimension has one row per distinct
    non-NULL canonical value (``<name>_key``, ``<name>_norm``); the facts carry
    ``<name>_key`` in place of ``colname`` (NULL for NULL). The key depends only
    on the value, so facts and dimension need no join to be keyed.
    """
    norm = normalize_string(colname)
    key_col, norm_col = f"{name}_key", f"{name}_norm"
    dimension = (
        df.select(norm.alias(norm_col))
        .where(F.col(norm_col).isNotNull())
        .distinct()
        .select(dimension_key(F.col(norm_col)).alias(key_col), norm_col)
    )
    position = df.columns.index(colname)
    cols = [F.col(c) for c in df.columns]
    cols[position] = dimension_key(norm).alias(key_col)
    return dimension, df.select(*cols)
