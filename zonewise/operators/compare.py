"""Distributed comparison of two tables as bags of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructField

from zonewise.operators.packing import PACKED, packed, text_columns, unpacked
from zonewise.session import stored


class SchemaMismatchError(AssertionError):
    """The two tables do not have the same column names and types."""


def _comparable(c: Column, dtype: DataType) -> Column:
    # Maps cannot be grouped; compare them as arrays of entries sorted by key.
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def _field_key(field: StructField, check_nullability: bool):
    # simpleString() carries names and types but no nullability.
    key = (field.name, field.dataType.simpleString())
    return key + (field.nullable,) if check_nullability else key


# Copies of one row that are generated from one array.
COPIES_AT_ONCE = 100_000

# Parts of a table with a checksum each.
CHECKSUM_PARTS = 1 << 14


def assert_same_schema(left: DataFrame, right: DataFrame, check_nullability: bool = True) -> None:
    """Raise :class:`SchemaMismatchError` unless both tables have the same columns
    and types, in any order; nullability is compared only when asked."""
    lhs = {_field_key(f, check_nullability) for f in left.schema.fields}
    rhs = {_field_key(f, check_nullability) for f in right.schema.fields}
    if lhs != rhs or len(left.columns) != len(right.columns):
        raise SchemaMismatchError(
            f"schemas differ: only left {sorted(lhs - rhs)}, only right {sorted(rhs - lhs)}"
        )


def table_diff(left: DataFrame, right: DataFrame, check_nullability: bool = True, side_col: str = "side") -> DataFrame:
    """Rows that make two tables differ as bags.

    Columns are aligned by name. For every distinct row (NULL equal to NULL, NaN
    equal to NaN), ``|left count - right count|`` copies are returned, tagged
    ``side`` = ``left`` or ``right`` by the side holding more. Equal tables give
    an empty result; row and column order never matter.

    Both sides are tagged +1 / -1 and summed per distinct row in a single
    aggregation with map-side partial sums, so a row repeated millions of times
    is reduced before the shuffle. Text columns are shuffled as one packed text;
    surplus copies are then generated in blocks of bounded size.
    """
    assert_same_schema(left, right, check_nullability)
    cols = left.columns
    types = {f.name: f.dataType for f in left.schema.fields}
    needs_map_fix = any(isinstance(t, MapType) for t in types.values())

    texts = text_columns(left)
    others = [c for c in cols if c not in texts]

    def tagged(df: DataFrame, weight: int) -> DataFrame:
        return df.select(*[F.col(c) for c in others], packed(texts), F.lit(weight).cast("long").alias("__w"))

    both = tagged(left, 1).unionByName(tagged(right.select(*cols), -1))
    if needs_map_fix:
        group_cols = [_comparable(F.col(c), types[c]).alias(f"__k_{i}") for i, c in enumerate(others)]
        # Keep one original value per group to return, since entry arrays are not maps.
        counts = both.groupBy(*group_cols, PACKED).agg(
            F.sum("__w").alias("__n"), *[F.first(c).alias(c) for c in others]
        )
    else:
        counts = both.groupBy(*others, PACKED).agg(F.sum("__w").alias("__n"))
    surplus = unpacked(counts.where(F.col("__n") != 0), texts).withColumn("__left", F.abs("__n"))
    # First one row for every block of copies, then the copies of each block.
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("__left") - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    surplus = surplus.withColumn("__done", blocks)
    return surplus.select(
        *[F.col(c) for c in cols],
        F.when(F.col("__n") > 0, F.lit("left")).otherwise(F.lit("right")).alias(side_col),
        F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("__left") - F.col("__done"), F.lit(COPIES_AT_ONCE)))).alias("__copy"),
    ).drop("__copy")


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of the whole row that depends on column names, not on their order."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    values = [_comparable(F.col(f"`{f.name}`"), f.dataType) for f in fields]
    # Hashing passes over NULLs, so which values are NULL is hashed as well.
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def table_checksums(df: DataFrame, parts: int = CHECKSUM_PARTS) -> DataFrame:
    """Rows and checksums of a table in ``parts`` parts, to which rows belong by their content.

    Two tables with the same rows have the same checksums, in whatever order and
    files they are. Store them beside a table to compare it later without reading it.
    """
    one, two = _row_hash(df, 1), _row_hash(df, 2)
    low = F.lit(0xFFFFFFFF)
    sums = {"a": F.shiftrightunsigned(one, 32), "b": one.bitwiseAND(low), "c": F.shiftrightunsigned(two, 32), "d": two.bitwiseAND(low)}
    hashed = df.select(F.pmod(one, F.lit(parts)).alias("part"), *(value.alias(name) for name, value in sums.items()))
    return hashed.groupBy("part").agg(F.count("*").alias("rows"), *(F.sum(name).alias(name) for name in sums))


def diff_by_checksums(
    left: DataFrame,
    right: DataFrame,
    check_nullability: bool = True,
    side_col: str = "side",
    parts: int = CHECKSUM_PARTS,
    left_sums: DataFrame | None = None,
    right_sums: DataFrame | None = None,
) -> DataFrame:
    """The same rows as :func:`table_diff`, for tables that mostly agree.

    Only rows in parts with different checksums are shuffled and compared. Pass
    checksums stored earlier with the same ``parts`` to save reading a table for
    them; a table whose checksums all agree is then not read at all.
    """
    assert_same_schema(left, right, check_nullability)
    lhs, rhs = left_sums or table_checksums(left, parts), right_sums or table_checksums(right, parts)
    both = lhs.join(rhs.select(F.col("part").alias("other_part"), F.struct(*lhs.columns[1:]).alias("other")), F.col("part") == F.col("other_part"), "full")
    differ = both.where(~F.struct(*lhs.columns[1:]).eqNullSafe(F.col("other"))).select(F.coalesce("part", "other_part").alias("__part"))
    # At most ``parts`` numbers.
    differ = F.broadcast(stored(differ, "differing-parts"))

    def differing(df: DataFrame) -> DataFrame:
        return df.withColumn("__part", F.pmod(_row_hash(df, 1), F.lit(parts))).join(differ, "__part", "left_semi").drop("__part")

    return table_diff(differing(left), differing(right), check_nullability=False, side_col=side_col)


def frames_equal(left: DataFrame, right: DataFrame, check_nullability: bool = True) -> bool:
    """True when the tables hold the same rows as bags (schema compared first)."""
    return table_diff(left, right, check_nullability).isEmpty()
