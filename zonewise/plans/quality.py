"""Data-quality jobs on landing flights: validation, deduplication and unknown codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.cleansing import whole_number
from zonewise.operators.packing import row_counts
from zonewise.plans.flights import CLEAN_FLIGHT_TYPES, FLAG_COLUMNS, FREE_TEXT_COLUMNS, flight_date
from zonewise.sources.schemas import RAW_FLIGHT_COLUMNS

# Integer type each landing column must fit for cleansing to keep it.
_DATE_PART_TYPES = {"Year": "smallint", "Month": "tinyint", "DayofMonth": "tinyint", "DayOfWeek": "tinyint"}
RAW_INTEGER_TYPES = {**_DATE_PART_TYPES, **{n: t for n, t in CLEAN_FLIGHT_TYPES if t in ("smallint", "int")}}


def _untypable(name: str) -> Column:
    """A present, non-``NA`` value that cleansing would turn into NULL."""
    c = F.col(name)
    present = c.isNotNull() & (c != F.lit("NA"))
    if name in FREE_TEXT_COLUMNS:
        return F.lit(False)
    if name in FLAG_COLUMNS:
        return present & ~c.isin("0", "1")
    return present & whole_number(c, RAW_INTEGER_TYPES[name]).isNull()


def _no_real_day(raw: DataFrame) -> Column:
    """Three valid date parts that form no real day."""
    parts_valid = F.lit(True)
    for part, dtype in (("Year", "smallint"), ("Month", "tinyint"), ("DayofMonth", "tinyint")):
        parts_valid = parts_valid & whole_number(part, dtype).isNotNull()
    return parts_valid & flight_date(raw).isNull()


# A month and day that every year has, and what other typed columns hold in an ordinary row.
_USUAL_DAY = "(?:(?:[1-9]|1[0-2]),(?:[1-9]|1[0-9]|2[0-8])|(?:[13-9]|1[0-2]),(?:29|30))"
_USUAL_FLAG, _USUAL_NUMBER = "(?:NA|[01])", "(?:NA|-?[0-9]{1,4})"


def plainly_fit(raw: DataFrame) -> Column:
    """True only for rows without reasons; rows with unusual spellings or days are left undecided.

    One pattern reads all typed columns at once, which costs far less than testing each.
    """
    others = [name for name in RAW_FLIGHT_COLUMNS if name not in (*_DATE_PART_TYPES, *FREE_TEXT_COLUMNS)]
    usual = ["[1-9][0-9]{3}", _USUAL_DAY, "(?:NA|[0-9])", *(_USUAL_FLAG if name in FLAG_COLUMNS else _USUAL_NUMBER for name in others)]
    values = F.concat_ws(",", *(F.coalesce(raw[name], F.lit("NA")) for name in (*_DATE_PART_TYPES, *others)))
    return values.rlike("^" + ",".join(usual) + r"\z")


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the columns whose values cleansing would lose, comma-joined, and ``Date`` for a day that isn't real.

    Empty for rows that are fit for the clean zone; missing values make no row unfit.
    """
    failed = [F.when(_untypable(name), F.lit(name)) for name in RAW_FLIGHT_COLUMNS]
    reasons = F.concat_ws(",", *failed, F.when(_no_real_day(raw), F.lit("Date")))
    return raw.withColumn("reasons", F.when(plainly_fit(raw), F.lit("")).otherwise(reasons))


def validate_raw_flights(raw: DataFrame) -> DataFrame:
    """Per landing column: NULL values, exact ``NA`` tokens and other untypable values.

    A last row named ``Date`` counts the rows whose three date parts are valid
    integers that form no real day. Everything is measured in one pass.
    """
    measures = []
    for name in RAW_FLIGHT_COLUMNS:
        c = F.col(name)
        measures += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            F.count_if(c == F.lit("NA")).alias(f"{name}__na"),
            F.count_if(_untypable(name)).alias(f"{name}__invalid"),
        ]
    measures.append(F.count_if(_no_real_day(raw)).alias("Date__invalid"))
    wide = raw.agg(*measures)
    zero = F.lit(0).cast("long")
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__null").alias("null_count"),
                 F.col(f"{n}__na").alias("na_count"), F.col(f"{n}__invalid").alias("invalid_count"))
        for n in RAW_FLIGHT_COLUMNS
    ]
    rows.append(F.struct(F.lit("Date").alias("column_name"), zero.alias("null_count"),
                         zero.alias("na_count"), F.col("Date__invalid").alias("invalid_count")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dedupe_raw_flights(raw: DataFrame) -> DataFrame:
    """One row per distinct landing row (NULLs equal) with the number of ``copies``."""
    return row_counts(raw, "copies")


def unknown_flight_codes(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airport and carrier codes of the facts that the lookups do not know.

    One scan counts the flights of every origin, destination and carrier; only
    those counts are split into roles and anti-joined to the known codes.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("Origin").alias("code")),
            F.struct(F.lit("dest").alias("role"), F.col("Dest").alias("code")),
            F.struct(F.lit("carrier").alias("role"), F.col("UniqueCarrier").alias("code")),
        )
    )
    flown = raw.groupBy("Origin", "Dest", "UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"))
    counts = (
        flown.select(pairs.alias("p"), "flights")
        .select("p.role", "p.code", "flights")
        .where(F.col("code").isNotNull())
        .groupBy("role", "code")
        .agg(F.sum("flights").alias("flights"))
    )
    airport_codes = airports.select(F.col("Code").alias("code")).distinct()
    known = (
        airport_codes.withColumn("role", F.lit("origin"))
        .unionByName(airport_codes.withColumn("role", F.lit("dest")))
        .unionByName(carriers.select(F.col("Code").alias("code")).distinct().withColumn("role", F.lit("carrier")))
    )
    return counts.join(known, ["role", "code"], "left_anti").select("role", "code", "flights")
