"""Who joins, who stays and who leaves, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.cleansing import parse_iso_date, strip_outer, whole_number
from zonewise.plans.customers import RUNNING_SENTINEL_TEXT


def month_number(day: Column | str) -> Column:
    """Months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: Column | str) -> Column:
    """The first day of a numbered month."""
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def contract_churn(contracts: DataFrame) -> DataFrame:
    """Customers under contract at the end of each month, and those who joined and left since the month before.

    A contract covers the month ends from its start to its end. Overlapping and
    touching contracts of a customer are merged first, so each stretch gives one
    joining and at most one leaving, however long it is. Rows without a readable
    id, start or end are left out.
    """
    typed = contracts.select(
        whole_number("Customer_ID", "bigint").alias("customer"), parse_iso_date("Start_Date").alias("start"),
        parse_iso_date("End_Date").alias("end"), F.coalesce(strip_outer("End_Date") == RUNNING_SENTINEL_TEXT, F.lit(False)).alias("running"),
    ).where("customer IS NOT NULL AND start IS NOT NULL AND (running OR end IS NOT NULL)")
    last_covered = month_number("end") - (F.col("end") < F.last_day("end")).cast("int")
    # A contract without an end lasts beyond any month of a four-digit year.
    covered = typed.select("customer", month_number("start").alias("first"), F.when(F.col("running"), F.lit(120_000)).otherwise(last_covered).alias("last"))

    earlier = Window.partitionBy("customer").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = covered.where(F.col("first") <= F.col("last")).withColumn("reached", F.max("last").over(earlier))
    fresh = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True))
    numbered = reached.withColumn("stretch", F.count_if(fresh).over(Window.partitionBy("customer").orderBy("first", "last")))
    stretches = numbered.groupBy("customer", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    changes = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("lost")),
        F.struct((F.col("last") + 1).alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("lost")),
    )
    by_month = stretches.select(F.inline(changes)).groupBy("month").agg(F.sum("joined").alias("joined"), F.sum("lost").alias("lost"))
    months = covered.agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("month"))
    counted = months.join(by_month, "month", "left").na.fill(0, ["joined", "lost"])
    # One row for each calendar month.
    closing = F.sum(F.col("joined") - F.col("lost")).over(Window.orderBy("month"))
    sized = counted.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("joined") + F.col("lost"))
    return sized.select(
        first_day("month").alias("month"), "opening", "joined", "lost", "closing",
        F.when(F.col("opening") > 0, F.col("lost") / F.col("opening")).alias("churn_rate"),
    )


def viewer_retention(sessions: DataFrame) -> DataFrame:
    """How many of each month's new viewers watch in every later month, also where nobody does.

    Sessions are reduced to one row per customer and month before anything else.
    """
    watched = sessions.select("customerNumber", month_number("sessionRecordStartTime").alias("month")).dropna().distinct()
    placed = watched.withColumn("cohort", F.min("month").over(Window.partitionBy("customerNumber")))
    counted = placed.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("viewers"))
    # From here on there is one row for each pair of months.
    latest = F.max(F.col("cohort") + F.col("months_since")).over(Window.partitionBy(F.lit(0)))
    cohorts = counted.withColumn("latest", latest).where("months_since = 0").select(
        "cohort", F.col("viewers").alias("cohort_viewers"), F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))).alias("months_since")
    )
    full = cohorts.join(counted, ["cohort", "months_since"], "left").na.fill(0, ["viewers"])
    return full.select(
        first_day("cohort").alias("cohort"), "months_since", "cohort_viewers", "viewers", (F.col("viewers") / F.col("cohort_viewers")).alias("retention")
    )
