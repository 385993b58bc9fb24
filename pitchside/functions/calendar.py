"""Daily calendar attributes for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar range of the date dimension: first day included, last day excluded.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def date_key(d: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def calendar_date_key(d: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """The date dimension key of a date, NULL when the date is outside the calendar.

    Equal to looking the date up in ``date_dimension`` without a join.
    """
    inside = (d >= F.to_date(F.lit(start))) & (d < F.to_date(F.lit(end)))
    return F.when(inside, date_key(d))


def key_to_date(k: Column) -> Column:
    """The calendar day of a yyyyMMdd key."""
    return F.to_date(k.cast("string"), "yyyyMMdd")


def _week_columns(d: Column, prefix: str) -> list[Column]:
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    iso_start = F.date_trunc("week", d).cast("date")
    return [
        week_start.alias(f"{prefix}week_start_date"),
        F.date_add(week_start, 6).alias(f"{prefix}week_end_date"),
        (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int").alias(f"{prefix}week_of_year"),
        iso_start.alias(f"{prefix}iso_week_start_date"),
        F.date_add(iso_start, 6).alias(f"{prefix}iso_week_end_date"),
        F.weekofyear(d).alias(f"{prefix}iso_week_of_year"),
    ]


def date_dimension(spark: SparkSession, start: str = CALENDAR_START,
                   end: str = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end) with a yyyyMMdd key and calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("d"))
    d = F.col("d")
    prior_year = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    month_start = F.trunc(d, "month")
    quarter_start = F.date_trunc("quarter", d).cast("date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "E").alias("day_of_week_name_short"),
        *_week_columns(d, ""),
        *_week_columns(yoy, "prior_year_"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    )
