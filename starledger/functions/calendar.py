"""The date dimension and date-part helpers.

``calendar_dimension`` builds one row per day with ``spark.range``: its size
is fixed by the date range, so it is safe to broadcast into any join.
A day's ``date_id`` is the number of days since the calendar start plus one,
so sales can be filtered by year on the stored ``date_id`` column alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def _to_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def fiscal_year(d: Column, fiscal_start_month: int = 4) -> Column:
    """Calendar year in which the fiscal year containing ``d`` began."""
    return F.year(F.add_months(d, -(fiscal_start_month - 1))).cast("int")


def fiscal_quarter(d: Column, fiscal_start_month: int = 4) -> Column:
    return (F.floor(F.pmod(F.month(d) - fiscal_start_month, F.lit(12)) / 3) + 1).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def day_from_id(date_id: Column, start=CALENDAR_START) -> Column:
    """The calendar day of a ``date_id`` (1 is ``start``)."""
    return F.date_add(F.lit(_to_date(start)), (date_id - 1).cast("int"))


def date_id_of(day, start=CALENDAR_START) -> int:
    return (_to_date(day) - _to_date(start)).days + 1


def year_id_range(year: int, start=CALENDAR_START) -> tuple[int, int]:
    """First and last ``date_id`` of a calendar year."""
    return date_id_of(dt.date(year, 1, 1), start), date_id_of(dt.date(year, 12, 31), start)


def calendar_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
                       fiscal_start_month: int = 4,
                       holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included).

    ``holidays`` is a table with a ``holiday_date`` column; a date listed
    there (any number of times) gets ``is_holiday`` true.
    """
    start, end = _to_date(start), _to_date(end)
    days = (end - start).days + 1
    base = spark.range(0, max(days, 0), 1, 1).select(
        (F.col("id") + 1).alias("date_id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    if holidays is not None:
        # distinct in-range dates: bounded by the calendar, so broadcast is safe
        marks = (holidays.select(F.col("holiday_date").alias("full_date"))
                 .where(F.col("full_date").between(F.lit(start), F.lit(end)))
                 .distinct().withColumn("_holiday", F.lit(True)))
        base = base.join(F.broadcast(marks), "full_date", "left")
        holiday = F.coalesce(F.col("_holiday"), F.lit(False))
    else:
        holiday = F.lit(False)
    d = F.col("full_date")
    return base.select(
        "date_id", "full_date",
        day_of_week(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (day_of_week(d) >= 6).alias("is_weekend"),
        holiday.alias("is_holiday"),
        fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
        fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"),
    )


def hour_start(ts: Column) -> Column:
    """The hour a ``timestamp_ntz`` falls in, from its fields (no time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 of a ``timestamp_ntz``, from its fields."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def week_start(ts: Column) -> Column:
    """The Monday on or before the day of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time (a date means midnight).

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
