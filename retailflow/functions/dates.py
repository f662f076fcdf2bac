"""Calendar facts of a zone-free timestamp: parts, formats, shifts and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def ntz_text(ts: str | Column) -> Column:
    """A zone-free timestamp as 'yyyy-MM-dd HH:mm:ss', built from its parts.

    Formatting functions convert through the session time zone, which moves
    wall-clock times that fall in a daylight-saving gap; the parts of a
    zone-free timestamp never move.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c),
    )


def clock_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd a hh:HH:mm' of a zone-free timestamp: 15:07 gives '... PM 03:15:07'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(c)
    twelve = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    return F.format_string(
        "%04d-%02d-%02d %s %02d:%02d:%02d",
        F.year(c), F.month(c), F.dayofmonth(c),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")), twelve, hour, F.minute(c),
    )


def months_between(later: str | Column, earlier: Column) -> Column:
    """Months from date ``earlier`` to zone-free timestamp ``later``, rounded to 8 decimals.

    Whole months when the days of month match or both are month ends;
    otherwise the day difference, time of day included, counts in months of
    31 days. Computed from calendar parts, so no time zone is involved.
    """
    a = F.col(later) if isinstance(later, str) else later
    a_day = F.to_date(a)
    whole = (F.year(a) * 12 + F.month(a)) - (F.year(earlier) * 12 + F.month(earlier))
    same_day = (F.dayofmonth(a) == F.dayofmonth(earlier)) | (
        (a_day == F.last_day(a_day)) & (earlier == F.last_day(earlier))
    )
    seconds = (F.dayofmonth(a) - F.dayofmonth(earlier)) * 86400 + F.hour(a) * 3600 + F.minute(a) * 60 + F.second(a)
    fraction = F.when(same_day, F.lit(0.0)).otherwise(seconds / F.lit(31.0 * 86400))
    return F.round(whole.cast("double") + fraction, 8)


def date_parts(ts: str = "order_date") -> list[Column]:
    """Columns describing the calendar position of zone-free timestamp ``ts``."""
    day = F.to_date(ts)
    month_before = F.add_months(day, -1)
    return [
        day.alias("order_day"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofyear(ts).alias("day_of_year"),
        F.format_string("%04d%02d", F.year(ts), F.month(ts)).alias("year_month"),
        clock_text(ts).alias("clock_text"),
        F.date_sub(day, 1).alias("day_before"),
        F.date_add(day, 1).alias("day_after"),
        month_before.alias("month_before"),
        months_between(ts, month_before).alias("months_between"),
        F.next_day(day, "Mon").alias("next_monday"),
        F.last_day(day).alias("month_end"),
        F.trunc(day, "year").cast("timestamp_ntz").alias("year_start"),
    ]


def days_since(ts: str = "order_date") -> list[Column]:
    """Days from the date of ``ts`` to today, and whether it lies before today.

    ``current_date`` is fixed once when the query starts, so every row of a
    run measures from the same day.
    """
    day = F.to_date(ts)
    today = F.current_date()
    return [
        day.alias("order_day"),
        F.datediff(today, day).alias("days_ago"),
        (day < today).alias("in_past"),
    ]
