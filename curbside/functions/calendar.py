"""Calendar fields derived from a request timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in Monday-first order; their 1-based position is the weekday index.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def request_date(ts: Column) -> Column:
    return ts.cast("date")


def day_name(d: Column) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(d, "EEEE")


def week_end_date(d: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of a date; Sundays map to themselves."""
    return F.date_add(F.trunc(d, "week"), 6)


def month_end_date(d: Column) -> Column:
    return F.last_day(d)


def month_number(d: Column) -> Column:
    """Month of a date, 1..12."""
    return F.month(d)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date (NULL stays NULL)."""
    return F.trunc(ts.cast("date"), "month")


def weekday_index(day: Column) -> Column:
    """Monday=1 .. Sunday=7 from a full weekday name; unknown names give NULL."""
    position = F.array_position(F.array(*[F.lit(w) for w in WEEKDAYS]), day)
    return F.nullif(position, F.lit(0)).cast("int")


def weekday_label(index: Column, day: Column) -> Column:
    """'1 - Monday' style label used as the heatmap row index."""
    return F.concat_ws(" - ", index.cast("string"), day)


def wall_clock(value) -> Column:
    """A zone-less timestamp literal (independent of the session time zone)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def cursor_text(ts: Column) -> Column:
    """A timestamp cut to whole seconds, written yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
