"""Date helpers for the daily run. Timestamps are timezone-naive, so dates need no timezone conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from notetriage.settings import RECENT_DAYS


def day(value: date | Column) -> Column:
    """Convert a date to a column, using an ISO string literal to avoid calendar and timezone shifts."""
    return F.lit(value.isoformat()).cast("date") if isinstance(value, date) else value


def parse_iso_date(text: str) -> date | None:
    """Parse a ``YYYY-MM-DD`` string, returning None if it is not a valid date."""
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def get_run_date(created_at: Column) -> Column:
    """Return the run date on which a note is processed: the day after its creation."""
    return F.date_add(created_at.cast("date"), 1)


def is_recently_revised(
    revised_at: Column, run_date: Column, lookback_days: int = RECENT_DAYS
) -> Column:
    """Check whether the revision is no earlier than ``lookback_days`` days before the run date."""
    return revised_at >= start_of_day(F.date_sub(run_date, lookback_days))


def start_of_day(date_col: Column) -> Column:
    """Return midnight at the start of the date as a timezone-naive timestamp."""
    return date_col.cast("timestamp_ntz")
