"""Date and timestamp helpers in the app's local time, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_day(timestamp: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(to_day(timestamp), "week")


def parse_date_lenient(column: str) -> Column:
    """Parse dates like ``20240131``, ``2024-01-31`` or ``2024-01-31T23:59:59``; null if invalid."""
    iso_date = F.regexp_replace(
        column, r"(?s)\A(\d{4})[-./]?(\d\d)[-./]?(\d\d).*|.+", "$1-$2-$3"
    )
    return iso_date.try_cast("date")


class Period(NamedTuple):
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    def covers(self, column: str) -> Column:
        """Return a range predicate on the untransformed column, allowing pushdown to the scan."""
        return (F.col(column) >= timestamp_ntz_literal(self.start)) & (
            F.col(column) < timestamp_ntz_literal(self.end)
        )


def previous_day_period(as_of: date, zone: str | None = None) -> Period:
    """Return the day before ``as_of``, converting its bounds from ``zone`` to UTC if given."""

    def start_of_day(day: date) -> datetime:
        if zone is None:
            return datetime.combine(day, time.min)
        return (
            datetime.combine(day, time.min, ZoneInfo(zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    return Period(start_of_day(as_of - timedelta(days=1)), start_of_day(as_of))
