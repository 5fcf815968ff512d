"""Calendar and duration expressions for timezone-naive (`timestamp_ntz`) timestamps.

None of them convert through the session time zone, so daylight saving time cannot affect results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.rows import stack_rows


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def instant(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, converting a date to the start of that day."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def is_date_in(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check if a date is in `dates`. Uses SQL literals as PySpark cannot pass years before 1000."""
    return _to_column(date_col).isin(
        [F.expr(f"DATE '{day.isoformat()}'") for day in dates]
    )


def load_time() -> Column:
    """Return the current UTC time as a literal, so tables can share the same load timestamp."""
    return instant(datetime.now(timezone.utc).replace(tzinfo=None))


def period_start(period: str, moment: Column | str) -> Column:
    """Truncate `moment` to the start date of its 'day', 'week' (Monday), 'month' or 'year'."""
    day = _to_column(moment).cast("date")
    return day if period == "day" else F.trunc(day, period)


def explode_periods(periods: Sequence[str], moment: Column | str) -> Column:
    """Generate one (`period_kind`, `period_start`) row per period; the start is null for 'all'."""
    null_date = F.lit(None).cast("date")
    return stack_rows(
        {
            "period_kind": F.lit(period),
            "period_start": (
                null_date if period == "all" else period_start(period, moment)
            ),
        }
        for period in periods
    )


def midnight(date_col: Column | str) -> Column:
    return _to_column(date_col).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from `start` to `end` as exact decimal seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def time_slot(moment: Column | str, minutes: int) -> Column:
    """Return the index of the `minutes`-wide bucket containing `moment`, counted from the epoch."""
    return F.floor(
        seconds_between(instant(date(1970, 1, 1)), moment) / (60 * minutes)
    ).cast("long")
