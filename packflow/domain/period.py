"""Plant-local time and default reporting times for jobs.

Time-dependent jobs take the reporting time as an argument, defaulting to the current time. When
replaying a past period, override that default once instead of passing it to every job.
"""

from datetime import date, datetime, timedelta

RETENTION_DAYS = 3

_pinned: datetime | None = None


def now() -> datetime:
    """Return plant-local time to the second, used to timestamp published files and log entries."""
    return datetime.now().replace(microsecond=0)


def set_reporting_time(as_of: datetime | None) -> None:
    """Set the default reporting time to ``as_of``. Pass ``None`` to clear the override."""
    global _pinned
    _pinned = as_of


def reporting_time() -> datetime:
    """Return the reporting time override if set, otherwise the current time."""
    return _pinned or now()


def last_noon() -> datetime:
    """Return the latest noon at or before the reporting time. Log cleanup runs at noon."""
    day = (reporting_time() - timedelta(hours=12)).date()
    return datetime(day.year, day.month, day.day, 12)


def last_week_start() -> date:
    """Return the date one week before the reporting time, when the model scoring period starts."""
    return reporting_time().date() - timedelta(weeks=1)


def two_weeks_ago() -> datetime:
    """Return the reporting time minus two weeks, the cutoff between old and recent loads."""
    return reporting_time() - timedelta(weeks=2)
