"""Date and time arithmetic on Unix epochs, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import integer_divide

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Scoring window: a run is scored on its first hour.
WINDOW_SECONDS = HOUR

# Reporting interval of an idle hub, in seconds. Older temperature readings are stale.
IDLE_INTERVAL = 15 * MINUTE

# Schedule: the queue is polled hourly at five past, and the catalog is refreshed daily at 11:10.
POLL_OFFSET = 5 * MINUTE
REFRESH_OFFSET = 11 * HOUR + 10 * MINUTE

# 1970-01-05, the first Monday after the Unix epoch, in seconds.
_MONDAY_OFFSET = 4 * DAY


def floor_to(value: Column | str, step: int, offset: int = 0) -> Column:
    """Round `value` down to the nearest `offset + n * step`. Also handles negative values."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value - offset if offset else value, step)


def utc_date(epoch: Column | str) -> Column:
    """Return the UTC date of `epoch`."""
    return F.date_from_unix_date((floor_to(epoch, DAY) / DAY).cast("int"))


def utc_week_start(epoch: Column | str) -> Column:
    """Return the Monday of the UTC week containing `epoch`."""
    return utc_date(floor_to(epoch, 7 * DAY, _MONDAY_OFFSET))


def next_poll(epoch: Column | str) -> Column:
    """Return the first queue poll time strictly after `epoch`."""
    return floor_to(epoch, HOUR, POLL_OFFSET) + HOUR


def last_poll_before(epoch_micros: int) -> int:
    """Return the last queue poll time strictly before `epoch_micros`, in epoch seconds."""
    epoch_seconds = (epoch_micros - 1) // MICROS_PER_SECOND
    return epoch_seconds - (epoch_seconds - POLL_OFFSET) % HOUR


def next_refresh(epoch: Column | str) -> Column:
    """Return the first catalog refresh time strictly after `epoch`."""
    return floor_to(epoch, DAY, REFRESH_OFFSET) + DAY


def window_end() -> Column:
    """Return the end of the one-hour scoring window that begins at `start_epoch`."""
    return F.col("start_epoch") + WINDOW_SECONDS


def is_written_by(epoch: Column) -> Column:
    """Check whether `written_at` is at or before `epoch`, with microsecond precision."""
    return F.unix_micros("written_at") <= epoch * MICROS_PER_SECOND


def first_eligible_poll() -> Column:
    """Return the first queue poll time at or after the row's `written_at`."""
    return next_poll(
        integer_divide(
            floor_to(F.unix_micros("written_at") - 1, MICROS_PER_SECOND),
            MICROS_PER_SECOND,
        )
    )
