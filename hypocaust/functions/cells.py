"""Parsing of string cell values: integers, sensor codes and queue statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor IDs for the inside temperature (in hundredths of a degree) and the boiler state.
TEMPERATURE_SENSOR = "rx000A04"
BOILER_SENSOR = "rx000B02"

# Boiler state codes; any other value means off.
BOILER_ON = 1
BOILER_OVERFLOW = 2

# Queue statuses: waiting to be scored, and claimed by a poll.
STATUS_WAITING = "tbc"
STATUS_RUNNING = "running"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def number(col_name: str, data_type: str = "int") -> Column:
    """Parse a string column as an integer of type `data_type`, returning null for invalid values.

    A plain cast is too lenient: it accepts whitespace and line breaks around the digits.
    """
    return F.expr(
        f"if({col_name} RLIKE r'{_INTEGER_PATTERN}', try_cast({col_name} AS {data_type}), NULL)"
    )


def is_waiting(status_col: str = "cd") -> Column:
    """Check whether a queue entry's status is null or contains `tbc` (ASCII case-insensitive)."""
    return F.col(status_col).isNull() | F.col(status_col).rlike(f"(?i){STATUS_WAITING}")


def is_running(status_col: str = "cd") -> Column:
    """Check whether a queue entry is claimed: its status is `running` (ASCII case-insensitive)."""
    return F.col(status_col).isNotNull() & F.col(status_col).rlike(
        rf"(?i)\A{STATUS_RUNNING}\z"
    )


def target_temperature() -> Column:
    """Convert a run's `settemp` from tenths of a degree to the hundredths that sensors use."""
    return F.col("settemp").cast("bigint") * 10
