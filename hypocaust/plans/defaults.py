"""Default parameter values for plans. Plans never read the system clock."""

from datetime import UTC, datetime


def _utc_epoch(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=UTC).timestamp())


# When the stores were exported.
SNAPSHOT_EPOCH = _utc_epoch(2024, 3, 1, 11, 5)

# Just after the same poll on the next day, halfway through the change log.
NEXT_DAY_EPOCH = _utc_epoch(2024, 3, 2, 11, 6)

# End of the one-day range scan over readings.
SCAN_END_EPOCH = _utc_epoch(2024, 3, 1, 10, 0)

# Default hub and start time for inspecting readings.
INSPECTED_HUB = "18af3c89"
INSPECTED_FROM_EPOCH = _utc_epoch(2024, 2, 1)

# Runs from this time onward form the holdout set for evaluating winners and models.
HOLDOUT_EPOCH = _utc_epoch(2024, 2, 1)
