"""Default timestamps for the entry points. Each can be overridden with an argument."""

from datetime import datetime, timedelta


def _daily_range(start: datetime, days: int) -> tuple[datetime, ...]:
    return tuple(start + timedelta(days=day) for day in range(days))


# Reference time for checks and reports.
AS_OF = datetime(2025, 11, 9)

# The day the event log ingested incorrect values and then stalled.
OUTAGE = (datetime(2025, 10, 15), datetime(2025, 10, 16))
# The month to re-enrich after the users table is refreshed.
REENRICHED_MONTH = (datetime(2025, 10, 1), datetime(2025, 11, 1))

# Cutoffs that split the recorded traffic into batches for the replay scenarios.
SERVICE_STOP = datetime(2025, 10, 27, 13, 30)
ROLLUP_CUTOFFS = (datetime(2025, 10, 8, 10, 30), SERVICE_STOP)
CONVERGENCE_CUTOFFS = (datetime(2025, 10, 8), datetime(2025, 10, 24))
USERS_REFRESH = datetime(2025, 10, 24)
CHECKPOINT_LOSS = datetime(2025, 11, 6)
OLDEST_RETAINED = datetime(2025, 11, 2)
DAILY_ROLLUP_CUTOFFS = _daily_range(datetime(2025, 9, 21, 13, 30), 49)
ROLLUP_USERS_REFRESH = datetime(2025, 10, 24, 13, 30)
MISSED_MESSAGES_PERIOD = (datetime(2025, 10, 24, 13, 30), SERVICE_STOP)
CHANGE_LOG_CUTOFFS = _daily_range(datetime(2025, 10, 30), 10)
LAYOUT_CUTOFFS = (datetime(2025, 10, 24), datetime(2025, 11, 7), datetime(2025, 11, 8))
MONITOR_CUTOFFS = _daily_range(datetime(2025, 11, 2), 7)

# Models are trained on data before these cutoffs and applied to the data that follows.
TRAINING_END = datetime(2025, 10, 28)
FORECAST_START = datetime(2025, 11, 2)
