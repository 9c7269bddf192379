"""Default run dates for the built-in queries."""

from datetime import UTC, date, datetime

from tillhouse.plans.payroll import pay_dates_between

# Trading period bounds and the as-of date for the weekly and recent reports.
FIRST_DAY = date(2024, 12, 16)
LAST_DAY = date(2025, 2, 7)
AS_OF = date(2025, 2, 5)
PAY_DATES = tuple(pay_dates_between(FIRST_DAY, LAST_DAY))

# Timestamp of the period-end run.
CLOSING_RUN = datetime(2025, 2, 8, tzinfo=UTC)

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
TRAINING_END = datetime(2025, 1, 27, tzinfo=UTC)

# Arrival-time cutoffs that split a replay into increments.
MID_PERIOD = datetime(2025, 1, 13, tzinfo=UTC)
FORTNIGHTLY_CUTOFFS = (
    datetime(2024, 12, 30, tzinfo=UTC),
    MID_PERIOD,
    datetime(2025, 1, 27, tzinfo=UTC),
)
NOON_CUTOFFS = (
    datetime(2025, 1, 6, 12, tzinfo=UTC),
    datetime(2025, 1, 20, 12, tzinfo=UTC),
)
