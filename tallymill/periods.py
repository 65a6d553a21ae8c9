"""Default dates for reports and models."""

from datetime import date

# The stored tables cover this period. Balances are as of the end of the last day.
PERIOD_START = date(2019, 10, 1)
PERIOD_END = date(2021, 9, 30)

# Models train on data before this date; the period's last quarter is held out for evaluation.
HOLDOUT_START = date(2021, 7, 1)
