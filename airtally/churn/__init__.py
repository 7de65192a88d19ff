"""Churn signals, retention analysis and backtesting of the churn rule."""

from datetime import date

# Default job dates. The as-of date is the day after the last closed year. The cutoff is the
# start of that year's last quarter, which leaves room for a 90-day outcome window.
DEFAULT_AS_OF = date(2026, 1, 1)
DEFAULT_CUTOFF = date(2025, 10, 1)

# Days of inactivity after which a customer is considered churned.
CHURN_DAYS = 90
