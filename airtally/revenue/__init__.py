"""Revenue breakdowns and trends. Amounts are converted between currencies only in ``currencies``."""
