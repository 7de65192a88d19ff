"""Business rules for classifying sessions and customers, shared by batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


@dataclass(frozen=True)
class BusinessRules:
    """Classification thresholds and the column expressions that apply them.

    The expressions reference these warehouse columns: ``session_duration_sec``, ``total_revenue``,
    ``total_sessions``, ``total_data_used_mb`` and ``account_age_days``.
    """

    medium_session_from_sec: int = 60
    long_session_from_sec: int = 300
    mid_value_above: int = 1_000_000
    high_value_above: int = 5_000_000
    churn_sessions_below: int = 5
    churn_revenue_below: int = 1_000
    grace_days: int = 30
    mismatch_data_above_mb: int = 10_000
    mismatch_revenue_below: int = 500

    def session_type(self) -> Column:
        """Classify a session as short, medium or long. A null duration is classified as long."""
        return expr(f"""
            CASE WHEN session_duration_sec < {self.medium_session_from_sec} THEN 'short'
                 WHEN session_duration_sec < {self.long_session_from_sec} THEN 'medium'
                 ELSE 'long' END""")

    def segment(self, revenue: str = "total_revenue") -> Column:
        """Classify revenue as High, Mid or Low Value. Revenue equal to a threshold falls in the lower segment."""
        return expr(f"""
            CASE WHEN {revenue} > {self.high_value_above} THEN 'High Value'
                 WHEN {revenue} > {self.mid_value_above} THEN 'Mid Value'
                 ELSE 'Low Value' END""")

    def at_risk(self, spare_new_accounts: bool = False) -> Column:
        """Flag customers whose session count and revenue are both below the churn thresholds."""
        low_activity = f"total_sessions < {self.churn_sessions_below} AND total_revenue < {self.churn_revenue_below}"
        return expr(
            f"{low_activity} AND account_age_days > {self.grace_days}"
            if spare_new_accounts
            else low_activity
        )

    def churn_risk(self, spare_new_accounts: bool = False) -> Column:
        """Map ``at_risk`` to the label used in reports: High Risk or Active."""
        return when(self.at_risk(spare_new_accounts), "High Risk").otherwise("Active")

    def mismatch(self) -> Column:
        """Flag customers with high data usage but low revenue."""
        return expr(
            f"total_data_used_mb > {self.mismatch_data_above_mb}"
            f" AND total_revenue < {self.mismatch_revenue_below}"
        )


STANDARD_RULES = BusinessRules()
