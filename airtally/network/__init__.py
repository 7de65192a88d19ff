"""Network usage analytics by customer, day and hour."""
