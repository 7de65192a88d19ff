"""Customer reports."""
