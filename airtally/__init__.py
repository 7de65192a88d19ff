"""Customer, billing and network analytics for a telecom operator, on Apache Spark."""

__version__ = "0.1.0"
