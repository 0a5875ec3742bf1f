"""Sales, stock and demand analytics for marketplace sellers, on Apache Spark."""

__version__ = "0.1.0"
