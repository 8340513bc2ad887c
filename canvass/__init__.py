"""Transform scraped polling-station results into a validated relational model with Spark."""

__version__ = "0.2.0"
