"""Sign-up ingestion on Spark: publish API responses to a topic and load them into a keyed users table."""

__version__ = "0.2.0"
