"""PySpark product analytics for an app with a post feed and a messenger."""

__version__ = "0.1.0"
