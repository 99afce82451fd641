"""Load, validate and report on home-care workforce and visit data with Spark."""

__version__ = "0.1.0"
