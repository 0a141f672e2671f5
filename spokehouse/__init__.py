"""A bike-share trip warehouse on Apache Spark: load, summarize, report and export."""

__version__ = "0.1.0"
