"""Sales and retail order analytics on Spark: reports, table loads, data quality checks, streaming and models."""

__version__ = "0.2.0"
