"""Market-data ingest and analytics on Spark.

Daily bars and live quotes move as keyed JSON messages, land in a date-partitioned
raw zone, and feed per-symbol daily metrics and tick analytics. Every operator is a
plain ``DataFrame -> DataFrame`` function, so batch and streaming share one code path.
"""

__all__ = ["schemas"]
