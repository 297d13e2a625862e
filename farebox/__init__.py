"""farebox: taxi-trip reports on Apache Spark.

Decodes delimited trip feeds into typed DataFrames and reports per vendor
over event-time windows: an hourly report of multi-passenger airport trips
and a three-hourly report of vendors with many long trips. The same plans run
in batch and in Structured Streaming. See README.md for the semantics and
`farebox.plans` / `farebox.streaming` for the entry points.
"""

__version__ = "0.1.0"
