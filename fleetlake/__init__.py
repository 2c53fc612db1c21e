"""fleetlake: delivery and fleet operations analytics on Spark.

The package reads the operational tables of a trucking/delivery business
(trips, deliveries, incidents, fuel loads, maintenance orders, tracking
events and their master catalogues), cleans and validates them, derives
features, builds a star schema and answers a fixed catalogue of
parametrised analytical questions, all as lazy Spark DataFrames.

Layout:
    sources/    declared schemas, checked table reads and sinks
    functions/  column-level helpers (minutes, rounding, calendar, day parts)
    operators/  DataFrame -> DataFrame building blocks
    plans/      runnable jobs ``job(spark, base_dir, **params) -> DataFrame``
    streaming/  Structured Streaming variants of the event-driven jobs
    ml/         MLlib training, scoring and route clustering
"""

__version__ = "0.1.0"
