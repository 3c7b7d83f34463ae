"""meteoflow: weather observation analytics on Spark.

Batch and Structured Streaming operators that turn raw weather API documents
into an observation table, summarise places over tumbling and sliding
event-time windows, score destinations for activities, raise discomfort and
severe-weather alerts, and report climate profiles, volatility, hourly
suitability and promotion strategies from history.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into Parquet scans
and run the work in whole-stage generated code.
"""

__version__ = "0.1.0"
