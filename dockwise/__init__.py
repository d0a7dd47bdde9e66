"""dockwise: station availability analytics for docked bike-share fleets, on Spark.

The package turns landed GBFS feed documents and their flattened raw tables
into a station dimension, an hourly availability fact and an occupancy
report, runs data-quality checks on them and answers the queries behind an
operations dashboard.  Every transform is a DataFrame plan; only the table
I/O layer runs actions, and those collect no more than a mark, a count or a
list of partition dates.

Layout:
  sources/    raw table and feed readers, the stored-table layer (sinks)
  functions/  column expressions: keys, rates, status, text and JSON helpers
  operators/  reusable DataFrame operators (latest-per-key, runs, checks, ...)
  plans/      the models, dashboard and analytics jobs
  streaming/  Structured Streaming versions of ingestion and the models
"""

__all__ = ["session", "schemas"]
