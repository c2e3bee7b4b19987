"""clickflow: Spark jobs for the click stream of a live-video shopping app.

The package turns raw topic messages (JSON events) into product leaderboards,
live-room audience and popularity figures, gift earnings priced against a
changing catalogue, new/returning user counts by province and a replay-safe
event warehouse.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans and distributes the work.

Layout:
  sources/    readers for topic records, dimensions and delimited text
  functions/  column expressions (ids, dates, properties, geohash, geocoder)
  operators/  table operators (decode, enrich, aggregate, rank, visits, ...)
  plans/      end-to-end batch jobs over a folder of tables
  streaming/  Structured Streaming forms of the jobs
  sinks/      writers (partitioned files, key-value, topic, JDBC)
"""

__all__ = ["session", "tables"]
