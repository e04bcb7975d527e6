"""stationflow: bike-share station availability analytics on Apache Spark.

The package turns station status snapshots (nested JSON documents or the
JSON lines flattened from them) into a staged table of readings, a
gap-filled 10-minute availability series per station and each station's
typical day, plus the data-quality checks, reports, streams and models
built around them.  Every operator is a ``DataFrame -> DataFrame``
function made of Spark built-ins, so Catalyst plans the whole job.

Layout:

* ``functions``  column expressions (bucketing, payload parsing, labels)
* ``sources``    readers and writers for snapshots, JSON lines and tables
* ``operators``  reusable relational building blocks (time series,
  checks, sessions, dimensions, approximate statistics, learning)
* ``plans``      the composite models: staging, series, profile
* ``jobs``       runnable jobs that read a folder of input tables
* ``streaming``  Structured Streaming versions of the ingest and marts
"""

__all__ = ["MEASURES", "OUTAGE_GAP_SECONDS", "STEP_SECONDS"]

MEASURES = ("mechanical", "ebike", "docks")
STEP_SECONDS = 600
# Not-renting readings at most this far apart belong to one outage.
OUTAGE_GAP_SECONDS = 1200
