"""tidewater: keyed event-log analytics on Spark.

Batch and Structured Streaming jobs over topic dumps (record frames of
``topic, partition, offset, timestamp, key, value``): word counts, windowed
threshold alerts, latest-value tables, point-in-time identity enrichment,
database change-event routing and mirroring, and message ingestion.

Layout:

* ``sources``   -- reading topic dumps, commit logs and Kafka; writing topics.
* ``functions`` -- column expressions: tokenizing, reading validation,
  JSON codecs, byte encodings, UTC calendar fields.
* ``operators`` -- reusable DataFrame operators: record de-duplication,
  latest-per-key tables, skew-safe ordered scans, as-of lookups,
  connected components.
* ``plans``     -- the batch jobs, each a function of ``(spark, source_dir)``
  plus a DataFrame-level core.
* ``streaming`` -- the Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
