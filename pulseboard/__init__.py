"""pulseboard: Spark jobs over the activity stream of a code-hosting platform.

The package relays and parses JSON event records from a topic, archives them in
append-only or keyed tables, ranks the most popular languages and most active
nations over trailing and sliding windows, and turns events into per-collaborator
notifications.  Every operator is a plain ``DataFrame -> DataFrame`` function, so
the same code serves batch reports and Structured Streaming jobs.

Layout:

* ``functions``  -- column expressions (decoding, strict JSON, instants, recipients).
* ``operators``  -- DataFrame transformations (parsing, rankings, keyed tables,
  notifications, interval joins, reports).
* ``sources``    -- readers and writers for topics, archives and keyed tables.
* ``streaming``  -- long-running jobs (relay, archive ingest, keyed upsert,
  notification, running counts, live boards).
* ``plans``      -- named jobs taking ``(spark, data_dir)`` that wire the above
  to a folder of tables.
"""

__version__ = "0.1.0"
