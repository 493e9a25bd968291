"""Named jobs.  Each takes ``(spark, data_dir, **parameters)``, reads the tables
it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a
DataFrame.  Streaming and sink jobs write under the session's checkpoint folder
and return what they wrote.  SQL constants beside a job state the same result
for DuckDB over the same tables; the tests compare the two."""
