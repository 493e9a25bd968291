"""Readers and writers: landed topics, Kafka, the event archive, keyed tables,
consumer commits and published boards."""
