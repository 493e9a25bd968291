"""Structured Streaming jobs.  Each ``start_*`` function takes a stream of topic
records (from ``sources.topic``) and output and checkpoint locations, and
returns the running ``StreamingQuery``; ``available_now=True`` drains the
available input and stops.  Restarting from the same checkpoint neither loses
nor repeats records."""
