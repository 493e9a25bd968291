"""Objects that Python workers keep from task to task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def kept_by_workers[T](spark: SparkSession, make: Callable[..., T], *arguments) -> Callable[[], T]:
    """A function for use in tasks that returns ``make(*arguments)``, made once per Python worker.

    Spark reads a broadcast value once per worker and keeps it while the worker serves further
    tasks, so an object stored in it lasts as long, with all it has learned.
    """
    shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get() -> T:
        if "made" not in shared.value:
            shared.value["made"] = make(*shared.value["arguments"])
        return shared.value["made"]

    return get
