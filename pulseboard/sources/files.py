"""Small file-system helpers over the Hadoop FileSystem of the session, so they
work on any storage Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for an existing folder, false for a file or a path that doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path_exists(spark, path) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def committed(spark: SparkSession, folder: str) -> bool:
    """True once a Spark write into ``folder`` has committed (``_SUCCESS`` exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def committed_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers n, ascending, of which ``folder/<prefix><n>`` holds a committed Spark write."""
    if not path_exists(spark, folder):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    names = [e.getPath().getName() for e in entries]
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and committed(spark, f"{folder}/{n}"))
