"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from pulseboard.session import new_run_dir


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write ``folder/name`` from ``chunks``; readers see the whole file or none.

    A task may run more than once.  Each attempt writes under a name of its own and
    renames the file at its end; the first attempt to finish wins.
    """
    store, base = FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    final, attempt = f"{base}/{name}", f"{base}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    if store.get_file_info(final).type == FileType.NotFound:
        store.move(attempt, final)
    else:
        store.delete_file(attempt)


def open_file(folder: str, name: str):
    """A seekable binary reader of ``folder/name``."""
    store, base = FileSystem.from_uri(folder)
    return store.open_input_file(f"{base}/{name}")


def one_task_per_file(files: DataFrame) -> DataFrame:
    """Spread a table with a ``file`` column so that files are read side by side."""
    return files.repartition(max(1, files.count()), "file")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint storage and read it from there.

    What it took to make the table is done once and isn't repeated when executors are lost.
    """
    folder = new_run_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
