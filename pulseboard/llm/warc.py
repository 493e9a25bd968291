"""WARC archives that store each payload once.

Record headers are grouped by payload digest; the smallest page id of a group keeps its
payload as a ``response`` record, every other page becomes a ``revisit`` record that refers
to it.  Archives are gzip files with one member per record, as WARC readers expect.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.files import one_task_per_file, open_file, write_file
from pulseboard.llm.hot_groups import group_minima, join_groups
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import read_table

END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Columns page_id, url, payload, digest and refers_to (null: the page keeps its payload).

    Payloads are the UTF-8 bytes of ``html``, null counting as empty.  Those shorter than
    ``min_bytes`` are never replaced.  A repeated page id with an equal payload keeps it each
    time; pages with a null id refer to the group's first page, if that has an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"),
                           F.unhex(F.sha2(payload, 256)).alias("digest"))
    long = records.where(F.length("payload") >= min_bytes)
    shared = group_minima(long, "digest", "page_id", "first_page").where(F.col("group_rows") > 1)
    resolved = join_groups(records, shared, "digest", "page_id", "first_page")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    return resolved.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END, 6, mtime=0)


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_record(row: dict, date: str) -> bytes:
    payload, refers_to = row["payload"], row["refers_to"]
    # Control characters and spaces would break the header line.
    url = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row["url"] or "")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _page_urn(row["page_id"])),
        ("WARC-Date", date),
        ("WARC-Target-URI", url or "about:blank"),
        ("WARC-Payload-Digest", f"sha256:{row['digest'].hex()}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record(fields, http + payload)
    return _record([*fields, ("WARC-Refers-To", _page_urn(refers_to)), ("WARC-Profile", PROFILE)], http)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, written_at: datetime | None = None) -> None:
    """Write one record per page to archives in ``folder``, and the list of archives to ``folder/list``.

    Every task writes one archive.  The list is a table that Spark commits, so it names
    finished archives only.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    run = uuid.uuid4().hex[:12]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"{run}-{TaskContext.get().partitionId():06d}.warc.gz", 0
        filled = (b for b in batches if b.num_rows)
        if (first := next(filled, None)) is None:
            return

        def records() -> Iterator[bytes]:
            nonlocal count
            yield _record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:archive:{name}>"), ("WARC-Date", date),
                           ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
            for batch in itertools.chain([first], filled):
                for i in range(batch.num_rows):
                    yield _page_record({c: batch[c][i].as_py() for c in batch.schema.names}, date)
                    count += 1

        write_file(folder, name, records())
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    resolve_revisits(pages, min_bytes).mapInArrow(write, "file string, records bigint").write.parquet(f"{folder}/list")


def _read_fields(source: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read_archive(raw, with_payload: bool) -> Iterator[dict]:
    """Records of one archive; a response whose payload does not have its digest is an error."""
    source = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
    while source.readline():
        fields = _read_fields(source)
        block = source.read(int(fields["content-length"]))
        source.read(len(END))
        if fields["warc-type"] == "warcinfo":
            continue
        body = io.BytesIO(block)
        body.readline()
        length, digest = int(_read_fields(body)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
        payload = body.read() if fields["warc-type"] == "response" else None
        if payload is not None and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield {"page_id": _page_of(fields["warc-record-id"]), "url": fields["warc-target-uri"],
               "record_type": fields["warc-type"], "payload_bytes": length, "payload_digest": digest,
               "refers_to": _page_of(fields.get("warc-refers-to")), "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives that ``folder/list`` names, one row each.

    ``payload`` is null for revisits, and for all records without ``with_payload``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with open_file(folder, name) as raw:
                    for row in _read_archive(raw, with_payload):
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = spark.read.schema("file string, records bigint").parquet(f"{folder}/list")
    return one_task_per_file(archives.select("file")).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records found in the archives."""
    folder = new_run_dir(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).drop("payload", "url")
