"""Token ids of documents in seekable Zstandard files.

A file holds the ids of its documents one after the other, as little-endian unsigned 32-bit
integers, cut into independent frames of equal size.  Behind them stand two skippable frames that
any Zstandard reader passes over: the documents' ids and lengths, and the seek table of the
seekable format, with the sizes and a checksum of every frame.  A reader decompresses only the
frames that hold the documents it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseboard.llm.bpe import FragmentEncoder
from pulseboard.llm.files import one_task_per_file, open_file, write_file
from pulseboard.llm.workers import kept_by_workers
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import read_table

FRAME_BYTES = 1 << 18
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, ENTRY_BYTES = "<III", 12  # compressed size, decompressed size, checksum
FOOTER, FOOTER_BYTES = "<IBI", 9  # number of frames, flags, magic number
CHECKSUMS = 0x80  # the footer's flag for entries with checksums
FILES = "number int, file string, documents bigint, tokens bigint"


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def seekable(parts: Iterator[bytes], index: list[tuple[int | None, int]]) -> Iterator[bytes]:
    """The bytes of a file whose content is ``parts``; ``index`` is read when they are exhausted."""
    compressor, entries, held = zstandard.ZstdCompressor(level=3), [], bytearray()

    def frame(content: bytes) -> bytes:
        packed = compressor.compress(content)
        entries.append((len(packed), len(content), xxh64_intdigest(content) & 0xFFFFFFFF))
        return packed

    for part in parts:
        held += part
        for start in range(0, len(held) - FRAME_BYTES + 1, FRAME_BYTES):
            yield frame(bytes(held[start : start + FRAME_BYTES]))
        del held[: len(held) // FRAME_BYTES * FRAME_BYTES]
    if held:
        yield frame(bytes(held))
    table = pa.table({"doc_id": pa.array([d for d, _ in index], pa.int64()), "n_tokens": pa.array([n for _, n in index], pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    packed = _skippable(INDEX_MAGIC, compressor.compress(sink.getvalue().to_pybytes()))
    entries.append((len(packed), 0, xxh64_intdigest(b"") & 0xFFFFFFFF))
    yield packed
    yield _skippable(SEEK_MAGIC, b"".join(struct.pack(ENTRY, *e) for e in entries) + struct.pack(FOOTER, len(entries), CHECKSUMS, FOOTER_MAGIC))


def read_seekable(source, wanted: Collection[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document's id, place of its first token in the file and token bytes, in file order.

    With ``wanted``, only those documents; frames that hold none of them are not read.
    """
    size = source.size()
    source.seek(size - FOOTER_BYTES)
    count, _, magic = struct.unpack(FOOTER, source.read(FOOTER_BYTES))
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table")
    source.seek(size - FOOTER_BYTES - count * ENTRY_BYTES)
    entries = np.frombuffer(source.read(count * ENTRY_BYTES), "<u4").reshape(-1, 3).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(entries[:, 0])])
    decompressor = zstandard.ZstdDecompressor()
    source.seek(int(starts[count - 1]) + 8)
    index = pa.ipc.open_stream(decompressor.decompress(source.read(int(entries[-1, 0]) - 8))).read_all()
    current, content = -1, b""

    def frame(number: int) -> bytes:
        nonlocal current, content
        if number != current:
            source.seek(int(starts[number]))
            content = decompressor.decompress(source.read(int(entries[number, 0])), max_output_size=int(entries[number, 1]))
            if xxh64_intdigest(content) & 0xFFFFFFFF != entries[number, 2]:
                raise ValueError(f"damaged frame {number}")
            current = number
        return content

    start = 0
    for doc_id, n_tokens in zip(index["doc_id"].to_pylist(), index["n_tokens"].to_pylist(), strict=True):
        if wanted is None or doc_id in wanted:
            low, high = 4 * start, 4 * (start + n_tokens)
            parts = [frame(k)[max(0, low - k * FRAME_BYTES) : high - k * FRAME_BYTES]
                     for k in range(low // FRAME_BYTES, -(-high // FRAME_BYTES))] if n_tokens else []
            yield doc_id, start, b"".join(parts)
        start += n_tokens


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order, ``end_id`` after each.

    A null text counts as empty and a null id comes first; documents that share an id are ordered
    by text.  Each task writes one file.  ``folder/list`` is a table of the finished files.
    """
    encoder = kept_by_workers(documents.sparkSession, FragmentEncoder, Path(tokenizer_file).read_text(encoding="utf-8"))
    run = uuid.uuid4().hex[:12]
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index = TaskContext.get().partitionId(), []

        def contents() -> Iterator[bytes]:
            for batch in batches:
                texts = (text.as_py() for text in batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder().encode(texts), strict=True):
                    index.append((doc_id, len(ids) // 4 + 1))
                    yield ids + end

        name = f"{run}-{number:06d}.zst"
        write_file(folder, name, seekable(contents(), index))
        yield pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int32()), "file": [name], "documents": [len(index)],
                                          "tokens": [sum(n for _, n in index)]})

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/list")


def read_tokens(spark: SparkSession, folder: str, wanted: Collection[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of the files in ``folder``: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the tokens of all documents before, over all files.  ``wanted`` names the
    documents to read (default: all); ``ids`` is null without ``with_ids``.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/list")
    # One row per file, so a single ordered window stays small.
    before = F.sum("tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        ("ids", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset in zip(batch["file"].to_pylist(), batch["before"].to_pylist(), strict=True):
                rows, held = [], 0
                with open_file(folder, name) as source:
                    for doc_id, start, ids in read_seekable(source, wanted):
                        rows.append((doc_id, offset + start, len(ids) // 4, zlib.crc32(ids), np.frombuffer(ids, "<u4") if with_ids else None))
                        held += len(ids) * with_ids + 100
                        if held > 1 << 24:
                            yield _batch(rows, schema)
                            rows, held = [], 0
                yield _batch(rows, schema)

    return one_task_per_file(placed).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<bigint>")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def store_tokens(spark: SparkSession, documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token ids to files in a new shared folder and list what the files hold."""
    folder = new_run_dir(spark, "tokens")
    write_tokens(documents, folder, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_tokens(spark, folder, with_ids=False).drop("ids")


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back."""
    return store_tokens(spark, read_table(spark, sf_dir, "documents"))
