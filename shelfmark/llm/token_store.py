"""Token ids of documents in packed binary files, written and read in parallel.

A file holds, one after the other: ``MAGIC``; the 64-bit words of Simple-8b
coded ids, in sections of at most about ``SECTION_IDS`` ids; an Arrow stream
with one row per document (``doc_id``, ``n_tokens``); an Arrow stream with one
row per section (``n_ids``, ``words``, and ``blocks``: where each block of ids
begins); the byte lengths of both streams as 64-bit integers.  All numbers are
little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm import simple8b
from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.files import create, locate
from shelfmark.llm.tokens import word_tokenizer
from shelfmark.session import run_dir, stored

MAGIC = b"IDS8B\x00\x00\x01"
SECTION_IDS = 1 << 18
FILE_IDS = 1 << 25


class _Writer:
    """Writes documents to one file."""

    def __init__(self, uri: str):
        self.uri, self.n_ids = uri, 0
        self._out = create(uri)
        self._out.write(MAGIC)
        self._docs: tuple[list, list] = ([], [])
        self._sections: tuple[list, list, list] = ([], [], [])
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs[0].append(doc_id)
        self._docs[1].append(len(ids))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        if self._n_waiting >= SECTION_IDS:
            self._flush()

    def _flush(self) -> None:
        words, blocks = simple8b.encode(np.concatenate(self._waiting))
        self._out.write(words.astype("<u8").tobytes())
        for column, value in zip(self._sections, (self._n_waiting, len(words), blocks.tolist()), strict=True):
            column.append(value)
        self._waiting, self._n_waiting = [], 0

    def close(self) -> tuple[str, int, int]:
        if self._waiting:
            self._flush()
        docs = pa.table([pa.array(c, pa.int64()) for c in self._docs], ["doc_id", "n_tokens"])
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        sections = pa.table([pa.array(c, k) for c, k in zip(self._sections, kinds, strict=True)],
                            ["n_ids", "words", "blocks"])
        lengths = []
        for table in (docs, sections):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            lengths.append(self._out.write(sink.getvalue()))
        self._out.write(np.array(lengths, "<i8").tobytes())
        self._out.close()
        return self.uri, len(self._docs[0]), self.n_ids


def read_ids(uri: str) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
    """Documents of one file in order, each with its ids in pieces of at most a section."""
    system, path = locate(uri)
    with system.open_input_file(path) as file:
        size = file.size()
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{uri} is not a file of token ids")
        n_docs, n_sections = np.frombuffer(file.read_at(16, size - 16), "<i8").tolist()
        docs = pa.ipc.open_stream(file.read_at(n_docs, size - 16 - n_sections - n_docs)).read_all()
        sections = pa.ipc.open_stream(file.read_at(n_sections, size - 16 - n_sections)).read_all().to_pylist()
        at, ids, left = len(MAGIC), np.zeros(0, "<u4"), iter(sections)

        def take(n: int) -> Iterator[np.ndarray]:
            nonlocal at, ids
            while n:
                if not len(ids):
                    section = next(left)
                    words = np.frombuffer(file.read_at(8 * section["words"], at), "<u8")
                    at += 8 * section["words"]
                    ids = simple8b.decode(words, np.array(section["blocks"]), section["n_ids"]).astype("<u4")
                piece, ids = ids[:n], ids[n:]
                n -= len(piece)
                yield piece

        for doc_id, n_tokens in zip(docs["doc_id"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
            yield doc_id, take(n_tokens)


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending order of ``doc_id``.

    Returns one row per file in that order: (part, number, uri, n_docs,
    n_ids).  Documents are range-partitioned by id, so every task writes its
    own files; a task that is repeated writes new ones, and only those
    returned here count.  Null texts are empty; null ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), word_tokenizer(tokenizer)
        end = np.array([end_id], "<u4")
        files, writer = [], None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    writer = _Writer(f"{folder}/{part:06d}-{len(files):04d}-{uuid.uuid4().hex}.ids")
                writer.add(doc_id, np.concatenate([words.ids(text.as_py() or ""), end]))
                if writer.n_ids >= FILE_IDS:
                    files.append(writer.close())
                    writer = None
        if writer is not None:
            files.append(writer.close())
        rows = [(part, k, *f) for k, f in enumerate(files)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("part", "number", "uri", "n_docs", "n_ids"), r, strict=True)) for r in rows],
            schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("uri", pa.string()),
                              ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
        )

    bound_text_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part int, number int, uri string, n_docs bigint, n_ids bigint")
    return stored(files, f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files that ``write_token_ids`` returned: one row per document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id; ``ids_crc32`` is the checksum of those ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows: tuple[list, ...] = ([], [], [], [])
                for doc_id, pieces in read_ids(uri):
                    n, check = 0, 0
                    for ids in pieces:
                        n, check = n + len(ids), zlib.crc32(ids.tobytes(), check)
                    for column, value in zip(rows, (doc_id, start, n, check), strict=True):
                        column.append(value)
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in rows], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("uri", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(max(files.count(), 1))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_and_read(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` to a new folder of token files and read them back, a row per document."""
    return read_token_files(write_token_ids(docs, run_dir(docs.sparkSession, "token_ids"), tokenizer, end_id))
