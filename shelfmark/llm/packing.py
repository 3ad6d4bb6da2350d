"""Packing documents into training sequences of fixed length, with a bounded number of open ones."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.tokens import word_tokenizer
from shelfmark.session import run_dir, stored

OPEN_SEQUENCES = 2048
PIECES_PER_TASK = 60_000


class OpenSequences:
    """Best fit among a bounded number of open sequences.

    Bit f of ``_free`` says that some open sequence has f tokens free, so the
    tightest fit is one shift and one lowest bit away.  When a piece fits
    nowhere and all are open, the fullest closes.
    """

    def __init__(self, length: int, most_open: int):
        self._length, self._most_open = length, most_open
        self._free, self._n_open, self._next = 0, 0, 0
        self._by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, fits: int) -> int:
        """Remove an open sequence with ``fits`` tokens free."""
        same = self._by_free[fits]
        sequence = same.pop()
        if not same:
            self._free &= ~(1 << fits)
        self._n_open -= 1
        return sequence

    def place(self, n: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``n`` tokens."""
        fitting = self._free >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._n_open == self._most_open:
                self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self._length, self._next
            self._next += 1
        if free > n:
            self._by_free[free - n].append(sequence)
            self._free |= 1 << (free - n)
            self._n_open += 1
        return sequence, self._length - free


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Token ids of every text and ``end_id``, cut every ``length``: (doc_id, piece, start, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(tokenizer), np.array([end_id], "<u4")
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([words.ids(text.as_py() or ""), end])
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    for column, value in zip(
                        rows, (doc_id, piece, start, len(part), zlib.crc32(part.tobytes())), strict=True
                    ):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens; only longer ones are cut.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; a null text is empty and
    still has its end id.  Returns one row per piece with its ``sequence_id``
    and ``offset`` there; a sequence is filled from 0 without gaps.  Full
    pieces are sequences of their own.  The others are dealt evenly and at
    random (but the same way each time) to tasks of about ``PIECES_PER_TASK``,
    each of which keeps at most ``OPEN_SEQUENCES`` open.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        still_open = OpenSequences(length, OPEN_SEQUENCES)
        for batch in batches:
            placed = np.array([still_open.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1].copy())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    bound_text_batches(docs.sparkSession)
    folder = run_dir(docs.sparkSession, "pack_sequences")
    pieces = stored(cut_pieces(docs, tokenizer, end_id, length), f"{folder}/pieces")
    tasks = -(-max(pieces.count(), 1) // PIECES_PER_TASK)
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(tasks, order).sortWithinPartitions(order, "doc_id", "piece", "ids_crc32")
    return dealt.mapInArrow(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
