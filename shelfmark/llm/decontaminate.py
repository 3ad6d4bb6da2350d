"""Benchmark passages in documents, found by their edit distance in words.

Windows as long as a benchmark item are embedded by random walks that repeat
or advance a word at each step (Chakraborty, Goldenberg and Koucky): sequences
within a small edit distance then agree in many places.  Sampling a few places
gives a hash; repeating that with new walks finds a passage with the wanted
recall, and its edit distance is then computed exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.shingles import mix, text_chunks, word_spans

SAMPLED = 2
AGREEMENT = 0.5
ITEMS_A_PASS = 20_000
_WINDOWS_A_STEP = 20_000
_WORDS_A_SEARCH = 500_000
_FILTER_BITS = 22
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def edits_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a part of ``words``, and where that part begins and ends."""
    width = len(words) + 1
    steps = np.arange(width)
    cost, begin = np.zeros(width, np.int64), steps.copy()
    for n, word in enumerate(item, 1):
        replaced = np.concatenate([[n], cost[:-1] + (words != word)])
        left_out = cost + 1
        best = np.minimum(replaced, left_out)
        origin = np.where(replaced <= left_out, np.concatenate([[0], begin[:-1]]), begin)
        reach = np.minimum.accumulate((best - steps) * width + steps)
        source = reach % width
        cost, begin = best[source] + steps - source, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class ItemIndex:
    """Benchmark items, hashed for the search of equally long windows."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, recall: float):
        self.max_edits = max_edits
        self.ids, self.words = [], []
        for item_id, text in items:
            data = _LETTERS[np.frombuffer((text or "").encode(), np.uint8)]
            words = word_spans(data, np.array([0, len(data)]))[0]
            if len(words):
                self.ids.append(item_id)
                self.words.append(words)
        repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
        self._seeds = mix(np.arange(1, repeats + 1, dtype=np.uint64))
        self._anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self._buckets: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        codes = defaultdict(list)
        grams = defaultdict(list)
        for i, words in enumerate(self.words):
            n, edits = len(words), self.allowed(len(words))
            size = max(1, min(3, (n - edits) // (edits + 1)))
            grams[size].append((self._grams(words, size), np.arange(n - size + 1), np.full(n - size + 1, n)))
            for r, code in enumerate(self._embed(words, np.zeros(1, np.int64), n)[:, 0].tolist()):
                codes[n, r].append((code, i))
        for key, found in codes.items():
            code, item = zip(*sorted(found), strict=True)
            self._buckets[key] = np.array(code, np.uint64), np.array(item)
        for size, found in grams.items():
            gram, at, n = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(gram, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[gram >> np.uint64(64 - _FILTER_BITS)] = True
            self._anchors[size] = gram[order], at[order], n[order], present

    def allowed(self, n: int) -> int:
        return int(self.max_edits * n)

    @staticmethod
    def _grams(words: np.ndarray, size: int) -> np.ndarray:
        total = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            total = mix(total) + words[k : len(words) - size + 1 + k]
        return mix(total)

    def _embed(self, words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Hash of the sampled places of every walk (rows) over every window (columns) of ``n`` words."""
        padded = np.concatenate([words, np.zeros(n + 1, np.uint64)])
        at = np.zeros((len(self._seeds), len(starts)), np.int64)
        code = np.zeros(at.shape, np.uint64)
        places = mix(self._seeds[:, None] + np.arange(SAMPLED, dtype=np.uint64)) % np.uint64(2 * n)
        for step in range(int(places.max()) + 1):
            word = np.where(at < n, padded[np.minimum(starts + at, len(padded) - 1)], np.uint64(0))
            for k in range(SAMPLED):
                chosen = places[:, k] == step
                code[chosen] = mix(code[chosen] + word[chosen] + np.uint64(k + 1))
            at += (mix(word + self._seeds[:, None] + np.uint64(step)) & np.uint64(1)).astype(np.int64)
        return code

    def windows(self, words: np.ndarray, first: np.ndarray) -> dict[int, np.ndarray]:
        """Where windows of each item length may hold an item, in the words of many documents.

        ``first`` says where each document begins.  With so few edits allowed,
        some run of the item's words must be left whole; a window is placed
        wherever such a run occurs.
        """
        found = defaultdict(list)
        for size, (gram, at, n, present) in self._anchors.items():
            if len(words) < size:
                continue
            here = self._grams(words, size)
            maybe = np.flatnonzero(present[here >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(gram, here[maybe], side) for side in ("left", "right"))
            hits = high - low
            entry = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            begins = first[np.searchsorted(first, maybe, "right") - 1]
            starts = np.maximum(np.repeat(maybe, hits) - at[entry], np.repeat(begins, hits))
            for length in np.unique(n[entry]):
                found[int(length)].append(starts[n[entry] == length])
        return {n: np.unique(np.concatenate(s)) for n, s in found.items()}

    def _candidates(self, words: np.ndarray, starts: np.ndarray, n: int) -> set[tuple[int, int]]:
        """(item, start) of windows whose hash equals an item's in some repetition."""
        found = set()
        for r, codes in enumerate(self._embed(words, starts, n)):
            known, items = self._buckets[n, r]
            low, high = (np.searchsorted(known, codes, side) for side in ("left", "right"))
            for w in np.flatnonzero(high > low).tolist():
                found.update((item, int(starts[w])) for item in items[low[w] : high[w]].tolist())
        return found

    def matches(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """By document and item: edits, first word and end of the closest occurrence."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for n, starts in self.windows(words, first).items():
            slack = self.allowed(n)
            for some in range(0, len(starts), _WINDOWS_A_STEP):
                for item, start in sorted(self._candidates(words, starts[some : some + _WINDOWS_A_STEP], n)):
                    doc = int(np.searchsorted(first, start, "right")) - 1
                    begin = max(start - slack, int(first[doc]))
                    near = words[begin : min(start + n + slack, int(first[doc + 1]))]
                    if np.isin(self.words[item], near).sum() < n - slack:
                        continue
                    edits, a, b = edits_within(self.words[item], near)
                    if edits <= slack and edits < best.get((doc, item), (n,))[0]:
                        best[doc, item] = edits, begin + a, begin + b
        return best


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.999
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in documents (``doc_id``, ``text``).

    An item occurs where at most ``max_edits`` of its words are inserted,
    left out or replaced; case and ASCII punctuation do not count.  Returns
    ``doc_id``, ``item_id``, ``n_edits``, and ``start`` and ``end`` of the
    closest occurrence in characters.  A passage at the largest distance is
    found with probability ``recall`` or more.  Null and blank texts match
    nothing.  Items are held in memory at most ``ITEMS_A_PASS`` at a time; a
    larger benchmark takes several passes over the documents.
    """

    def search(index: ItemIndex):
        def found_in(near: list[tuple]) -> pa.RecordBatch:
            rows: tuple[list, ...] = ([], [], [], [], [])
            first = np.cumsum([0] + [len(d[2]) for d in near])
            words = np.concatenate([np.zeros(0, np.uint64), *(d[2] for d in near)])
            for (doc, item), (edits, a, b) in sorted(index.matches(words, first).items()):
                doc_id, text, _, begin, end = near[doc]
                start, stop = begin[a - first[doc]], end[b - 1 - first[doc]]
                before = len(text[:start].decode())
                after = before + len(text[start:stop].decode())
                for column, value in zip(rows, (doc_id, index.ids[item], edits, before, after), strict=True):
                    column.append(value)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in rows], ["doc_id", "item_id", "n_edits", "start", "end"]
            )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near: list[tuple] = []
            waiting = 0
            for batch in batches:
                for first_row, data, offsets in text_chunks(batch.column(1)):
                    words, begin, end, first = word_spans(_LETTERS[data], offsets)
                    starts = np.concatenate([np.zeros(0, np.int64), *index.windows(words, first).values()])
                    for doc in np.unique(np.searchsorted(first, starts, "right") - 1).tolist():
                        a, b, at = first[doc], first[doc + 1], offsets[doc]
                        near.append((batch.column(0)[first_row + doc].as_py(), data[at : offsets[doc + 1]].tobytes(),
                                     words[a:b].copy(), begin[a:b] - at, end[a:b] + 1 - at))
                        waiting += b - a
                if waiting >= _WORDS_A_SEARCH:
                    yield found_in(near)
                    near, waiting = [], 0
            yield found_in(near)

        return run

    bound_text_batches(docs.sparkSession)
    passes = -(-max(benchmark.count(), 1) // ITEMS_A_PASS)
    found = None
    for k in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = [(r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()]
        one = docs.select("doc_id", "text").mapInArrow(
            search(ItemIndex(items, max_edits, recall)),
            "doc_id bigint, item_id bigint, n_edits bigint, start bigint, end bigint",
        )
        found = one if found is None else found.union(one)
    return found
