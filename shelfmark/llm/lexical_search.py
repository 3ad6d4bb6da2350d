"""Ranked full-text search: every query against all documents, term at a time with limited accumulators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.shingles import text_chunks, word_spans
from shelfmark.session import run_dir, stored

ITEMS_A_PASS = 5_000
#: Bytes of terms stay as they are, all others become spaces: terms are runs of ASCII letters, digits and other characters.
_TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _part in (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", bytes(range(0x80, 0x100))):
    _TERM_BYTES[list(_part)] = list(_part)


@dataclass(frozen=True)
class Query:
    """An item and its terms, rarest first: numbers in the vocabulary and how often the item repeats each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By runs of texts: the first text, 64-bit hashes of all terms, and where each text's terms begin."""
    for row, data, offsets in text_chunks(texts):
        hashes, _, _, first = word_spans(_TERM_BYTES[data], offsets)
        yield row, hashes, first


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of every document in terms, and its counts of the terms in ``vocabulary`` (sorted hashes)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, first in _terms(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.searchsorted(first, known, "right") - 1
                pairs, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                doc, term = np.divmod(pairs, len(vocabulary))
                ends = pa.array(np.searchsorted(doc, np.arange(len(first))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(first) - 1),
                    pa.array(np.diff(first), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    )


class Postings:
    """Documents of one block by term, with the score that each gets from one occurrence of the term in a query."""

    def __init__(self, block: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        lengths, back = np.unique(block["length"].to_numpy(), return_inverse=True)
        norms = np.array([25 + 75 * int(n) * n_docs // n_terms for n in lengths], np.int64)[back]
        per_doc = np.diff(block["terms"].offsets.to_numpy())
        term, tf = (block[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(block.num_rows), per_doc)
        score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[doc]))
        order = np.argsort(term, kind="stable")
        self._doc, self._score = doc[order], score[order]
        self._starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self._highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self._highest, term, score)
        self._size = block.num_rows

    def best(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best, given ``k`` scores of ``least`` or more elsewhere.

        Terms are taken rarest first.  A document gets an accumulator at its
        first term, until all the remaining terms together could not lift a
        new one to the ``k``-th best partial score.  From then on only the
        accumulators at hand are updated, each to its exact score.
        """
        bounds = np.cumsum((self._highest[query.terms] * query.repeats)[::-1])[::-1]
        scores = np.zeros(self._size, np.int64)
        alive: np.ndarray | None = None
        for term, repeats, bound in zip(query.terms.tolist(), query.repeats.tolist(), bounds.tolist(), strict=True):
            docs, gain = (a[self._starts[term] : self._starts[term + 1]] for a in (self._doc, self._score))
            if alive is None and bound < least:
                alive = np.flatnonzero(scores)
            if alive is None:
                scores[docs] += gain * repeats
                if self._size >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
            elif len(docs):
                place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                scores[alive] += np.where(docs[place] == alive, gain[place] * repeats, 0)
        found = np.flatnonzero(scores >= max(least, 1))
        return found, scores[found]


def _search(postings: DataFrame, queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query in each task's share of the documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]
        for batch in batches:
            block = Postings(batch, weights, n_docs, n_terms)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            nameless = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for q, query in enumerate(queries):
                scores = best[q][1]
                docs, found = block.best(query, k, int(scores[k - 1]) if len(scores) == k else 0)
                joined = [np.concatenate(p) for p in zip(best[q], (ids[docs], found, nameless[docs]), strict=True)]
                order = np.lexsort((joined[0], joined[2], -joined[1]))[:k]
                best[q] = tuple(column[order] for column in joined)
        each = [len(scores) for _, scores, _ in best]
        ids, scores, nameless = (np.concatenate(column) for column in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(queries)), each), pa.int32()),
            pa.array(q.item_id for q, n in zip(queries, each, strict=True) for _ in range(n)).cast(pa.int64()),
            pa.array(ids, mask=nameless),
            pa.array(scores),
        ], ["query", "item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "query int, item_id bigint, doc_id bigint, score bigint")


def _rank(docs: DataFrame, items: list[tuple[int | None, str]], k: int, folder: str) -> DataFrame | None:
    """Ranking for items that fit in memory; none if no item or no document has a term."""
    hashed = [
        (items[row + i][0], *np.unique(hashes[first[i] : first[i + 1]], return_counts=True))
        for row, hashes, first in _terms(pa.array([text for _, text in items], pa.string()))
        for i in range(len(first) - 1)
    ]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h, _ in hashed)]))
    if not len(vocabulary):
        return None
    postings = stored(_count_terms(docs, vocabulary), folder)
    totals = postings.filter("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    if not totals[0]:
        return None
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for df in frequency.tolist()]
    queries = []
    for item_id, hashes, repeats in hashed:
        terms = np.searchsorted(vocabulary, hashes)
        order = np.lexsort((terms, frequency[terms]))
        queries.append(Query(item_id, terms[order], repeats[order]))
    return _search(postings, queries, np.array(weights, np.int64), *totals, k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for
    scores above 0; equal scores by ascending ``doc_id``, null ones last.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z is lower-cased.  The score sums, over the item's terms with
    repeats, the term's rarity times its saturated frequency in the document,
    where long documents count less; all in 64-bit integers, so it does not
    depend on the order of the work.

    Null and empty texts match nothing, but a document that repeats counts as
    often as it occurs.  Items equal in both columns are ranked once; those
    that share only an ``item_id`` are ranked separately.  Items are held in
    memory at most ``ITEMS_A_PASS`` at a time; more take several passes over
    the documents.
    """
    folder = run_dir(docs.sparkSession, "lexical_search")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("text is not null").distinct()
    passes = -(-max(items.count(), 1) // ITEMS_A_PASS)
    found = docs.sparkSession.createDataFrame([], "query int, item_id bigint, doc_id bigint, score bigint, pass int")
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        ranked = _rank(docs, [(r["item_id"], r["text"]) for r in part.collect()], k, f"{folder}/{i}")
        found = found if ranked is None else found.union(ranked.withColumn("pass", F.lit(i)))
    order = Window.partitionBy("pass", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
