"""Exact similarity join of documents on word shingles, partitioned vertically.

All shingles have one global order: frequent ones last, otherwise by hash.

1. Documents with equal shingle sets form one class; only classes are compared.
2. Two sets that are similar enough share a shingle among the first few of
   each in the global order (the prefix).  Prefix postings give candidates.
3. The order of hashes is cut into ``FRAGMENTS`` ranges.  A candidate pair's
   overlap is counted separately in each range and summed, so a very long
   document is never compared in one piece.
4. Within a posting list every class is first paired with one leader, not
   with all others.  Only lists that still hold several components are then
   compared across those components, so a large group of near copies costs a
   number of comparisons in proportion to its size, and no link that would
   join two components is missed.
5. A bitmap of each set's parities bounds from below by how many shingles two
   sets differ.  Pairs that it rules out are never compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.components import connected_components
from shelfmark.llm.shingles import mix, shingle_sets, text_chunks
from shelfmark.session import run_dir, stored

SLOT_BITS = 18
FRAGMENTS = 16
PARITY_WORDS = 16
FOLDED_WORDS = 4


def _slot_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles of each of 2**18 hash classes occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes, _ = shingle_sets(data, offsets, width)
                total += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _classes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(running[at[1:]] - running[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _parities(hashes: np.ndarray, at: np.ndarray) -> pa.Array:
    """For each set, whether it holds an odd number of shingles of each hash class, as bits.

    Each shingle in only one of two sets changes one bit, so two sets differ in
    at least as many shingles as their bitmaps in bits.
    """
    n, bits = len(at) - 1, PARITY_WORDS * 64
    place = np.repeat(np.arange(n), np.diff(at)) * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * bits) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * PARITY_WORDS, PARITY_WORDS, dtype=np.int32), np.packbits(odd).view(np.int64))


def _signatures(docs: DataFrame, width: int, percent: int, heavy: np.ndarray) -> DataFrame:
    """Per document: set size, class (hash of the whole set), parities and prefix in the global order.

    A task gives the prefix of each class once, so copies add no postings.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                hashes, at = shingle_sets(data, offsets, width)
                sizes = np.diff(at)
                classes = _classes(hashes, at)
                order = (heavy[hashes >> np.uint64(64 - SLOT_BITS)] << np.uint64(58)) | (hashes >> np.uint64(6))
                fresh = np.array([not (c in seen or seen.add(c)) for c in classes.tolist()], bool)
                lengths = np.where((sizes > 0) & fresh, sizes - -(-percent * sizes // 100) + 1, 0)
                for a, b in zip(at[:-1], at[1:], strict=True):
                    order[a:b].sort()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                taken = np.repeat(at[:-1] - ends[:-1], lengths) + np.arange(ends[-1])
                prefix = pa.ListArray.from_arrays(ends.astype(np.int32), order[taken].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes),
                     pa.array(classes, mask=sizes == 0), _parities(hashes, at), prefix],
                    ["doc_id", "n_shingles", "class", "parities", "prefix"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, class bigint, parities array<bigint>, prefix array<bigint>"
    )


def _segments(docs: DataFrame, width: int) -> DataFrame:
    """The shingle set of each class, cut at fixed points of the hash range: (class, fragment, shingles).

    Rows whose text is not of the class that they are asked for give nothing.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                hashes, at = shingle_sets(data, offsets, width)
                same = _classes(hashes, at) == batch.column(0).slice(first, len(at) - 1).to_numpy()
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
                hashes, owner = hashes[same[owner]], owner[same[owner]]
                piece = owner * FRAGMENTS + np.searchsorted(pivots, hashes, "right")
                begins = np.flatnonzero(np.diff(piece, prepend=-1))
                rows = pa.array(first + owner[begins])
                bounds = np.append(begins, len(hashes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array((piece[begins] % FRAGMENTS).astype(np.int32)),
                     pa.ListArray.from_arrays(bounds, hashes.view(np.int64))],
                    ["class", "fragment", "shingles"],
                )

    return docs.select("class", "text").mapInArrow(cut, "class bigint, fragment int, shingles array<bigint>")


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Of candidate ``pairs`` (a, a_size, b, b_size), those that are similar enough."""
    left = segments.select(F.col("class").alias("a"), "fragment", F.col("shingles").alias("a_shingles"))
    right = segments.select(F.col("class").alias("b"), "fragment", F.col("shingles").alias("b_shingles"))
    partial = F.max(F.size(F.array_intersect("a_shingles", "b_shingles"))).alias("partial")
    pair = ["a", "b", "a_size", "b_size"]
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy(*pair, "fragment").agg(partial)
    counted = counted.groupBy(*pair).agg(F.sum("partial").alias("overlap"))
    return counted.filter(F.expr(f"100 * overlap >= {percent} * (a_size + b_size - overlap)")).select("a", "b")


def _folded(parities: str) -> Column:
    """Parities of fewer, larger hash classes: a shorter bitmap, which rules out less."""
    words = [[F.get(parities, i) for i in range(k, PARITY_WORDS, FOLDED_WORDS)] for k in range(FOLDED_WORDS)]
    return F.array(*[reduce(Column.bitwiseXOR, w) for w in words])


def _may_link(a: str, b: str, a_size: str, b_size: str, words: int, percent: int) -> Column:
    """Whether two sets with these bitmaps, of so many ``words``, and these sizes can be similar enough."""
    differ = sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(words)), F.lit(0))
    both = F.col(a_size) + F.col(b_size)
    return (both - differ) * (100 + percent) >= both * (2 * percent)


def _candidates(together: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` of (class, size) that share enough postings to be similar enough.

    The smaller set must have ``percent`` of the size of the larger.  Beyond its
    prefix a set of n has ceil(percent * n / 100) - 1 shingles; the overlap is at
    most the common postings and the larger of both such rests.
    """
    pair = [F.col(f"{s}.{c}").alias(n) for s, c, n in
            (("x", "class", "a"), ("x", "size", "a_size"), ("y", "class", "b"), ("y", "size", "b_size"))]
    counted = together.select(*pair).groupBy("a", "a_size", "b", "b_size").agg(F.count(F.lit(1)).alias("common"))
    rest = F.ceil(F.greatest("a_size", "b_size") * percent / 100) - 1
    enough = (F.col("common") + rest) * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent
    alike = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    return counted.filter(alike & enough).drop("common")


def ngram_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set
    of distinct ``width``-word shingles) and ``component_id`` (smallest
    ``doc_id`` that links lead to, its own included).

    Null and blank texts have no shingles and link with nothing.  Rows that
    share a ``doc_id`` count as one document with several texts.  A null
    ``doc_id`` belongs to no component of its own: it takes the smallest id
    linked with it, or null.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    folder = run_dir(spark, "ngram_join")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = _slot_counts(docs, width)
    mean = max(counts.sum() / len(counts), 1)
    heavy = np.clip(np.log2(np.maximum(counts, 1) / mean), 0, 31).astype(np.uint64)
    signatures = _signatures(docs, width, percent, heavy)
    # Prefixes are the bulk of the signatures and needed once, so they are not stored.
    signed = stored(signatures.drop("prefix"), f"{folder}/signatures")

    sized = signatures.select("class", F.col("n_shingles").alias("size"), F.explode("prefix").alias("shingle"))
    in_list = Window.partitionBy("shingle")
    lists = sized.withColumns({"first": F.min("class").over(in_list), "last": F.max("class").over(in_list)})
    postings = stored(lists.filter("first <> last").drop("first", "last").distinct(), f"{folder}/postings")

    first_doc = signed.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    parities = signed.filter("class is not null").groupBy("class").agg(F.first("parities").alias("parities"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{folder}/{name}_candidates")
        for side in "ab":
            pairs = pairs.join(parities.select(F.col("class").alias(side), F.col("parities").alias(f"{side}_parities")), side)
        close = _may_link("a_parities", "b_parities", "a_size", "b_size", PARITY_WORDS, percent)
        pairs = stored(pairs.filter(close).select("a", "b", "a_size", "b_size"), f"{folder}/{name}_pairs")
        chosen = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        # Stored first, so that Spark knows the size: where it is small, the texts are not shuffled.
        wanted = stored(first_doc.join(chosen, "class", "left_semi"), f"{folder}/{name}_docs")
        texts = docs.join(wanted, "doc_id")
        return _links(pairs, stored(_segments(texts, width), f"{folder}/{name}_segments"), percent)

    # An edited copy has shingles of its own, its original shares them all: originals make good leaders.
    central = postings.groupBy("class").agg((F.count(F.lit(1)) / F.max("size")).alias("shared"))
    ranked = postings.select("shingle", "class", "size").join(central, "class")
    leaders = ranked.groupBy("shingle").agg(F.max(F.struct("shared", "class", "size")).alias("x"))
    to_leader = postings.select("shingle", F.struct("class", "size").alias("y")).join(leaders, "shingle")
    to_leader = to_leader.filter("x.class <> y.class")
    stars = _candidates(to_leader, percent)
    same_id = signed.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b"))
    same_id = same_id.filter("doc_id is not null and a <> b").select("a", "b")
    links = stored(linked(stars, "star").union(same_id), f"{folder}/star_links")
    labels = connected_components(links, f"{folder}/star_groups")

    labelled = postings.join(labels.withColumnRenamed("node", "class"), "class", "left")
    labelled = stored(labelled.withColumn("label", F.coalesce("label", "class")), f"{folder}/labelled")
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo <> hi")
    open_lists = labelled.join(mixed.select("shingle"), "shingle", "left_semi")
    open_lists = open_lists.join(parities.select("class", _folded("parities").alias("folded")), "class")
    side = F.struct("class", "size", "label", "folded")
    left, right = (open_lists.select("shingle", side.alias(n)) for n in "xy")
    apart = F.expr("x.label < y.label") & _may_link("x.folded", "y.folded", "x.size", "y.size", FOLDED_WORDS, percent)
    across = _candidates(left.join(right, "shingle").filter(apart), percent)
    labels = connected_components(links.union(linked(across, "across")), f"{folder}/all")

    grouped = signed.select("doc_id", "n_shingles", "class").join(
        labels.withColumnRenamed("node", "class"), "class", "left"
    ).withColumn("label", F.coalesce("label", "class"))
    smallest = grouped.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
