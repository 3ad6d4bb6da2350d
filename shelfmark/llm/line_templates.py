"""Lines that recur across documents, found as templates in a tree of fixed depth.

A line's path in the tree is its number of tokens and its leading tokens;
tokens with a digit are variable fields from the start.  Lines that meet at a
leaf and agree in most tokens share a template, in which the rest is variable.
A leaf with many lines is merged in parts first, then the templates of its parts
are merged in the same way, so a template is found however many lines it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.shingles import mix, text_chunks, word_spans
from shelfmark.session import run_dir, stored

DEPTH = 4
PART_LINES = 2000
VARIABLE = 0
_FIELD = np.uint64(0x5EED)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of some documents: owner, number in it, first token; and the tokens, fields made equal."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    starts = np.union1d(breaks, offsets[:-1][np.diff(offsets) > 0])
    owner = np.searchsorted(offsets, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    words, begin, end, first = word_spans(data, np.append(starts, len(data)))
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    words[digits[end + 1] > digits[begin]] = _FIELD
    return owner, number, first, words


def _lines(docs: DataFrame, with_tokens: bool) -> DataFrame:
    """Every line with a token: document key, line number, hash of its tokens, hash of its path and, if asked, 16 bits a token."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_chunks(batch.column(1)):
                if not len(data):
                    continue
                owner, number, first, words = _tokens(data, offsets)
                sizes = np.diff(first)
                place = np.arange(len(words)) - np.repeat(first[:-1], sizes)
                mixed = mix(words + mix(place.astype(np.uint64) + np.uint64(1)))
                running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
                path, line = [mix(running[np.minimum(first[:-1] + d, first[1:])] - running[first[:-1]]
                                  + sizes.astype(np.uint64)).view(np.int64)[sizes > 0] for d in (DEPTH, 1 << 40)]
                rows = pa.array((first_row + owner)[sizes > 0])
                columns = [batch.column(0).take(rows), pa.array(number[sizes > 0].astype(np.int32)), pa.array(line),
                           pa.array(path)]
                names = ["doc", "number", "line", "path"]
                if with_tokens:
                    bounds = np.append(first[:-1][sizes > 0], len(words)).astype(np.int32)
                    short = np.maximum(words >> np.uint64(48), VARIABLE + 1).astype(np.uint16).view(np.int16)
                    columns.append(pa.ListArray.from_arrays(bounds, short))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc bigint, number int, line bigint, path bigint"
    return docs.select("doc", "text").mapInArrow(read, schema + ", tokens array<smallint>" * with_tokens)


def merge_lines(tokens: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Template of each row of ``tokens`` (equally long lines or templates): the row number of its first line.

    Rows come in a fixed order.  Each joins the template that it agrees with
    most, if in at least ``agree`` of the positions; there, what differs
    becomes ``VARIABLE``, which agrees with nothing.  Also returns the tokens of
    the templates, in the order of their first lines.
    """
    template_of = np.zeros(len(tokens), np.int64)
    templates = np.zeros_like(tokens)
    firsts: list[int] = []
    for row, line in enumerate(tokens):
        n = len(firsts)
        same = ((templates[:n] == line) & (line != VARIABLE)).sum(axis=1)
        best = int(same.argmax()) if n else -1
        if n and same[best] >= agree * len(line):
            templates[best][templates[best] != line] = VARIABLE
        else:
            best = n
            templates[n] = line
            firsts.append(row)
        template_of[row] = firsts[best]
    return template_of, templates[: len(firsts)]


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first three columns, cut anew so that rows equal in these stay together."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if held and (keys[:, 0] != key).any():
            cuts = np.append(0, cuts)
        last = int(cuts[-1]) if len(cuts) else 0
        if len(cuts):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
        key = keys[:, -1]
    if held:
        yield pa.concat_batches(held)


def _merge_parts(lines: DataFrame, agree: float) -> DataFrame:
    """Lines or templates (``path``, ``n``, ``part``, ``line``, ``tokens``) with their ``template``; its tokens are at its first line."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_parts(batches):
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            line, tokens = batch.column(3).to_numpy(), batch.column(4).flatten().to_numpy().copy()
            offsets = np.append(0, np.cumsum(keys[1]))
            bounds = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            template = np.empty_like(line)
            for a, b in zip([0, *bounds], [*bounds, len(line)], strict=True):
                part = tokens[offsets[a] : offsets[b]].reshape(b - a, -1)
                found, merged = merge_lines(part, agree)
                part[np.unique(found)] = merged
                template[a:b] = line[a:b][found]
            column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(template), column],
                                             ["path", "n", "part", "line", "template", "tokens"])

    dealt = lines.select("path", "n", "part", "line", "tokens").repartition("path", "n", "part")
    schema = "path bigint, n int, part bigint, line bigint, template bigint, tokens array<smallint>"
    return dealt.sortWithinPartitions("path", "n", "part", "line").mapInArrow(merge, schema)


def find_templates(variants: DataFrame, folder: str, agree: float) -> DataFrame:
    """Template (``template``, the hash of its first line) of every distinct line (``path``, ``line``, ``tokens``).

    The parts of a large leaf are merged in parallel, then their templates in one
    task; its time grows with the square of the number of templates left.
    """
    variants = variants.withColumn("n", F.size("tokens"))
    leaves = variants.groupBy("path", "n").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    leaves = stored(leaves, f"{folder}/leaves")
    # Part -1 is a whole leaf; the others are merged once more.
    part = F.when(F.col("lines") <= PART_LINES, F.lit(-1)).otherwise(F.expr(f"pmod(line, ceil(lines / {PART_LINES}))"))
    parts = _merge_parts(variants.join(leaves, ["path", "n"]).withColumn("part", part.cast("bigint")), agree)
    parts = parts.withColumn("tokens", F.when(F.expr("part >= 0 and line = template"), F.col("tokens")))
    parts = stored(parts, f"{folder}/parts")
    wholes = _merge_parts(parts.filter("tokens is not null").withColumn("part", F.lit(-1).cast("bigint")), agree)
    wholes = stored(wholes.select(F.col("line").alias("template"), F.col("template").alias("whole")), f"{folder}/wholes")
    merged = parts.join(wholes, "template", "left").select("line", F.coalesce("whole", "template").alias("template"))
    alone = variants.join(leaves, ["path", "n"], "left_anti").select("line", F.col("line").alias("template"))
    return alone.union(merged)


def recurring_lines(docs: DataFrame, folder: str, min_docs: int, agree: float) -> DataFrame:
    """Lines (``doc``, ``number``) to drop: of a template in ``min_docs`` or more documents, all but one document's."""
    places = stored(_lines(docs, False), f"{folder}/places")
    shared = places.groupBy("path").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a <> b").select("path")
    # Stored, so that Spark knows the size: where it is small, the lines are not shuffled to find the shared ones.
    shared = stored(shared, f"{folder}/shared")
    variants = _lines(docs, True).join(shared, "path", "left_semi").groupBy("path", "line").agg(F.first("tokens").alias("tokens"))
    templates = stored(find_templates(stored(variants, f"{folder}/variants"), folder, agree), f"{folder}/templates")
    placed = places.select("doc", "number", "line").join(templates, "line")
    in_docs = placed.select("template", "doc").distinct().groupBy("template").agg(
        F.count(F.lit(1)).alias("docs"), F.min("doc").alias("keeper")
    )
    recurring = stored(in_docs.filter(F.col("docs") >= min_docs), f"{folder}/recurring")
    return placed.join(recurring, "template").filter("doc <> keeper").select("doc", "number")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, agree: float = 0.7) -> DataFrame:
    """Remove from ``text`` the lines whose template recurs in ``min_docs`` or more documents.

    One of those documents, always the same, keeps its lines, so nothing is lost
    from the corpus; a passage that only two documents share stays in both.  Every
    other column is kept and ``n_lines_dropped`` is added.  Blank lines stay
    where they are, a null text stays null, rows that repeat ``doc_id`` and
    text count as one document.
    """
    bound_text_batches(docs.sparkSession)
    folder = run_dir(docs.sparkSession, "line_templates")
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.xxhash64("text"))
    keyed = docs.withColumn("_doc", F.xxhash64(key))
    texts = keyed.filter("text is not null").select(F.col("_doc").alias("doc"), "text")
    drops = recurring_lines(texts, folder, min_docs, agree).groupBy("doc").agg(F.collect_set("number").alias("_drop"))
    drops = stored(drops, f"{folder}/drops")

    @F.pandas_udf("string")
    def without(texts: pd.Series, drop: pd.Series) -> pd.Series:
        def rest(text: str, numbers: np.ndarray | None) -> str:
            if numbers is None:
                return text
            gone = set(numbers.tolist())
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([rest(t, d) for t, d in zip(texts, drop, strict=True)], dtype=object)

    # Any document may have lines to drop, so the drops grow with the texts and are never sent to the driver.
    joined = keyed.join(drops.withColumnRenamed("doc", "_doc").hint("merge"), "_doc", "left")
    # Spark runs a deterministic function again for every filter on its result, with another Python process a task.
    rest = without.asNondeterministic()("text", "_drop")
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(rest)
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "n_lines_dropped"]
    return joined.select(*columns, F.coalesce(F.size("_drop"), F.lit(0)).alias("n_lines_dropped"))
