"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.batches import bound_text_batches

UNDETERMINED = "und"
LONGEST_GRAM = 5
_WORD = re.compile(r"[^\W\d_]+")
_MEMO_WORDS = 200_000


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def count_pieces(docs: DataFrame) -> DataFrame:
    """Words (``size`` 0) and character n-grams (``size`` 1 to 5) per language: (lang, size, piece, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words.update((lang, w) for w in _WORD.findall(text.lower()))
            found: Counter = Counter()
            for (lang, word), n in words.items():
                found[lang, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        found[lang, size, gram] += n
            langs, sizes, pieces = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(pieces, pa.string()),
                 pa.array(found.values(), pa.int64())],
                ["lang", "size", "piece", "n"],
            )

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, size int, piece string, n bigint")
    return counted.groupBy("lang", "size", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies of words and character n-grams per language."""

    def __init__(self, languages: list[str], rows: list[dict[str, int]], logs: np.ndarray):
        """``rows`` has, for words and for each n-gram size, the row of each piece in ``logs``."""
        self.languages, self.rows, self.logs = languages, rows, logs
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((1024, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.rows, self.logs)

    def score_word(self, word: str) -> np.ndarray:
        """Log frequency per language of the word, or the mean over its longest known n-grams."""
        known = self.rows[0].get(word)
        if known is not None:
            return self.logs[known]
        for size in range(LONGEST_GRAM, 0, -1):
            rows = self.rows[size]
            found = [rows[g] for g in _grams(word, size) if g in rows]
            if found:
                return self.logs[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        row = self._rows[word] = len(self._rows)
        if row == len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
        self._scores[row] = self.score_word(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its posterior probability; ``und`` and 0 for a text without letters."""
        words = _WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self._rows) > _MEMO_WORDS:
            self._forget()
        rows = [r if (r := self._rows.get(w)) is not None else self._row(w) for w in words]
        total = self._scores[rows].sum(axis=0)
        share = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def train_language_model(labelled: DataFrame, docs_per_language: int = 2000, max_pieces: int = 15_000) -> LanguageModel:
    """Learn from ``labelled`` rows (``doc_id``, ``text``, ``lang``).

    The sample is bounded: about ``docs_per_language`` documents of each
    language, chosen by a hash of their id, and of each language's words and
    n-gram sizes the ``max_pieces`` most frequent.  Rows with a null text or
    language teach nothing.
    """
    bound_text_batches(labelled.sparkSession)
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros((0, 0)))
    place = (F.xxhash64(F.col("doc_id")).bitwiseAND(F.lit((1 << 30) - 1))) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    chosen = labelled.filter(place <= share[F.col("lang")])
    frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "piece")
    counted = count_pieces(chosen).withColumn("rank", F.row_number().over(frequent)).filter(F.col("rank") <= max_pieces)
    rows = counted.select("lang", "size", "piece", "n").toArrow().to_pylist()
    languages = sorted({r["lang"] for r in rows})
    at = {lang: i for i, lang in enumerate(languages)}
    pieces: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    for r in rows:
        pieces[r["size"]].setdefault(r["piece"], sum(map(len, pieces)))
    counts = np.full((sum(map(len, pieces)), len(languages)), 0.5)
    totals = np.ones((LONGEST_GRAM + 1, len(languages)))
    for r in rows:
        counts[pieces[r["size"]][r["piece"]], at[r["lang"]]] += r["n"]
        totals[r["size"], at[r["lang"]]] += r["n"]
    for size, known in enumerate(pieces):
        of_size = np.fromiter(known.values(), np.int64, len(known))
        counts[of_size] /= totals[size]
    return LanguageModel(languages, pieces, np.log(counts))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` of every row.

    A null text, or one without any letter, gives ``und`` and 0.  Columns of
    those names are replaced; all others are kept.
    """
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    guess = docs.drop("lang_pred", "score").withColumn("_guess", predict("text"))
    return guess.select(*[c for c in guess.columns if c != "_guess"], "_guess.lang_pred", "_guess.score")
