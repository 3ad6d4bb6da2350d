"""A training corpus from raw documents: each stage's result is stored and read by the next.

Stages take ``(spark, docs, root)``, where ``root`` holds the tables, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontaminate import find_benchmark_passages
from shelfmark.llm.language import identify_language, train_language_model
from shelfmark.llm.line_templates import drop_recurring_lines
from shelfmark.llm.ngram_join import ngram_join
from shelfmark.llm.packing import pack_sequences
from shelfmark.session import run_dir, stored
from shelfmark.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``ids``, which are stored first: where few, the texts are not shuffled."""
    ids = stored(ids.select("doc_id").distinct(), run_dir(docs.sparkSession, name))
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is recognised; without any labelled document, those with a letter."""
    model = train_language_model(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.filter("lang_pred <> 'und' and score >= 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that recur in other documents, and documents of which nothing is left."""
    kept = drop_recurring_lines(docs).filter("n_lines_dropped = 0 or text rlike '\\\\S'")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that share most of their text, keep the one with the lowest id."""
    return _without(docs, ngram_join(docs).filter("component_id < doc_id"), "near_copies")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, root, "benchmark")), "leaks")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=0)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"{folder}/{name.replace(' ', '_')}")
    return docs
