"""One job per operator: reads its table under a root folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import vector_dedup
from shelfmark.llm.batches import bound_text_batches
from shelfmark.llm.byte_bpe import decode_ids, encode_text, read_ranks, sentencepiece_model
from shelfmark.llm.chat import rotate_perspectives
from shelfmark.llm.decontaminate import find_benchmark_passages
from shelfmark.llm.language import identify_language, train_language_model
from shelfmark.llm.lexical_search import rank_documents
from shelfmark.llm.line_templates import drop_recurring_lines
from shelfmark.llm.ngram_join import ngram_join
from shelfmark.llm.packing import pack_sequences
from shelfmark.llm.page_text import extract_text
from shelfmark.llm.token_store import store_and_read
from shelfmark.llm.warc import archive_and_read
from shelfmark.llm.whitening import whiten
from shelfmark.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of documents that share most of its five-word shingles."""
    return ngram_join(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents.

    The fourth quarter (``held_out``, by a checksum of the id) never takes part
    in the learning, so the predictions on it measure the accuracy.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return vector_dedup.similar_vectors(read_table(spark, root, "embeddings"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to packed files, read back and summed up."""
    return store_and_read(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four strongest principal components of the distinct ones."""
    return whiten(read_table(spark, root, "embeddings"), most=4)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids of a multilingual vocabulary and back, with checksums of the ids and the text."""
    bound_text_batches(spark)
    model = sentencepiece_model(read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken")))
    ids = read_table(spark, root, "documents").select("doc_id", encode_text("text", model).alias("ids"))
    # A built-in function between the two Python functions makes Spark encode once, not once for each column.
    both = ids.select("doc_id", "ids", decode_ids(F.coalesce("ids", F.lit(b"")), model).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_sequences(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0)


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text for each of its speakers."""
    return rotate_perspectives(read_table(spark, root, "conversations"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in compressed web archives, equal pages stored once."""
    return archive_and_read(read_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item in a document, edited or not."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur in others."""
    return drop_recurring_lines(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, root, "pages"))
