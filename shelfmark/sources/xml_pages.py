"""Bulk XML exports: flat records from one large XML document per page.

Each record element (``record_tag``) becomes one row whose leaf child
elements form a map from tag to text.  A tag repeated inside one record
keeps its last value, as a plain key-value reading of the export would.
Entities are decoded.  Exports come as stored pages or, of any size, as files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import decode_entities, utrim

PAGE_KEY = ["collection_id", "version", "page_no"]

_LEAF = r"<([A-Za-z_][\w.\-]*)(?:\s[^>]*)?>([^<]*)</\1>"


def record_fields(xml: Column | str) -> Column:
    """Leaf elements of a record's inner XML as a map from tag to text; a repeated tag keeps its last value."""
    tags = F.regexp_extract_all(xml, F.lit(_LEAF), 1)
    texts = F.regexp_extract_all(xml, F.lit(_LEAF), 2)
    pairs = F.arrays_zip(tags.alias("tag"), texts.alias("text"))
    n = F.size(pairs)
    last_only = F.filter(
        pairs,
        lambda p, i: ~F.array_contains(F.slice(tags, i + 2, F.greatest(n - i - 1, F.lit(1))), p["tag"]) | (i == n - 1),
    )
    return F.map_from_entries(F.transform(last_only, lambda p: F.struct(p["tag"], utrim(decode_entities(p["text"])))))


def read_xml_records(pages: DataFrame, record_tag: str, body: str = "body", keys: list[str] = PAGE_KEY) -> DataFrame:
    """One row per ``record_tag`` element: page keys, ``record_pos`` and ``fields`` (map tag to text).

    A page is one row, so one task reads it; large exports are better left as
    files, for ``read_xml_files``.
    """
    block = rf"(?s)<{record_tag}(?:\s[^>]*)?>(.*?)</{record_tag}>"
    recs = pages.select(*keys, F.posexplode(F.regexp_extract_all(F.col(body), F.lit(block), 1)).alias("record_pos", "xml"))
    return recs.select(*keys, "record_pos", record_fields("xml").alias("fields"))


def read_xml_files(spark: SparkSession, path: str, record_tag: str) -> DataFrame:
    """One row per ``record_tag`` element of the export files at ``path``: ``file`` and ``fields``.

    Files are read as text that a record's end tag divides, so Spark splits a
    file of any size over many tasks and no task holds more than a record at
    a time.  Uncompressed files only split; a compressed one takes one task.
    """
    texts = spark.read.option("lineSep", f"</{record_tag}>").text(path)
    # What precedes a record in its piece is white space, or the head of the file.
    xml = F.regexp_extract("value", rf"(?s)<{record_tag}(?:\s[^>]*)?>(.*)$", 1)
    opened = texts.filter(F.col("value").rlike(rf"<{record_tag}[\s>]"))
    return opened.select(F.col("_metadata.file_path").alias("file"), record_fields(xml).alias("fields"))
