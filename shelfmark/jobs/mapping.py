"""Source-crosswalk jobs over the stored OAI-PMH pages.

Each job parses every stored page once (re-fetched copies dropped), keeps
live records and maps them with one source's crosswalk.  Image choices
that depend on whether a URL answers are resolved against the probe table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import crosswalks
from shelfmark.operators.mapping import harvest_id
from shelfmark.sources.oai import DC_ELEMENTS, distinct_pages, parse_oai_records
from shelfmark.sources.tables import read_table

MAPPED_COLUMNS = ["collection_id", "version", "harvest_id", "local_id", *crosswalks.DUBLIN_CORE_FIELDS, "is_shown_at", "is_shown_by"]


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Live records of every stored page with all Dublin Core elements."""
    return parse_oai_records(distinct_pages(read_table(spark, root, "oai_pages")), DC_ELEMENTS)


def map_contentdm(spark: SparkSession, root: str) -> DataFrame:
    """Digital-collection records: six split fields, landing page, scaled image from probes."""
    out = crosswalks.map_contentdm(parsed_records(spark, root), read_table(spark, root, "probes"))
    return out.select(*MAPPED_COLUMNS, "image_info_url", "image_scale", "image_width", "image_height")


def map_islandora(spark: SparkSession, root: str) -> DataFrame:
    """Repository records: split places, object URLs from ids, large image when it answers."""
    return crosswalks.map_islandora(parsed_records(spark, root), read_table(spark, root, "probes")).select(*MAPPED_COLUMNS)


def map_omeka(spark: SparkSession, root: str) -> DataFrame:
    """Exhibit-platform records: landing page, first stored file or live thumbnail, cleaned identifiers."""
    return crosswalks.map_omeka(parsed_records(spark, root), read_table(spark, root, "probes")).select(*MAPPED_COLUMNS)


def map_quartex(spark: SparkSession, root: str) -> DataFrame:
    """Digital-library records: four split fields, detail and preview URLs from identifiers."""
    return crosswalks.map_quartex(parsed_records(spark, root)).select(*MAPPED_COLUMNS)


# A base layer copying Dublin Core, and a source layer that collates titles,
# splits descriptions on '|', keeps only the first date and drops publishers.
BASE_LAYER = {"title": "title", "creator": "creator", "description": "description", "date": "date",
              "publisher": "publisher", "identifier": "identifier", "rights": "rights"}
SOURCE_LAYER = {"title": ["title", "alternative"], "description": ("split", "description", r"\|"),
                "date": ("first", "date"), "publisher": None}


def crosswalk_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records projected through layered field maps, the last layer winning."""
    parsed = parsed_records(spark, root)
    keys = {"collection_id": F.col("collection_id"), "harvest_id": harvest_id(F.col("collection_id"), F.col("local_id"))}
    return crosswalks.crosswalk(parsed, keys, BASE_LAYER, SOURCE_LAYER)
