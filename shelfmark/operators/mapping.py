"""Mapping parsed source records to the mapped-record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import concat_lists


def harvest_id(collection_id: Column, local_id: Column) -> Column:
    """``<collection_id>--<local_id>``, spaces in the local id turned to ``__``."""
    return F.concat(collection_id.cast("string"), F.lit("--"), F.replace(local_id, F.lit(" "), F.lit("__")))


def local_id_of(harvest_id_col: Column) -> Column:
    """The part of a harvest id after its first ``--`` and before any second one.

    A source id that itself holds ``--`` is cut short there; public ids
    depend on this form, so it is kept.
    """
    return F.split_part(harvest_id_col, F.lit("--"), F.lit(2))


def map_oai_collection(parsed: DataFrame) -> DataFrame:
    """Parsed OAI-PMH records to mapped records with harvest ids.

    Dublin Core elements are copied; dates collate ``date`` then
    ``created``, places ``coverage`` then ``spatial``.  Values keep their
    order, repeats, case and markup; an empty list is null.
    """
    hid = harvest_id(F.col("collection_id"), F.col("local_id"))
    return parsed.select(
        "collection_id", "version",
        hid.alias("harvest_id"),
        local_id_of(hid).alias("local_id"),
        concat_lists("title").alias("title"),
        concat_lists("creator").alias("creator"),
        concat_lists("subject").alias("subject"),
        concat_lists("date", "created").alias("date"),
        concat_lists("description").alias("description"),
        concat_lists("type").alias("type"),
        concat_lists("format").alias("format"),
        concat_lists("extent").alias("extent"),
        concat_lists("identifier").alias("identifier"),
        concat_lists("language").alias("language"),
        concat_lists("rights").alias("rights"),
        concat_lists("coverage", "spatial").alias("spatial"),
    )
