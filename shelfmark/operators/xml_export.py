"""Crosswalk for museum collection-management XML exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.operators.mapping import harvest_id


def _one(key: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(key))


def _collate(*keys: str) -> Column:
    return null_if_empty(F.filter(F.array(*[_one(k) for k in keys]), lambda x: x.isNotNull() & (x != "")))


def map_museum_records(records: DataFrame) -> DataFrame:
    """Museum export records (``fields`` maps tag to text) to the mapped schema.

    Creator collates creator, author, artist and photographer; subject
    collates subject, people and search terms; format is medium then
    material; identifiers are identifier, object id and ARK id.  A '.tif'
    thumbnail is requested as '.jpg'.  A date ending ', ca.' is rewritten to
    end ' ca.' (so date parsing accepts it).  Records without a thumbnail
    are skipped.
    """
    date = F.trim(_one("date"))
    fixed_date = F.regexp_replace(date, r", ca\.$", " ca.")
    thumb = _one("thumbnail")
    local = F.coalesce(_one("objectid"), _one("identifier"))
    return records.filter(thumb.isNotNull() & (thumb != "")).select(
        "collection_id", "version", harvest_id(F.col("collection_id"), local).alias("harvest_id"), local.alias("local_id"),
        _collate("title").alias("title"),
        F.when(fixed_date.isNotNull() & (fixed_date != ""), F.array(fixed_date)).alias("date"),
        _collate("description").alias("description"),
        _collate("subject", "people", "searchterms").alias("subject"),
        _collate("spatial").alias("spatial"),
        _collate("coverage").alias("temporal"),
        _collate("medium", "material").alias("format"),
        _collate("creator", "author", "artist", "photographer").alias("creator"),
        _collate("identifier", "objectid", "arkid").alias("identifier"),
        _collate("objectname").alias("type"),
        _collate("collection").alias("relation"),
        _collate("rights").alias("rights"),
        _one("url").alias("is_shown_at"),
        F.replace(thumb, F.lit(".tif"), F.lit(".jpg")).alias("is_shown_by"),
    )
