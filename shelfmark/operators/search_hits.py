"""Crosswalk for finding-aid search hits: values routed by their ``q`` qualifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.operators.mapping import harvest_id


def _values(tag: str, keep=None) -> Column:
    def ok(e: Column) -> Column:
        cond = e["tag"] == tag
        return cond & keep(F.coalesce(F.try_element_at(e["attrib"], F.lit("q")), F.lit(""))) if keep else cond

    return null_if_empty(F.transform(F.filter("elements", ok), lambda e: e["text"]))


def map_qualified_elements(hits: DataFrame, landing_base: str = "https://findingaids.example/") -> DataFrame:
    """Search hits to the mapped schema.

    Titles qualified 'alternative' become alternative titles; types
    qualified 'genreform' become genre; dates qualified
    'dcterms.dateCopyrighted' become the rights date; coverage qualified
    'temporal' becomes temporal, other coverage becomes places except ARKs
    and 'A0000…' codes; subjects qualified 'series' are dropped.  The image
    is the reference image with the longest side, else the thumbnail.
    """
    refs = F.col("reference_images")
    best = F.get(F.array_sort(F.coalesce(refs, F.array().cast("array<struct<X:int,Y:int,src:string>>")),
                              lambda a, b: (F.greatest(b["X"], b["Y"]) - F.greatest(a["X"], a["Y"]))), 0)
    places = F.filter(_values("coverage", lambda q: q != "temporal"), lambda v: ~v.startswith("ark:") & ~v.startswith("A0000"))
    return hits.select(
        "collection_id", "version", harvest_id(F.col("collection_id"), F.col("ark")).alias("harvest_id"), F.col("ark").alias("local_id"),
        _values("title", lambda q: q != "alternative").alias("title"),
        _values("title", lambda q: q == "alternative").alias("alternative_title"),
        _values("creator").alias("creator"), _values("contributor").alias("contributor"),
        _values("date", lambda q: q != "dcterms.dateCopyrighted").alias("date"),
        _values("date", lambda q: q == "dcterms.dateCopyrighted").alias("rights_date"),
        _values("description").alias("description"), _values("publisher").alias("publisher"),
        _values("subject", lambda q: q != "series").alias("subject"),
        null_if_empty(places).alias("spatial"),
        _values("coverage", lambda q: q == "temporal").alias("temporal"),
        _values("type", lambda q: q != "genreform").alias("type"),
        _values("type", lambda q: q == "genreform").alias("genre"),
        _values("relation").alias("relation"), _values("rights").alias("rights"),
        _values("identifier").alias("identifier"),
        F.concat(F.lit(landing_base), F.col("ark")).alias("is_shown_at"),
        F.coalesce(best["src"], F.col("thumbnail.src")).alias("is_shown_by"),
    )
