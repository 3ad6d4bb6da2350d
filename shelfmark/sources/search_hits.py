"""Finding-aid search-result pages: one row per hit.

A page lists hits (``docHit``) inside facet groups; each hit's ``meta``
element holds repeated, attributed elements.  Every element is kept with
its attributes; its text joins the stripped pieces of mixed content (inline
tags such as ``<snippet>`` removed); blank elements are skipped.  Image
elements keep their pixel sizes as integers, a non-numeric size reading 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import decode_entities

PAGE_KEY = ["collection_id", "version", "page_no"]

_HIT = r"(?s)<docHit\b[^>]*>(.*?)</docHit>"
_META = r"(?s)<meta\b[^>]*>(.*)</meta>"
_ELEMENT = r"(?s)<([A-Za-z][\w.\-]*)((?:\s[^>]*?)?)\s*(?:/>|>(.*?)</\1>)"
_ATTR = r"([\w.\-]+)\s*=\s*\"([^\"]*)\""


def _attributes(text: Column) -> Column:
    names = F.regexp_extract_all(text, F.lit(_ATTR), 1)
    values = F.regexp_extract_all(text, F.lit(_ATTR), 2)
    return F.map_from_arrays(names, F.transform(values, lambda v: decode_entities(v)))


def _mixed_text(inner: Column) -> Column:
    pieces = F.split(F.coalesce(inner, F.lit("")), r"<[^>]*>", -1)
    return decode_entities(F.array_join(F.transform(pieces, lambda p: F.trim(p)), ""))


def _size(attrs: Column, key: str) -> Column:
    return F.coalesce(F.try_element_at(attrs, F.lit(key)).try_cast("int"), F.lit(0))


def read_search_hits(pages: DataFrame, image_host: str = "https://content.example") -> DataFrame:
    """Rows of (page keys, hit_pos, ark, elements, reference_images, thumbnail)."""
    hits = pages.select(*PAGE_KEY, F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(_HIT), 1)).alias("hit_pos", "hit"))
    meta = F.regexp_extract(F.col("hit"), _META, 1)
    tags = F.regexp_extract_all(meta, F.lit(_ELEMENT), 1)
    attrs = F.regexp_extract_all(meta, F.lit(_ELEMENT), 2)
    inner = F.regexp_extract_all(meta, F.lit(_ELEMENT), 3)
    elems = F.transform(F.arrays_zip(tags.alias("t"), attrs.alias("a"), inner.alias("i")), lambda e: F.struct(
        e["t"].alias("tag"), _attributes(e["a"]).alias("attrib"), _mixed_text(e["i"]).alias("text")))
    rows = hits.select(*PAGE_KEY, "hit_pos", elems.alias("all"))
    ids = F.filter("all", lambda e: (e["tag"] == "identifier") & F.coalesce(F.try_element_at(e["attrib"], F.lit("q")), F.lit("")).__ne__("local"))
    arks = F.filter(F.transform(ids, lambda e: F.regexp_extract(e["text"], r"ark:(.*)$", 1)), lambda x: x != "")
    ark = F.concat(F.lit("ark:"), F.element_at(F.when(F.size(arks) > 0, arks), -1))

    def image(e: Column, src: Column) -> Column:
        return F.struct(_size(e["attrib"], "X").alias("X"), _size(e["attrib"], "Y").alias("Y"), src.alias("src"))

    refs = F.transform(F.filter("all", lambda e: e["tag"] == "reference-image"), lambda e: image(
        e, F.concat(F.lit(image_host + "/"), F.regexp_replace(F.try_element_at(e["attrib"], F.lit("src")), r"^/+", ""))))
    thumb = F.get(F.transform(F.filter("all", lambda e: e["tag"] == "thumbnail"), lambda e: image(
        e, F.concat(F.lit(image_host + "/"), ark, F.lit("/thumbnail")))), 0)
    text_elems = F.filter("all", lambda e: ~e["tag"].isin("reference-image", "thumbnail", "google_analytics_tracking_code") & (e["text"] != ""))
    return rows.select(*PAGE_KEY, "hit_pos", ark.alias("ark"), text_elems.alias("elements"),
                       F.when(F.size(refs) > 0, refs).alias("reference_images"), thumb.alias("thumbnail"))
