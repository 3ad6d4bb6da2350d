"""Source crosswalks: parsed source records to the mapped-record schema.

Each crosswalk is one projection of column expressions over parsed
records.  Where a source's mapping would ask a web server whether an image
URL answers, the answer comes from the probe table instead: the candidate
URLs are joined to each URL's latest probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import concat_lists, items, null_if_empty
from shelfmark.functions.text import utrim
from shelfmark.operators.content import latest_probes
from shelfmark.operators.mapping import harvest_id, local_id_of

# Dublin Core and DCMI terms collated into each mapped field, in order.
DUBLIN_CORE_FIELDS = {
    "title": ["title"],
    "alternative_title": ["alternative"],
    "creator": ["creator"],
    "contributor": ["contributor"],
    "description": ["abstract", "description", "tableOfContents"],
    "date": ["available", "created", "date", "dateAccepted", "dateCopyrighted", "dateSubmitted", "issued",
             "modified", "valid"],
    "type": ["type"],
    "format": ["format", "medium"],
    "extent": ["extent"],
    "identifier": ["bibliographicCitation", "identifier"],
    "language": ["language"],
    "rights": ["accessRights", "rights"],
    "rights_holder": ["rightsHolder"],
    "provenance": ["provenance"],
    "publisher": ["publisher"],
    "relation": ["conformsTo", "hasFormat", "hasPart", "hasVersion", "isFormatOf", "isPartOf", "isReferencedBy",
                 "isReplacedBy", "isRequiredBy", "isVersionOf", "references", "relation", "replaces", "requires"],
    "spatial": ["coverage", "spatial"],
    "temporal": ["temporal"],
    "subject": ["subject"],
    "source": ["source"],
}


def dublin_core(parsed: DataFrame, overrides: dict[str, Column] | None = None) -> DataFrame:
    """Collate Dublin Core elements into the mapped fields; ``overrides`` replace fields.

    Adds harvest_id and local_id from the collection and header identifier.
    Elements absent from the parsed records count as empty.
    """
    present = set(parsed.columns)
    hid = harvest_id(F.col("collection_id"), F.col("local_id"))
    fields = {
        name: concat_lists(*[F.col(e) for e in sources if e in present]) if any(e in present for e in sources)
        else F.lit(None).cast("array<string>")
        for name, sources in DUBLIN_CORE_FIELDS.items()
    }
    fields.update(overrides or {})
    return parsed.select(
        "collection_id", "version", "page_no", "request_url",
        hid.alias("harvest_id"), local_id_of(hid).alias("local_id"),
        F.col("local_id").alias("source_id"),
        *[c.alias(n) for n, c in fields.items()],
    )


def split_flat(c: Column, delimiter: str = ";") -> Column:
    """Every value split on the delimiter, pieces trimmed, blanks dropped, order kept."""
    pieces = F.flatten(F.transform(items(c), lambda x: F.split(x, delimiter, -1)))
    return null_if_empty(F.filter(F.transform(pieces, lambda x: utrim(x)), lambda x: x.isNotNull() & (x != "")))


def _matching(c: Column, needle: str) -> Column:
    return F.filter(items(c), lambda x: x.isNotNull() & (F.instr(x, needle) > 0))


def _probe_side(probes: DataFrame, prefix: str) -> DataFrame:
    return latest_probes(probes).select(
        F.col("url").alias(f"{prefix}_url"), F.col("status").alias(f"{prefix}_status"),
        F.col("width").alias(f"{prefix}_width"), F.col("height").alias(f"{prefix}_height"),
    )


def map_contentdm(parsed: DataFrame, probes: DataFrame, max_side: int = 1024) -> DataFrame:
    """Digital-collection (CONTENTdm) records.

    Creator, contributor, language, type, place and subject values are split
    on ';'.  The landing page is the last identifier holding 'cdm/ref'; the
    first such identifier gives the server, collection and object.  The
    image-size URL is looked up in the probes: with a height above 0 the
    image URL asks for the image scaled so its longest side is at most
    ``max_side`` (never enlarged); otherwise it is the server's thumbnail.
    Sound records get no image.
    """
    split = {f: split_flat(concat_lists(*[F.col(e) for e in DUBLIN_CORE_FIELDS[f] if e in parsed.columns]))
             for f in ("creator", "contributor", "language", "type", "spatial", "subject")}
    mapped = dublin_core(parsed, split)
    refs = _matching(F.col("identifier"), "cdm/ref")
    first = F.get(refs, 0)
    parts = F.split(first, "/", -1)
    n = F.size(parts)
    base = F.array_join(F.slice(parts, F.lit(1), n - 6), "/")
    coll = F.get(parts, n - 3)
    obj = F.get(parts, n - 1)
    info_url = F.when(first.isNotNull() & (n >= 7), F.concat(base, F.lit("/utils/ajaxhelper?CISOROOT="), coll,
                                                              F.lit("&CISOPTR="), obj))
    thumb = F.when(info_url.isNotNull(), F.concat(base, F.lit("/utils/getthumbnail/collection/"), coll, F.lit("/id/"), obj))
    mapped = mapped.withColumns({"is_shown_at": F.element_at(F.when(F.size(refs) > 0, refs), -1),
                                 "image_info_url": info_url, "thumbnail_url": thumb})
    joined = mapped.join(_probe_side(probes, "_p"), F.col("image_info_url") == F.col("_p_url"), "left")
    h, w = F.col("_p_height"), F.col("_p_width")
    longest = F.greatest(h, w)
    scale = F.least(F.lit(100), (F.lit(float(max_side)) / longest * 100).cast("int"))
    scaled = F.concat(F.col("image_info_url"), F.lit("&action=2&DMHEIGHT=2000&DMWIDTH=2000&DMSCALE="), scale.cast("string"))
    sound = F.coalesce(F.exists(items("type"), lambda t: F.lower(t) == "sound"), F.lit(False))
    image = F.when(sound, F.lit(None)).when(h > 0, scaled).otherwise(F.col("thumbnail_url"))
    return joined.withColumns({
        "is_shown_by": image, "image_scale": F.when(~sound & (h > 0), scale), "image_width": w, "image_height": h,
    }).drop("_p_url", "_p_status", "_p_width", "_p_height", "thumbnail_url")


def map_islandora(parsed: DataFrame, probes: DataFrame) -> DataFrame:
    """Repository (Islandora) records.

    Places are split on ';'.  The landing page is the endpoint (request URL
    without its query and without '/oai2') plus '/islandora/object/' and the
    header id's part after its last ':', its first '_' written '%3A'.  The
    image is the object's JPG datastream when its probe answered 200,
    otherwise the TN (thumbnail) datastream.
    """
    mapped = dublin_core(parsed, {"spatial": split_flat(concat_lists(
        *[F.col(e) for e in ("coverage", "spatial") if e in parsed.columns]))})
    endpoint = F.replace(F.substring_index(F.col("request_url"), "?", 1), F.lit("/oai2"), F.lit(""))
    record_id = F.substring_index(F.col("source_id"), ":", -1)
    new_id = F.regexp_replace(record_id, r"^([^_]*)_", "$1%3A")
    ok = F.col("source_id").contains(":") & (endpoint != "") & (new_id != "")
    page = F.when(ok, F.concat(endpoint, F.lit("/islandora/object/"), new_id))
    mapped = mapped.withColumns({
        "is_shown_at": page,
        "_tn": F.concat(page, F.lit("/datastream/TN/view")),
        "_jpg": F.concat(page, F.lit("/datastream/JPG/view")),
    })
    joined = mapped.join(_probe_side(probes, "_p"), F.col("_jpg") == F.col("_p_url"), "left")
    return joined.withColumn(
        "is_shown_by", F.when(F.col("_p_status") == 200, F.col("_jpg")).otherwise(F.col("_tn"))
    ).drop("_tn", "_jpg", "_p_url", "_p_status", "_p_width", "_p_height")


# Hosts whose identifier URLs are stored files of an exhibit platform rather than identifiers.
OMEKA_FILE_HOSTS = ["s3.amazonaws.com/omeka-net", "https://d1y502jg6fpugt.cloudfront.net"]


def map_omeka(parsed: DataFrame, probes: DataFrame, file_hosts: list[str] = OMEKA_FILE_HOSTS) -> DataFrame:
    """Exhibit-platform (Omeka) records.

    The landing page is the last identifier holding 'items/show'.  The image
    is the first identifier that is a stored file: a file-host URL, a
    '/files/thumbnails/' URL, or a '/files/original/' URL (kept when it ends
    in '.jpg', otherwise replaced by its thumbnail when that probe answered
    200).  Identifiers keep only values that are none of these.
    """
    mapped = dublin_core(parsed)
    ids = items("identifier")

    def on_host(x: Column) -> Column:
        cond = F.lit(False)
        for h in file_hosts:
            cond = cond | (F.instr(x, h.split("://", 1)[-1]) > 0 if "://" not in h else x.startswith(h))
        return cond

    def is_file(x: Column) -> Column:
        return on_host(x) | (F.instr(x, "/files/thumbnails/") > 0) | (F.instr(x, "/files/original/") > 0)

    first_file = F.get(F.filter(ids, lambda x: x.isNotNull() & is_file(x)), 0)
    thumb = F.concat(F.regexp_replace(F.replace(first_file, F.lit("/original/"), F.lit("/thumbnails/")), r"\.[^.]*$", ""), F.lit(".jpg"))
    original = F.instr(first_file, "/files/original/") > 0
    needs_probe = original & ~on_host(first_file) & ~first_file.endswith(".jpg")
    shown_at = F.filter(ids, lambda x: x.isNotNull() & (F.instr(x, "items/show") > 0))
    kept = F.filter(ids, lambda x: x.isNotNull() & ~on_host(x) & (F.instr(x, "files/original") == 0) & (F.instr(x, "items/show") == 0))
    mapped = mapped.withColumns({
        "is_shown_at": F.element_at(F.when(F.size(shown_at) > 0, shown_at), -1),
        "_file": first_file, "_thumb": F.when(needs_probe, thumb),
        "identifier": null_if_empty(kept),
    })
    joined = mapped.join(_probe_side(probes, "_p"), F.col("_thumb") == F.col("_p_url"), "left")
    return joined.withColumn(
        "is_shown_by", F.when(F.col("_thumb").isNotNull() & (F.col("_p_status") == 200), F.col("_thumb")).otherwise(F.col("_file"))
    ).drop("_file", "_thumb", "_p_url", "_p_status", "_p_width", "_p_height")


def map_quartex(parsed: DataFrame) -> DataFrame:
    """Digital-library (Quartex) records.

    Places, languages, subjects and contributors are split on ';'.  The
    landing page is the last 'documents/detail' identifier and the image the
    last 'thumbnails/preview' identifier.  No probe is needed.
    """
    def collated(name: str) -> Column:
        return concat_lists(*[F.col(e) for e in DUBLIN_CORE_FIELDS[name] if e in parsed.columns])

    mapped = dublin_core(parsed, {f: split_flat(collated(f)) for f in ("spatial", "language", "subject", "contributor")})
    detail = _matching(F.col("identifier"), "documents/detail")
    preview = _matching(F.col("identifier"), "thumbnails/preview")
    return mapped.withColumns({
        "is_shown_at": F.element_at(F.when(F.size(detail) > 0, detail), -1),
        "is_shown_by": F.element_at(F.when(F.size(preview) > 0, preview), -1),
    })


def crosswalk(df: DataFrame, *layers: dict[str, object]) -> DataFrame:
    """Project source records to target fields from layered field maps.

    Each layer maps a target field to a rule; a later layer replaces an
    earlier one's rule for the same field, and ``None`` removes the field.
    Rules: a source column name (wrapped into a list when it is a scalar);
    a list of names (their values collated in order); ``("first", name)``
    (the first value); ``("split", name, delimiter)`` (values split on the
    delimiter and trimmed, blanks and repeats kept); ``("path", "a.b")`` (a
    nested struct field); or a Column.
    """
    merged: dict[str, object] = {}
    for layer in layers:
        for target, rule in layer.items():
            if rule is None:
                merged.pop(target, None)
            else:
                merged[target] = rule
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def as_list(name: str) -> Column:
        c = F.col(name)
        return c if types.get(name, "").startswith("array") else F.when(c.isNotNull(), F.array(c.cast("string")))

    def rule_expr(rule: object) -> Column:
        if isinstance(rule, Column):
            return rule
        if isinstance(rule, str):
            return as_list(rule)
        if isinstance(rule, list):
            return concat_lists(*[as_list(r) for r in rule])
        kind = rule[0]
        if kind == "first":
            return F.get(as_list(rule[1]), 0)
        if kind == "split":
            return F.transform(F.flatten(F.transform(items(as_list(rule[1])), lambda x: F.split(x, rule[2], -1))), lambda x: F.trim(x))
        if kind == "path":
            return F.col(rule[1])
        raise ValueError(f"unknown rule {rule!r}")

    return df.select(*[rule_expr(r).alias(t) for t, r in merged.items()])
