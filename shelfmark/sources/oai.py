"""OAI-PMH ListRecords pages: one row per record, counts and resumption cursors.

Pages are stored one per row (``collection_id, version, page_no,
request_url, body``).  A page fetched twice after a restart appears twice,
so every reader first keeps one copy per (collection_id, version, page_no).
Each body is parsed once with ``from_xml``: element prefixes are removed
first, so ``dc:date`` and ``dcterms:date`` both land in ``date``, and the
metadata block gets one fixed name whatever its format (``oai_dc:dc``,
``qdc:qualifieddc``, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import decode_entities, utrim

PAGE_KEY = ["collection_id", "version", "page_no"]

# Dublin Core and DCMI terms elements read from the metadata block by default.
DC_ELEMENTS = [
    "title", "alternative", "creator", "contributor", "subject", "description", "abstract",
    "tableOfContents", "publisher", "date", "created", "issued", "available", "dateAccepted",
    "dateCopyrighted", "dateSubmitted", "modified", "valid", "type", "format", "medium",
    "extent", "identifier", "bibliographicCitation", "source", "language", "relation",
    "isPartOf", "hasPart", "isVersionOf", "hasVersion", "isFormatOf", "hasFormat",
    "references", "isReferencedBy", "isReplacedBy", "replaces", "requires", "isRequiredBy",
    "conformsTo", "coverage", "spatial", "temporal", "rights", "accessRights", "rightsHolder",
    "provenance", "isShownAt", "object",
]

# Columns of a harvested OAI record, in output order.
HARVESTED_ELEMENTS = [
    "title", "creator", "subject", "date", "created", "description", "type", "format",
    "identifier", "language", "rights", "coverage", "spatial", "extent",
]

_RECORD_OPEN = r"<(?:[A-Za-z_][\w.\-]*:)?record[\s>/]"
_DELETED_HEADER = r"<(?:[A-Za-z_][\w.\-]*:)?header\s[^>]*status\s*=\s*[\"']deleted[\"']"


_XML_REFERENCE = r"(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+)"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (collection_id, version, page_no); re-fetched copies dropped."""
    return pages.dropDuplicates(PAGE_KEY)


def latest_version_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages of each collection's greatest version (string order).

    The latest version is found on the small (collection_id, version) key
    set and joined back, so page bodies are shuffled once.
    """
    latest = pages.groupBy("collection_id").agg(F.max("version").alias("version"))
    return distinct_pages(pages.join(latest, ["collection_id", "version"], "left_semi"))


def record_element_count(body: Column | str) -> Column:
    """Number of ``record`` elements in a page, deleted ones included."""
    return F.size(F.regexp_extract_all(F.col(body) if isinstance(body, str) else body, F.lit(_RECORD_OPEN), 0))


def deleted_record_count(body: Column | str) -> Column:
    """Number of record headers marked ``status="deleted"``."""
    return F.size(F.regexp_extract_all(F.col(body) if isinstance(body, str) else body, F.lit(_DELETED_HEADER), 0))


def resumption_token(body: Column | str) -> Column:
    """Trimmed text of the page's resumptionToken, '' when empty or absent."""
    b = F.col(body) if isinstance(body, str) else body
    raw = F.regexp_extract(b, r"<(?:[A-Za-z_][\w.\-]*:)?resumptionToken(?:\s[^>]*)?>([^<]*)</", 1)
    return utrim(F.replace(F.replace(F.replace(raw, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&")))


def _normalized_body(body: Column) -> Column:
    # XML knows five names only: HTML ones become characters, and any '&' still left over becomes text.
    # Either would make the whole page unreadable; inside CDATA both are allowed.
    kept = F.regexp_replace(body, rf"&({_XML_REFERENCE});", "&amp;$1;")
    plain = F.when(body.rlike(rf"&(?!{_XML_REFERENCE};)[A-Za-z][A-Za-z0-9]*;"), decode_entities(kept)).otherwise(body)
    escaped = F.regexp_replace(plain, rf"&(?!{_XML_REFERENCE};)", "&amp;")
    body = F.when(F.instr(body, "<![CDATA[") > 0, body).otherwise(escaped)
    no_prefix = F.regexp_replace(body, r"<(/?)[A-Za-z_][\w.\-]*:", "<$1")
    opened = F.regexp_replace(no_prefix, r"(<metadata(?:\s[^>]*)?>\s*<)[A-Za-z_][\w.\-]*", "$1md")
    return F.regexp_replace(opened, r"</[A-Za-z_][\w.\-]*>(\s*</metadata>)", "</md>$1")


def _page_schema(elements: list[str]) -> str:
    fields = ", ".join(f"`{e}`: ARRAY<STRING>" for e in elements)
    return (
        "ListRecords STRUCT<record: ARRAY<STRUCT<"
        "header: STRUCT<_status: STRING, identifier: STRING, datestamp: STRING, setSpec: ARRAY<STRING>>, "
        f"metadata: STRUCT<md: STRUCT<{fields}>>>>>"
    )


def _clean_values(c: Column) -> Column:
    trimmed = F.transform(c, lambda x: utrim(x))
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, kept)


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """Pages that hold records but are not well-formed XML: page key and number of ``records``."""
    page = F.from_xml(_normalized_body(F.col("body")), "ListRecords STRUCT<record: ARRAY<STRUCT<header: STRING>>>")
    n = record_element_count("body")
    return pages.filter((n > 0) & page["ListRecords"].isNull()).select(*PAGE_KEY, n.alias("records"))


def parse_oai_records(pages: DataFrame, elements: list[str] | None = None, keep_deleted: bool = False) -> DataFrame:
    """One row per ``record`` element of the given pages.

    Output: the page's collection_id, version, page_no and request_url;
    record_pos (0-based position in the page); local_id (trimmed header
    identifier); datestamp; deleted; and one ``array<string>`` per element,
    values trimmed, empty values dropped, an empty list null.  Entities are
    decoded by the XML parser, so escaped markup stays as literal text.
    Deleted records are dropped unless ``keep_deleted``.  Callers pass
    already de-duplicated pages.
    """
    elements = elements or DC_ELEMENTS
    parsed = pages.select(
        "collection_id", "version", "page_no", "request_url",
        F.from_xml(_normalized_body(F.col("body")), _page_schema(elements)).alias("page"),
    )
    recs = parsed.select(
        "collection_id", "version", "page_no", "request_url",
        F.posexplode(F.col("page.ListRecords.record")).alias("record_pos", "r"),
    )
    out = recs.select(
        "collection_id", "version", "page_no", "request_url", "record_pos",
        utrim(F.col("r.header.identifier")).alias("local_id"),
        utrim(F.col("r.header.datestamp")).alias("datestamp"),
        F.coalesce(F.col("r.header._status") == "deleted", F.lit(False)).alias("deleted"),
        *[_clean_values(F.col("r.metadata.md")[e]).alias(e) for e in elements],
    )
    if not keep_deleted:
        out = out.filter(~F.col("deleted"))
    return out
