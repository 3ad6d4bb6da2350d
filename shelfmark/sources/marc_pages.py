"""MARCXML records inside OAI-PMH envelopes: one row per live record.

Pages are parsed with ``from_xml`` after namespace prefixes are removed (as
for Dublin Core pages), so ``marc:record`` and ``record`` read alike.  Each
record keeps its control fields (tag, value) and data fields (tag, two
indicators, ordered subfields).  Deleted records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import utrim
from shelfmark.sources.oai import PAGE_KEY, _normalized_body

MARC_PAGE_SCHEMA = (
    "ListRecords STRUCT<record: ARRAY<STRUCT<"
    "header: STRUCT<_status: STRING, identifier: STRING, datestamp: STRING>, "
    "metadata: STRUCT<md: STRUCT<leader: STRING, "
    "controlfield: ARRAY<STRUCT<_tag: STRING, _VALUE: STRING>>, "
    "datafield: ARRAY<STRUCT<_tag: STRING, _ind1: STRING, _ind2: STRING, "
    "subfield: ARRAY<STRUCT<_code: STRING, _VALUE: STRING>>>>>>>>>"
)


def read_marc_records(pages: DataFrame) -> DataFrame:
    """Rows of (page keys, record_pos, local_id, leader, control, data) for live records."""
    parsed = pages.select(*PAGE_KEY, F.from_xml(_normalized_body(F.col("body")), MARC_PAGE_SCHEMA).alias("p"))
    recs = parsed.select(*PAGE_KEY, F.posexplode("p.ListRecords.record").alias("record_pos", "r"))
    live = recs.filter(F.coalesce(F.col("r.header._status"), F.lit("")) != "deleted")
    md = F.col("r.metadata.md")
    return live.select(
        *PAGE_KEY, "record_pos", utrim(F.col("r.header.identifier")).alias("local_id"), md["leader"].alias("leader"),
        F.transform(md["controlfield"], lambda c: F.struct(c["_tag"].alias("tag"), c["_VALUE"].alias("value"))).alias("control"),
        F.transform(md["datafield"], lambda d: F.struct(
            d["_tag"].alias("tag"), d["_ind1"].alias("ind1"), d["_ind2"].alias("ind2"),
            F.transform(d["subfield"], lambda s: F.struct(s["_code"].alias("code"), utrim(s["_VALUE"]).alias("value"))).alias("subfields"),
        )).alias("data"),
    )
