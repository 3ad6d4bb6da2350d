"""One collection end to end: read its harvested pages, map, enrich, attach
content, merge component records and stage its documents in the index.

Each stage is a DataFrame operator; the plan only chains them for the one
collection and writes the staged index as a new table version.  Selecting
the collection is a filter on the page and record scans, so Parquet
statistics skip the other collections' row groups.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import content, documents, enrichment, publishing, structure
from shelfmark.operators.mapper_rules import FURTHER_ELEMENTS, map_by_registry
from shelfmark.session import output_dir
from shelfmark.sources.oai import HARVESTED_ELEMENTS, latest_version_pages, parse_oai_records
from shelfmark.sources.tables import read_table

# Identifier URLs that point at an image of the object.
IMAGE_URL = r"(?i)^https?://.*(?:thumb|\.jpe?g$|\.png$|\.gif$|\.tiff?$)"


def _complete_mapping(mapped: DataFrame, now: datetime) -> DataFrame:
    """Mapped records with the mapping time and every list field of the record schema.

    Where the mapper names no landing page or image, identifiers give them."""
    http = F.filter("identifier", lambda x: x.rlike(r"^https?://"))
    images = F.filter("identifier", lambda x: x.rlike(IMAGE_URL))
    out = mapped.withColumns({
        "is_shown_at": F.coalesce("is_shown_at", F.get(F.filter(http, lambda x: ~x.rlike(IMAGE_URL)), 0)),
        "is_shown_by": F.coalesce("is_shown_by", F.try_element_at(images, F.lit(-1))),
        "mapped_at": F.lit(now),
        "parent_id": F.lit(None).cast("string"),
        "pos": F.lit(None).cast("int"),
        "media_source": F.lit(None).cast("struct<url:string,mimetype:string,filename:string,kind:string>"),
        "thumbnail_source": F.lit(None).cast("struct<url:string,mimetype:string,filename:string,kind:string>"),
    })
    missing = {f: F.lit(None).cast("array<string>") for f in enrichment.LIST_FIELDS if f not in out.columns}
    return out.withColumns(missing)


def harvest_collection(spark: SparkSession, root: str, collection_id: int = 285, now: datetime | None = None) -> DataFrame:
    """Harvest one collection and stage its documents; returns the staged documents.

    The new index (published rows of other collections kept, this
    collection's documents upserted by id, its other versions dropped) is
    written as a new table version.
    """
    now = now or datetime(2027, 1, 1, tzinfo=timezone.utc)
    pages = read_table(spark, root, "oai_pages").filter(F.col("collection_id") == collection_id)
    parsed = parse_oai_records(latest_version_pages(pages), [*HARVESTED_ELEMENTS, *FURTHER_ELEMENTS])
    registry = read_table(spark, root, "collections").filter(F.col("id") == collection_id)
    mapped = _complete_mapping(map_by_registry(parsed, registry), now)
    stamp = now.strftime("%Y%m%dT%H%M%S")
    # Content and component merging both read the enriched records: store them once.
    enriched_path = output_dir(spark, "harvests", str(collection_id), stamp, "enriched")
    enrichment.enrich_records(mapped, registry).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    attached = content.record_content(
        enriched, read_table(spark, root, "content_cache").filter(F.col("collection_id") == collection_id),
        read_table(spark, root, "file_blobs"), read_table(spark, root, "probes"), now,
    ).select("harvest_id", "media", "thumbnail")
    merged, _ = structure.merge_component_records(enriched)
    docs = documents.to_search_documents(merged, registry).join(attached, "harvest_id", "left")
    staged = docs.select(
        "id", "harvest_id", "collection_id", "version", "title", "creator", "subject", "type", "date", "description",
        "rights", "language", "facet_decade", "sort_title", "sort_date_start", "sort_date_end", "url_item",
        "children", F.col("media.path").alias("media_path"), F.col("thumbnail.path").alias("thumbnail_path"),
        F.lit(now).alias("indexed_at"),
    )
    docs_path = output_dir(spark, "harvests", str(collection_id), stamp, "documents")
    staged.write.mode("overwrite").parquet(docs_path)
    written = spark.read.parquet(docs_path)
    index = read_table(spark, root, "index_docs").select("id", "harvest_id", "collection_id", "version", "indexed_at")
    new_index, _ = publishing.publish_version(index, written.select("id", "harvest_id", "version").dropDuplicates(["id"]),
                                              collection_id, now)
    new_index.write.mode("overwrite").parquet(output_dir(spark, "harvests", str(collection_id), stamp, "index"))
    return written
