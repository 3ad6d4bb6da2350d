"""Content jobs: download requests, cache reuse, manifests, image choice and OCR text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import content
from shelfmark.session import run_dir, stored
from shelfmark.sources.tables import read_table

KEY = ["harvest_id", "mapped_at"]


def list_content_requests(spark: SparkSession, root: str) -> DataFrame:
    """Media and thumbnail requests of every record; rejected ones reported apart."""
    reqs = content.content_requests(read_table(spark, root, "mapped_records"))
    cols = ["harvest_id", "mapped_at", "collection_id", "component", "url", "filename", "mimetype", "rejected"]
    reqs.filter("rejected").select(*cols).write.mode("overwrite").parquet(run_dir(spark, "rejected_requests"))
    return reqs.select(*cols)


def build_content_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Checksum, size, storage path and stored type of each downloaded file.

    The manifest, with the derivative each file needs, is written out.
    """
    reqs = content.content_requests(read_table(spark, root, "mapped_records"))
    manifest = content.content_manifest(reqs, read_table(spark, root, "file_blobs"))
    cols = ["harvest_id", "mapped_at", "component", "url", "md5", "size", "path", "stored_mimetype"]
    manifest.select(*cols, "collection_id", "derivative").write.mode("overwrite").parquet(run_dir(spark, "content_manifest"))
    return manifest.select(*cols)


def plan_content_refresh(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Whether each content request can reuse a stored file."""
    now = now or datetime(2026, 12, 31, tzinfo=timezone.utc)
    reqs = content.refresh_requests(read_table(spark, root, "mapped_records"))
    return content.plan_content_refresh(reqs, read_table(spark, root, "content_cache"), read_table(spark, root, "probes"), now)


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each record's image URL chosen by probe, with pixel size."""
    out = content.resolve_urls(read_table(spark, root, "mapped_records"), read_table(spark, root, "probes"))
    return out.select(*KEY, "image_url", "width", "height")


def contentdm_image_scale(spark: SparkSession, root: str) -> DataFrame:
    """Image request scale from probed size, or thumbnail fallback at height 0."""
    out = content.contentdm_image_scale(read_table(spark, root, "mapped_records"), read_table(spark, root, "probes"))
    return out.select(*KEY, "scale", "use_thumbnail")


def assemble_ocr_text(spark: SparkSession, root: str, min_confidence: float = 50.0) -> DataFrame:
    """Recognised text of each successful extraction job."""
    return content.assemble_ocr_text(read_table(spark, root, "ocr_blocks"), min_confidence)


def transcribe_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the recognised text of its scans; texts that belong to no record are listed in a side table."""
    folder = run_dir(spark, "transcriptions")
    texts = stored(assemble_ocr_text(spark, root), f"{folder}/texts")
    records = read_table(spark, root, "mapped_records")
    content.texts_without_record(records, texts).write.parquet(f"{folder}/without_record")
    return content.transcriptions(records, texts)


def duplicate_media(spark: SparkSession, root: str) -> DataFrame:
    """Records that share a media file, byte for byte, within and across collections."""
    return content.duplicate_media(read_table(spark, root, "mapped_records"), read_table(spark, root, "file_blobs"))


def harvest_record_content(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Every record's media and thumbnail: requested, cache-checked, stored and described.

    The per-record content table is written beside the other content outputs.
    """
    now = now or datetime(2026, 12, 31, tzinfo=timezone.utc)
    out = content.record_content(
        read_table(spark, root, "mapped_records"), read_table(spark, root, "content_cache"),
        read_table(spark, root, "file_blobs"), read_table(spark, root, "probes"), now,
    )
    path = run_dir(spark, "record_content")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
