"""Content files: download requests, probes, cache reuse, manifests and OCR text.

Probe and cache tables are reduced to one row per key by aggregation before
they are joined, so the joins are many-to-one.  File bytes never cross a
shuffle: checksums and sizes are computed on the blob table first and only
(url, md5, size) is joined to the requests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.session import shared_dir

# Image types that are stored as JPEG 2000 derivatives.
JP2_SOURCE_TYPES = ["image/jpeg", "image/gif", "image/tiff", "image/png", "image/jp2", "image/jpx", "image/jpm"]

# Source types from which a JPEG thumbnail is made.
THUMBNAIL_SOURCE_TYPES = ["image/jpeg", "image/png", "application/pdf", "video/mp4", "video/quicktime"]


def last_path_segment(url: Column) -> Column:
    """Text after the last '/' of the URL, before any '?'."""
    return F.substring_index(F.split_part(url, F.lit("?"), F.lit(1)), "/", -1)


def without_extension(name: Column) -> Column:
    """File name without its last extension (a leading dot is not an extension)."""
    return F.when(name.rlike(r"^\.*[^.].*\.[^.]*$"), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def has_plain_credentials(url: Column) -> Column:
    """True for plain-HTTP URLs carrying user information before the host."""
    return url.rlike(r"(?i)^http://[^/?#]*@")


def content_requests(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Up to one media and one thumbnail request per record.

    Media from media_source; thumbnail from thumbnail_source, else
    is_shown_by (then without a MIME type).  Requests sending credentials
    over plain HTTP are marked rejected.
    """
    keep = keep or ["harvest_id", "mapped_at", "collection_id"]
    media_url = F.col("media_source.url")
    thumb_url = F.coalesce(F.col("thumbnail_source.url"), F.col("is_shown_by"))
    media = F.when(
        media_url.isNotNull(),
        F.struct(
            F.lit("media").alias("component"), media_url.alias("url"),
            F.coalesce(F.col("media_source.filename"), last_path_segment(media_url)).alias("filename"),
            F.col("media_source.mimetype").alias("mimetype"),
        ),
    )
    thumb = F.when(
        thumb_url.isNotNull(),
        F.struct(
            F.lit("thumbnail").alias("component"), thumb_url.alias("url"),
            last_path_segment(thumb_url).alias("filename"),
            F.when(F.col("thumbnail_source.url").isNotNull(), F.col("thumbnail_source.mimetype")).alias("mimetype"),
        ),
    )
    reqs = records.select(*keep, F.inline(F.filter(F.array(media, thumb), lambda x: x.isNotNull())))
    return reqs.withColumn("rejected", has_plain_credentials(F.col("url")))


def blob_digests(blobs: DataFrame) -> DataFrame:
    """MD5 and byte size per downloaded URL, computed where the bytes are."""
    return blobs.select("url", F.md5("content").alias("md5"), F.length("content").cast("bigint").alias("size"))


def content_manifest(requests: DataFrame, blobs: DataFrame) -> DataFrame:
    """Checksum, size, storage path and stored type for each fetched file.

    Pictures are stored as JPEG 2000 under ``jp2/``; other media under
    ``media/``; thumbnails under ``thumbnails/<collection>/<md5>`` for the
    types a thumbnail can be made from.  ``derivative`` names the file to
    produce: 'jp2', 'thumbnail' or null when the file is stored as is.
    """
    joined = requests.filter(~F.col("rejected")).join(blob_digests(blobs), "url")
    cid = F.col("collection_id").cast("string")
    is_media = F.col("component") == "media"
    mtype = F.when(is_media, F.col("mimetype")).otherwise(F.coalesce(F.col("mimetype"), F.lit("image/jpeg")))
    to_jp2 = is_media & mtype.isin(*JP2_SOURCE_TYPES)
    thumb_ok = ~is_media & mtype.isin(*THUMBNAIL_SOURCE_TYPES)
    path = (
        F.when(to_jp2, F.concat(F.lit("jp2/"), cid, F.lit("/"), without_extension(F.col("filename")), F.lit(".jp2")))
        .when(is_media, F.concat(F.lit("media/"), cid, F.lit("/"), F.col("filename")))
        .when(thumb_ok, F.concat(F.lit("thumbnails/"), cid, F.lit("/"), F.col("md5")))
    )
    stored = F.when(to_jp2, F.lit("image/jp2")).when(is_media, F.col("mimetype")).when(thumb_ok, F.lit("image/jpeg"))
    derivative = F.when(to_jp2, F.lit("jp2")).when(thumb_ok, F.lit("thumbnail"))
    return joined.withColumns(
        {"mimetype": mtype, "path": path, "stored_mimetype": stored, "derivative": derivative}
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """One probe per URL: latest probed_at, ties by greatest status, then width."""
    best = F.max(F.struct("probed_at", "status", "width", "height", "etag", "last_modified"))
    return probes.groupBy("url").agg(best.alias("p")).select("url", "p.*")


def resolve_urls(records: DataFrame, probes: DataFrame, preferred: str = "is_shown_by", fallback: Column | None = None) -> DataFrame:
    """image_url: the preferred URL if its latest probe answered 200, else the fallback.

    width and height come from the chosen URL's probe when it answered 200.
    """
    fallback = fallback if fallback is not None else F.col("thumbnail_source.url")
    latest = latest_probes(probes)
    pref = latest.select(F.col("url").alias("_pu"), F.col("status").alias("_ps"), F.col("width").alias("_pw"), F.col("height").alias("_ph"))
    fb = latest.select(F.col("url").alias("_fu"), F.col("status").alias("_fs"), F.col("width").alias("_fw"), F.col("height").alias("_fh"))
    df = records.withColumn("_fallback", fallback)
    df = df.join(pref, F.col(preferred) == F.col("_pu"), "left").join(fb, F.col("_fallback") == F.col("_fu"), "left")
    use_pref = F.col("_ps") == 200
    fb_ok = F.col("_fs") == 200
    return df.withColumns(
        {
            "image_url": F.when(use_pref, F.col(preferred)).otherwise(F.col("_fallback")),
            "width": F.when(use_pref, F.col("_pw")).when(F.col("_fallback").isNotNull() & fb_ok, F.col("_fw")),
            "height": F.when(use_pref, F.col("_ph")).when(F.col("_fallback").isNotNull() & fb_ok, F.col("_fh")),
        }
    ).drop("_fallback", "_pu", "_ps", "_pw", "_ph", "_fu", "_fs", "_fw", "_fh")


def image_scale(width: Column, height: Column, target: int = 1024) -> Column:
    """Request scale in percent: min(100, floor(target / longest side * 100))."""
    longest = F.greatest(width, height).cast("double")
    return F.least(F.lit(100), F.floor(F.lit(float(target)) / longest * 100.0).cast("int"))


def contentdm_image_scale(records: DataFrame, probes: DataFrame, url: str = "is_shown_by") -> DataFrame:
    """scale from the probed pixel size, and use_thumbnail when the probe reports height 0."""
    best = F.max(F.struct("probed_at", "status", "width", "height"))
    latest = probes.groupBy("url").agg(best.alias("p")).select(
        F.col("url").alias("_u"), F.col("p.status").alias("_s"), F.col("p.width").alias("_w"), F.col("p.height").alias("_h")
    )
    df = records.join(latest, F.col(url) == F.col("_u"), "left")
    ok = F.col("_s") == 200
    return df.withColumns(
        {
            "scale": F.when(ok & (F.col("_w") > 0) & (F.col("_h") > 0), image_scale(F.col("_w"), F.col("_h"))),
            "use_thumbnail": F.coalesce(ok & (F.col("_h") == 0), F.lit(False)),
        }
    ).drop("_u", "_s", "_w", "_h")


def refresh_requests(records: DataFrame) -> DataFrame:
    """Distinct (collection_id, url, component) for media and thumbnail sources."""
    reqs = records.select(
        "collection_id",
        F.inline(
            F.array(
                F.struct(F.col("media_source.url").alias("url"), F.lit("media").alias("component")),
                F.struct(F.col("thumbnail_source.url").alias("url"), F.lit("thumbnail").alias("component")),
            )
        ),
    )
    return reqs.filter(F.col("url").isNotNull()).distinct()


def plan_content_refresh(requests: DataFrame, cache: DataFrame, probes: DataFrame, now: datetime, max_age_days: int = 7) -> DataFrame:
    """For each request: is there a stored file to reuse, and which one.

    A cache entry hits when collection, URL and component match, it has a
    path, and its ETag and Last-Modified equal the URL's latest probe
    headers (null equal to null); with neither header the entry must also be
    at most ``max_age_days`` old.  The newest hitting entry is used.
    """
    heads = probes.groupBy("url").agg(F.max(F.struct("probed_at", "etag", "last_modified")).alias("h")).select(
        F.col("url").alias("_hu"), F.col("h.etag").alias("req_etag"), F.col("h.last_modified").alias("req_lm")
    )
    req = requests.join(heads, F.col("url") == F.col("_hu"), "left").drop("_hu")
    c = cache.filter(F.col("path").isNotNull()).select(
        F.col("collection_id").alias("_cc"), F.col("url").alias("_cu"), F.col("component").alias("_cm"),
        "etag", "last_modified", "created_at", "cache_id", "path", "md5",
    )
    cutoff = F.lit(now - timedelta(days=max_age_days))
    cond = (
        (F.col("collection_id") == F.col("_cc")) & (F.col("url") == F.col("_cu")) & (F.col("component") == F.col("_cm"))
        & F.col("etag").eqNullSafe(F.col("req_etag")) & F.col("last_modified").eqNullSafe(F.col("req_lm"))
        & (F.col("req_etag").isNotNull() | F.col("req_lm").isNotNull() | (F.col("created_at") >= cutoff))
    )
    hits = req.join(c, cond, "inner").groupBy("collection_id", "url", "component").agg(
        F.max(F.struct("created_at", "cache_id", "path", "md5")).alias("best")
    )
    out = requests.select("collection_id", "url", "component").join(hits, ["collection_id", "url", "component"], "left")
    return out.select(
        "collection_id", "url", "component",
        F.col("best").isNotNull().alias("hit"),
        F.col("best.path").alias("cache_path"),
        F.col("best.md5").alias("md5"),
    )


def assemble_ocr_text(blocks: DataFrame, min_confidence: float = 50.0) -> DataFrame:
    """Text of each successful extraction job from its confident lines, in order.

    Jobs are file paths ``ocr/<collection>/<record>/<job>.json``; a job
    counts when any of its rows has status SUCCEEDED.  Lines are LINE blocks
    with confidence above ``min_confidence``, joined with spaces by (page,
    pos, block_id).
    """
    ok = blocks.groupBy("path").agg(F.max(F.col("status") == "SUCCEEDED").alias("_ok")).filter("_ok").drop("_ok")
    lines = blocks.filter(
        (F.col("block_type") == "LINE") & (F.col("confidence") > min_confidence) & F.col("text").isNotNull()
    )
    text = lines.groupBy("path").agg(
        F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY page, pos, block_id)").alias("text"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    out = ok.join(text, "path", "left")
    parts = F.split(F.col("path"), "/")
    return out.select(
        "path",
        F.expr("try_cast(get(split(path, '/'), 1) AS BIGINT)").alias("collection_id"),
        F.get(parts, 2).alias("record_key"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
    )


def record_content(records: DataFrame, cache: DataFrame, blobs: DataFrame, probes: DataFrame, now: datetime) -> DataFrame:
    """Media and thumbnail of every record: requested, checked against the
    cache, and described as stored.

    Each request is 'rejected' (credentials over plain HTTP), 'reuse' (a
    valid cached file: its path and checksum) or 'fetch' (the downloaded
    bytes give checksum, size and storage path, as in the manifest).  The
    result has one row per record (harvest_id, mapped_at) with a ``media``
    and a ``thumbnail`` struct; each record has at most two requests, so
    the regrouping never gathers more than two rows per key.
    """
    keep = ["harvest_id", "mapped_at", "collection_id"]
    reqs = content_requests(records, keep)
    asked = reqs.select("collection_id", "url", "component").distinct()
    decisions = plan_content_refresh(asked, cache, probes, now)
    # The decided requests feed four branches; a reliable checkpoint (in the
    # session's shared checkpoint folder) computes them once.
    shared_dir(records.sparkSession)
    decided = reqs.join(decisions, ["collection_id", "url", "component"], "left").checkpoint()
    fetch = decided.filter(~F.col("rejected") & ~F.coalesce(F.col("hit"), F.lit(False))).drop("hit", "cache_path", "md5")
    fetched = content_manifest(fetch, blobs).select(
        *keep, "component", "url", F.lit("fetch").alias("action"), "path", "md5", "size", F.col("stored_mimetype").alias("mimetype")
    )
    reused = decided.filter(~F.col("rejected") & F.coalesce(F.col("hit"), F.lit(False))).select(
        *keep, "component", "url", F.lit("reuse").alias("action"), F.col("cache_path").alias("path"), "md5",
        F.lit(None).cast("bigint").alias("size"), "mimetype",
    )
    rejected = decided.filter(F.col("rejected")).select(
        *keep, "component", "url", F.lit("rejected").alias("action"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("md5"), F.lit(None).cast("bigint").alias("size"), "mimetype",
    )
    unfetched = fetch.join(blob_digests(blobs).select("url"), "url", "left_anti").select(
        *keep, "component", "url", F.lit("missing").alias("action"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("md5"), F.lit(None).cast("bigint").alias("size"), "mimetype",
    )
    parts = fetched.unionByName(reused).unionByName(rejected).unionByName(unfetched)
    item = F.struct("url", "action", "path", "md5", "size", "mimetype")
    return parts.groupBy(*keep).agg(
        F.max(F.when(F.col("component") == "media", item)).alias("media"),
        F.max(F.when(F.col("component") == "thumbnail", item)).alias("thumbnail"),
    )


def duplicate_media(records: DataFrame, blobs: DataFrame) -> DataFrame:
    """Records whose media file is byte for byte that of another record, whatever its address.

    One row per file and record: md5, harvest_id, bytes, and how many records
    and collections have the file.  Checksums are taken before the join, so
    file contents are never shuffled.
    """
    files = blobs.select("url", F.md5("content").alias("md5"), F.octet_length("content").cast("bigint").alias("bytes"))
    media = records.select("harvest_id", "collection_id", F.col("media_source.url").alias("url")).filter("url is not null")
    owners = media.distinct().join(files, "url").select("md5", "bytes", "harvest_id", "collection_id").distinct()
    shared = owners.groupBy("md5", "bytes").agg(
        F.count_distinct("harvest_id").alias("records"), F.count_distinct("collection_id").alias("collections")
    ).filter("records > 1")
    return owners.select("md5", "bytes", "harvest_id").distinct().join(shared, ["md5", "bytes"]).select(
        "md5", "harvest_id", "bytes", "records", "collections"
    )


def transcriptions(records: DataFrame, texts: DataFrame) -> DataFrame:
    """The recognised texts of every record's scans, as its searchable transcription.

    ``texts`` are those of ``assemble_ocr_text``, whose ``record_key`` is the
    MD5 of a harvest id.  Returns harvest_id, transcription (non-empty texts by
    path, equal ones once; null if none) and jobs (all its texts, empty ones included).
    """
    by_record = texts.groupBy("record_key").agg(
        F.array_sort(F.collect_list(F.struct("path", "text"))).alias("texts"), F.count(F.lit(1)).alias("jobs")
    )
    keyed = records.select("harvest_id").distinct().withColumn("record_key", F.md5(F.encode("harvest_id", "UTF-8")))
    said = F.array_distinct(F.filter(F.transform("texts", lambda t: t["text"]), lambda t: t != ""))
    return keyed.join(by_record, "record_key", "left").select(
        "harvest_id", null_if_empty(said).alias("transcription"), F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs")
    )


def texts_without_record(records: DataFrame, texts: DataFrame) -> DataFrame:
    """Recognised texts whose ``record_key`` belongs to no record."""
    keys = records.select(F.md5(F.encode("harvest_id", "UTF-8")).alias("record_key")).distinct()
    return texts.join(keys, "record_key", "left_anti").select("path", "record_key")
