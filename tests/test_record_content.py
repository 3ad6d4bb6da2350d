"""Per-record content decisions on made-up records, cache entries, blobs and probes."""

from __future__ import annotations

import datetime as dt

from shelfmark.operators import content

SRC = "struct<url:string,mimetype:string,filename:string,kind:string>"
RECORDS = f"harvest_id string, mapped_at timestamp, collection_id bigint, media_source {SRC}, thumbnail_source {SRC}, is_shown_by string"
CACHE = ("cache_id bigint, collection_id bigint, url string, component string, etag string, last_modified string, "
         "created_at timestamp, path string, md5 string")
BLOBS = "url string, content binary, content_type string"
PROBES = "url string, status int, width int, height int, etag string, last_modified string, probed_at timestamp"
NOW = dt.datetime(2026, 12, 31)


def test_reuse_fetch_reject_and_missing(spark):
    t = dt.datetime(2026, 1, 1)
    records = spark.createDataFrame(
        [
            # media in the cache with matching headers; thumbnail downloaded
            ("1--a", t, 1, ("https://h/m.tif", "image/tiff", "m.tif", None), ("https://h/t.jpg", "image/jpeg", "t.jpg", None), None),
            # made-up credentials over plain HTTP are rejected; no thumbnail source, so is_shown_by is used
            ("1--b", t, 1, ("http://user:pw@h/x.mp3", "audio/mpeg", "x.mp3", None), None, "https://h/never.jpg"),
        ],
        RECORDS,
    )
    cache = spark.createDataFrame(
        [(1, 1, "https://h/m.tif", "media", "e1", None, t, "jp2/1/m.jp2", "abc")], CACHE)
    blobs = spark.createDataFrame([("https://h/t.jpg", bytearray(b"\xff\xd8\xffdata"), "image/jpeg")], BLOBS)
    probes = spark.createDataFrame([("https://h/m.tif", 200, 10, 10, "e1", None, t)], PROBES)
    out = {r.harvest_id: r for r in content.record_content(records, cache, blobs, probes, NOW).collect()}
    a, b = out["1--a"], out["1--b"]
    assert (a.media.action, a.media.path, a.media.md5) == ("reuse", "jp2/1/m.jp2", "abc")
    assert a.thumbnail.action == "fetch" and a.thumbnail.path.startswith("thumbnails/1/") and a.thumbnail.size == 7
    assert b.media.action == "rejected"
    assert b.thumbnail.action == "missing" and b.thumbnail.url == "https://h/never.jpg"
