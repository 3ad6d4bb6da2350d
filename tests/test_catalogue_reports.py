"""Reports over whole tables against the same rules written in plain Python."""

from __future__ import annotations

import hashlib
import re
import shutil
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfmark.jobs import content, harvest, quality, records
from shelfmark.operators.identity import assign_public_id
from shelfmark.sources.oai import distinct_pages, parse_oai_records
from shelfmark.streaming import oai_sync

FOLDERS = ["sf0.01", "odd"]


def table(root, name, columns=None):
    return pq.read_table(f"{root}/{name}.parquet", columns=columns).to_pylist()


def md5(data):
    return hashlib.md5(data).hexdigest()


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_media(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    files = {b["url"]: b["content"] for b in table(root, "file_blobs")}
    owners = defaultdict(set)
    for r in table(root, "mapped_records", ["harvest_id", "collection_id", "media_source"]):
        url = (r["media_source"] or {}).get("url")
        if url in files:
            owners[files[url]].add((r["harvest_id"], r["collection_id"]))
    want = set()
    for data, who in owners.items():
        ids = {h for h, _ in who}
        if len(ids) > 1:
            want |= {(md5(data), h, len(data), len(ids), len({c for _, c in who})) for h in ids}
    got = [tuple(r) for r in content.duplicate_media(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_transcriptions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    texts = defaultdict(list)
    for r in content.assemble_ocr_text(spark, root).collect():
        texts[r.record_key].append((r.path, r.text))
    ids = {r["harvest_id"] for r in table(root, "mapped_records", ["harvest_id"])}
    got = content.transcribe_records(spark, root).collect()
    assert len(got) == len(ids)
    for r in got:
        found = sorted(texts[md5(r.harvest_id.encode())])
        assert r.jobs == len(found)
        assert r.transcription == (list(dict.fromkeys(t for _, t in found if t)) or None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repositories_by_type_and_decade(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    repositories, names = defaultdict(set), {}
    for c in table(root, "collections", ["id", "repository"]):
        for r in c["repository"] or []:
            repositories[c["id"]].add(str(r["id"]))
            names[str(r["id"])] = min(r["name"], names.get(str(r["id"]), r["name"]))
    latest = {}
    for d in table(root, "index_docs", ["id", "indexed_at", "collection_id", "version", "harvest_id", "type", "facet_decade"]):
        order = (d["indexed_at"] or datetime.min, d["collection_id"], d["version"], d["harvest_id"] or "")
        if d["id"] not in latest or order > latest[d["id"]][0]:
            latest[d["id"]] = order, d
    want = defaultdict(int)
    for _, d in latest.values():
        for repository in repositories[d["collection_id"]] or {None}:
            for kind in {t.strip().lower() for t in d["type"] or [] if t and t.strip()} or {"unknown"}:
                for decade in {x for x in d["facet_decade"] or [] if x is not None} or {"unknown"}:
                    want[repository, names.get(repository), kind, decade] += 1
    got = quality.repository_type_decades(spark, root).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: r.records for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redirects_of_changed_ids(spark, data_dir, folder):
    def page(url):
        return re.sub("/$", "", re.sub("^https?://", "", (url or "").strip(), flags=re.I)) or None

    root = f"{data_dir}/{folder}"
    tables = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("mapped_records", "collections"))
    now = assign_public_id(*tables).select("id", "is_shown_at").collect()
    pages = defaultdict(set)
    for r in now:
        if r.id is not None and page(r.is_shown_at):
            pages[page(r.is_shown_at)].add(r.id)
    current = {r.id for r in now}
    want = []
    for d in table(root, "legacy_docs", ["harvest_id", "id", "url_item"]):
        if d["id"] not in current:
            found = pages.get(page(d["url_item"]), set())
            status = ["lost", "moved", "ambiguous"][min(len(found), 2)]
            want.append((d["harvest_id"], d["id"], status, min(found) if len(found) == 1 else None))
    got = [tuple(r) for r in records.redirect_changed_ids(spark, root).collect()]
    assert sorted(got) == sorted(want)
    assert {s for _, _, s, _ in got} >= {"moved", "lost"}


def newest(spark, root):
    """Current records by a plain walk over all record elements."""
    pages = distinct_pages(spark.read.parquet(f"{root}/oai_pages.parquet"))
    latest = {}
    for r in parse_oai_records(pages, ["title"], keep_deleted=True).collect():
        order = (r.version, r.datestamp or "", r.page_no, r.record_pos)
        key = (r.collection_id, r.local_id)
        if r.local_id and (key not in latest or order > latest[key][0]):
            latest[key] = order, r
    return sorted((r.collection_id, r.local_id, r.version, r.datestamp, r.title) for _, r in latest.values() if not r.deleted)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_records_from_a_stream_of_pages(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert sorted(tuple(r) for r in harvest.sync_oai_records(spark, root).collect()) == newest(spark, root)


def test_stream_goes_on_with_late_pages_after_a_restart(spark, data_dir, tmp_path):
    root, arriving = f"{data_dir}/sf0.001", tmp_path / "arriving"
    parts = spark.read.parquet(f"{root}/oai_pages.parquet").orderBy("page_no", "version", ascending=False)
    parts.repartition(6).write.parquet(str(tmp_path / "parts"))
    arriving.mkdir()
    files = sorted((tmp_path / "parts").glob("part-*.parquet"))
    for batch in (files[:2], files[2:3], files[3:], files[:1]):
        for i, file in enumerate(batch):
            shutil.copy(file, arriving / f"{len(list(arriving.iterdir()))}-{i}.parquet")
        oai_sync.sync_records(spark, str(arriving), str(tmp_path / "table"), 1).awaitTermination()
    assert sorted(tuple(r) for r in oai_sync.current_records(spark, str(tmp_path / "table")).collect()) == newest(spark, root)


def test_nothing_has_arrived(spark, tmp_path):
    assert oai_sync.current_records(spark, str(tmp_path / "none")).count() == 0
