"""Fetched pages against a plain client that requests one page after another."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from shelfmark.sources.fetching import answered, fetch_pages

PARAMETERS = {"oai": "resumptionToken", "solr": "cursorMark", "blacklight": "cursorMark", "youtube": "pageToken",
              "flickr": "page", "ia": "page"}


def following(kind, url, body):
    """Cursor of the next page, or None."""
    if kind == "oai":
        found = re.search(r"<resumptionToken[^>]*>([^<]*)<", body)
        return found and found[1].strip() or None
    if kind == "xml_file":
        return None
    page, here = json.loads(body), int((re.search(r"[?&]page=(\d+)", url) or [0, 1])[1])
    if kind == "flickr":
        return here + 1 if page["photos"]["page"] < page["photos"]["pages"] else None
    if kind == "ia":
        docs = page["response"]["docs"]
        return here + 1 if docs and page["response"]["start"] + len(docs) < page["response"]["numFound"] else None
    return page.get("nextPageToken" if kind == "youtube" else "nextCursorMark")


def client(job, recorded):
    """(page_no, url, status, body, failed) of one job."""
    url, seen, found = job["endpoint"] + (f"&{job['first_params']}" if job["first_params"] else ""), [], []
    while True:
        if url in seen:
            return [*found, (len(found), url, True)]
        for attempt in range(1, 5):
            status, body = recorded.get((url, attempt), (None, None))
            if status not in (413, 429, 500, 502, 503, 504):
                break
        if status != 200 or body is None:
            return [*found, (len(found), url, True)]
        found.append((len(found), url, False))
        seen.append(url)
        cursor = following(job["harvest_type"], url, body)
        if cursor is None or f"{job['endpoint']}&{PARAMETERS[job['harvest_type']]}={cursor}" == url:
            return found
        url = f"{job['endpoint']}&{PARAMETERS[job['harvest_type']]}={cursor}"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_job_gets_the_pages_of_a_sequential_client(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    jobs, responses = (pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in ("harvest_jobs", "http_responses"))
    recorded = {(r["url"], r["attempt"]): (r["status"], r["body"]) for r in responses}
    want = sorted((j["job_id"], *page) for j in jobs for page in client(j, recorded))
    tables = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("harvest_jobs", "http_responses"))
    got = fetch_pages(*tables).collect()
    assert sorted((r.job_id, r.page_no, r.url, r.error is not None) for r in got) == want
    for r in got:
        assert (r.body is None) == (r.error is not None)
        assert r.error or r.body == next(b for a in range(1, 5) for s, b in [recorded.get((r.url, a), (0, 0))] if s == 200)


def test_parameters_loops_and_bad_answers(spark):
    # Made-up endpoints: one with further parameters, one whose cursor loops, one that answers with a web page.
    page = json.dumps({"response": {"numFound": 2, "start": 0, "docs": [{"id": 1}]}, "nextCursorMark": "a+b"})
    last = json.dumps({"response": {"numFound": 2, "start": 1, "docs": [{"id": 2}]}, "nextCursorMark": "a+b"})
    back = json.dumps({"items": [], "nextPageToken": "x"})
    again = json.dumps({"items": [1], "nextPageToken": "y"})
    jobs = [
        (1, 1, "solr", "https://s.example/select", "cursorMark=*&q=a"), (2, 2, "youtube", "https://y.example/v?id=1", None),
        (3, 3, "flickr", "https://f.example/r?k=1", "page=1"), (4, 4, "unknown", "https://u.example/", None),
    ]
    responses = [
        ("https://s.example/select?cursorMark=*&q=a", 1, 200, page), ("https://s.example/select?q=a&cursorMark=a%2Bb", 1, 200, last),
        ("https://y.example/v?id=1", 1, 200, back), ("https://y.example/v?id=1&pageToken=x", 1, 200, again),
        ("https://y.example/v?id=1&pageToken=y", 1, 200, back), ("https://f.example/r?k=1&page=1", 1, 200, "Busy"),
    ]
    got = fetch_pages(
        spark.createDataFrame(jobs, "job_id long, collection_id long, harvest_type string, endpoint string, first_params string"),
        spark.createDataFrame(responses, "url string, attempt int, status int, body string"),
    ).collect()
    assert sorted((r.job_id, r.page_no, r.records, r.error) for r in got) == [
        (1, 0, 1, None), (1, 1, 1, None),
        (2, 0, 0, None), (2, 1, 1, None), (2, 2, 0, None), (2, 3, None, "cursor leads back to an earlier page"),
        (3, 0, None, "unreadable answer"), (4, 0, None, "no answer"),
    ]


def test_no_jobs(spark, data_dir):
    jobs, responses = (spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("harvest_jobs", "http_responses"))
    assert fetch_pages(jobs.limit(0), responses).count() == 0


def test_answers_do_not_pass_through_the_driver(spark):
    asked = spark.createDataFrame([(1, "http://a/"), (2, "http://b/")], "job_id long, url string")
    links = spark.createDataFrame([("http://a/", 200)], "url string, status int")
    found = answered(asked, links)
    assert sorted(map(tuple, found.select("job_id", "status").collect())) == [(1, 200), (2, None)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
