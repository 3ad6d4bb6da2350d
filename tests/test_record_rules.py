"""Per-record cleaning jobs against plain-Python versions of their rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfmark.jobs import records
from tests import brute
from tests.compare import norm

CASES = {
    "clean_punctuation": brute.clean_punctuation,
    "capitalize_values": brute.capitalize_values,
    "strip_html": brute.strip_html,
    "normalize_subjects": brute.normalize_subjects,
    "normalize_formats": brute.normalize_formats,
    "dedupe_values": brute.dedupe_values,
    "extract_labelled_fields": brute.extract_labelled_fields,
    "move_date_values": brute.move_date_values,
    "add_sort_dates": brute.add_sort_dates,
}


def _expected(root: str, fn) -> list:
    recs = pq.read_table(f"{root}/mapped_records.parquet").to_pylist()
    rows = []
    for r in recs:
        ts = norm(r["mapped_at"])
        rows.append((r["harvest_id"], ts, tuple(sorted((k, norm(v)) for k, v in fn(r).items()))))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rule_matches_python(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = getattr(records, name)(spark, root)
    fields = [c for c in df.columns if c not in ("harvest_id", "mapped_at")]
    got = sorted(
        ((r["harvest_id"], norm(r["mapped_at"]), tuple(sorted((f, norm(r[f])) for f in fields))) for r in df.collect()),
        key=repr,
    )
    want = _expected(root, CASES[name])
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert len(got) == len(want)
    assert not bad, bad[:3]


def test_sort_keys_match_python(spark, data_dir):
    root = f"{data_dir}/odd"
    names = {r["id"]: r["name"] for r in pq.read_table(f"{root}/collections.parquet").to_pylist()}
    recs = pq.read_table(f"{root}/mapped_records.parquet").to_pylist()
    want = sorted(
        (
            r["harvest_id"], norm(r["mapped_at"]), brute.sort_key(r["title"][0] if r["title"] else None),
            None if r["collection_id"] not in names else
            f"{brute.sort_key(names[r['collection_id']])}::{names[r['collection_id']]}::{r['collection_id']}",
        )
        for r in recs
    )
    got = sorted(
        (r["harvest_id"], norm(r["mapped_at"]), r["sort_title"], r["sort_collection"])
        for r in records.add_sort_keys(spark, root).collect()
    )
    assert got == want
