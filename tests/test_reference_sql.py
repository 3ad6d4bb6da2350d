"""Every job that has reference SQL beside it must return the same rows."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

import shelfmark.jobs as jobs_pkg
from shelfmark.jobs import content, harvest, index, quality, records
from tests.compare import diff_rows, rows_of, run_sql

JOB_DIR = Path(jobs_pkg.__file__).parent
MODULES = [content, harvest, index, quality, records]
SQL_FILES = sorted(JOB_DIR.glob("*.sql"))


def _job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and inspect.isfunction(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_reference_sql(spark, data_dir, sql_file, folder):
    root = f"{data_dir}/{folder}"
    cols, want = run_sql(root, sql_file.read_text())
    got_df = _job(sql_file.stem)(spark, root)
    assert got_df.columns == cols, (got_df.columns, cols)
    got = rows_of(got_df.collect(), cols)
    want = rows_of([dict(zip(cols, r)) for r in want], cols)
    assert got == want, diff_rows(got, want)
