import math

import numpy as np
import pytest

from shelfmark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(rows, most=None):
    """By vec_id and component: n, deviation, |whitened| and share, from a plain eigendecomposition."""
    good = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    found = {}
    for width in {len(v) for _, v in good}:
        x = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in good if len(v) == width]
        fit = np.array(sorted({tuple(v) for _, v in x}))
        n, sums = len(fit), fit.sum(axis=0)
        values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(fit.T.astype(float), bias=True)))
        order = np.argsort(-values)
        order = [k for k in order if values[k] > 1e-11 * max(values)][:most]
        for i, v in x:
            deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
            for rank, k in enumerate(order, 1):
                along = abs((np.array(v) - sums / n) @ vectors[:, k]) / math.sqrt(values[k])
                found.setdefault((i, rank), []).append((n, deviation, along, values[k] / values.sum()))
    return found


def check(spark, rows, most=None):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {}
    for r in whiten(table, most).collect():
        assert r.identity_error < 1e-9
        got.setdefault((r.vec_id, r.component), []).append((r.n, r.deviation, abs(r.whitened), r.explained))
    want = expected(rows, most)
    assert got.keys() == want.keys()
    for key in want:
        for a, b in zip(sorted(got[key]), sorted(want[key]), strict=True):
            assert a[:2] == b[:2]
            assert a[2:] == pytest.approx(b[2:], rel=1e-6, abs=1e-7)


def test_matches_a_plain_eigendecomposition_with_odd_rows(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 12)) * np.geomspace(4, 0.05, 12) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(1000 + i, rows[5][1]) for i in range(50)] + [(7, rows[8][1]), (5, rows[5][1]), (5000, rows[9][1])]
    rows += [(1, None), (2, []), (3, [None] * 12), (4, [float("nan")] * 12), (6, [float("-inf")] * 12)]
    rows += [(2000 + i, draw.normal(size=3).tolist()) for i in range(20)]
    check(spark, rows, 4)


def test_dimensions_without_variance_and_few_rows(spark):
    draw = np.random.default_rng(6)
    flat = draw.normal(size=(40, 3)) @ np.array([[1, 0, 1, 0, 2], [0, 1, 0, 0, 0], [0, 0, 0, 0, 0.5]])
    flat = np.floor(flat * 4) / 4
    check(spark, [(i, v.tolist()) for i, v in enumerate(flat)])
    check(spark, [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3, 8)))])


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([(1, [0.5, 1.0]), (2, [0.5, 1.0])], []):
        assert whiten(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).count() == 0


def test_very_large_entries(spark):
    rows = [(i, [1e14 * i, float(i % 3)]) for i in range(9)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n string")
    assert all(r.deviation is None or r.deviation >= 0 for r in whiten(table).collect())
