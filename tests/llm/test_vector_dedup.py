import numpy as np

from shelfmark.llm.vector_dedup import linked_block, similar_vectors, unit_rows


def brute_force(rows, least):
    good = {i: np.array(v, float) for i, (_, v) in enumerate(rows)
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = {i: {j for j, y in good.items() if i != j and len(x) == len(y)
                 and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least} for i, x in good.items()}
    result = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        lowest = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        result.append((vec_id, len(links.get(i, ())), lowest, vec_id is not None and vec_id == lowest))
    return sorted(result, key=str)


def test_matches_brute_force_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    vectors = np.repeat(centres, 5, axis=0) + draw.normal(size=(200, 16)) * 0.3
    rows = [(900 - i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]
    rows += [(1, None), (2, []), (3, [0.0] * 16), (4, [float("nan")] * 16), (5, [None] * 16), (6, [float("inf")] * 16),
             (7, [1.0, 2.0]), (8, [2.0, 4.0]), (None, rows[3][1]), (9, [3e38] * 16), (10, [1e-30] * 16)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, class string")
    assert sorted((tuple(r) for r in similar_vectors(table, 0.9).collect()), key=str) == brute_force(rows, 0.9)


def test_bounds_decide_as_double_precision_does():
    draw = np.random.default_rng(3)
    a, b = unit_rows(draw.normal(size=(300, 8))), unit_rows(draw.normal(size=(300, 8)))
    assert (linked_block(a, b, 0.7) == (a @ b.T >= 0.7)).all()


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
