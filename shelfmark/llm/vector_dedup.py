"""Near-duplicate vectors: products of 8-bit tiles with error bounds, exact arithmetic only where it matters."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.session import run_dir, stored

TILE_ROWS = 2048
_BLOCK_ROWS = 512
_EXACT_PAIRS = 50_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, also where squares would overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, the length of what they leave out and the length of what they keep."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    whole = np.rint(units / scale).astype(np.int8)
    kept = whole * scale
    return whole, scale[:, 0], np.linalg.norm(units - kept, axis=1), np.linalg.norm(kept, axis=1)


def linked_block(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a cosine of ``least`` or more.

    With x = x' + e (x' the 8-bit approximation), a product x.y differs from
    x'.y' by at most |e_x||y'| + |e_y|.  Where that interval lies on one side of
    ``least`` the 8-bit product decides; only the rest is computed in double.
    """
    qa, scale_a, error_a, _ = quantise(a)
    qb, scale_b, error_b, kept_b = quantise(b)
    # Sums of up to 1,040 products of 8-bit integers are exact in single precision.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    near = (qa.astype(kind) @ qb.astype(kind).T).astype(np.float64) * scale_a[:, None] * scale_b
    bound = error_a[:, None] * kept_b + error_b + 1e-9
    linked = near - bound >= least
    rows, cols = np.nonzero(~linked & (near + bound >= least))
    for at in range(0, len(rows), _EXACT_PAIRS):
        i, j = rows[at : at + _EXACT_PAIRS], cols[at : at + _EXACT_PAIRS]
        linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return linked


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few (row, column) links that connect all that the matrix connects: at most one per row and column."""
    rows, cols = [], []
    left = linked.any(axis=1)
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        reached = linked[start]
        while True:
            members = np.flatnonzero(linked[:, reached].any(axis=1))
            wider = linked[members].any(axis=0)
            if (wider == reached).all():
                break
            reached = wider
        columns = np.flatnonzero(reached)
        rows += [members, np.full(len(columns), members[0])]
        cols += [np.full(len(members), columns[0]), columns]
        left[members] = False
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(cols)


def _compare_tiles(least: float):
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["class"].to_numpy(), table["copies"].to_numpy(), unit_rows(flat.reshape(table.num_rows, -1))

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if left.num_rows and right.num_rows:
            same = key[1].as_py() == key[2].as_py()
            ids_a, copies_a, units_a = matrix(left)
            ids_b, copies_b, units_b = matrix(right)
            of_b = np.zeros(len(ids_b), np.int64)
            for at in range(0, len(ids_a), _BLOCK_ROWS):
                ids, block = ids_a[at : at + _BLOCK_ROWS], units_a[at : at + _BLOCK_ROWS]
                linked = linked_block(block, units_b, least)
                linked &= ids[:, None] != ids_b
                i, j = spanning_links(linked)
                of_a = linked @ copies_b
                a += [ids[i], ids]
                b += [ids_b[j], ids]
                n += [np.zeros(len(i), np.int64), of_a]
                if not same:
                    of_b += copies_a[at : at + _BLOCK_ROWS] @ linked
            a, b, n = [*a, ids_b], [*b, ids_b], [*n, of_b]
        found = pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "n": np.concatenate(n)})
        return found.filter(pa.array((found["a"].to_numpy() != found["b"].to_numpy()) | (found["n"].to_numpy() > 0)))

    return compare


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``least`` or more.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of float or
    double); other columns are ignored.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` that links lead to, its own included) and ``kept``
    (whether that is itself).

    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing.  Vectors of different length are never compared.  Equal
    vectors are compared once and counted as often as they occur.  The rest is
    dealt into tiles of about ``TILE_ROWS``; every pair of tiles is one bounded
    piece of work that returns link counts and a spanning set of links, never
    all pairs.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "similar_vectors")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").withColumn(
        "class", F.when(usable, F.xxhash64("embedding"))
    )
    classes = rows.filter("class is not null").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    classes = stored(classes, f"{folder}/classes")
    tiles = -(-max(classes.count(), 1) // TILE_ROWS)
    dealt = classes.withColumn("tile", F.pmod(F.xxhash64("class"), F.lit(tiles)).cast("int"))
    dealt = dealt.withColumn("width", F.size("embedding"))
    up = F.explode(F.sequence("tile", F.lit(tiles - 1)))
    down = F.explode(F.sequence(F.lit(0), "tile"))
    left = dealt.withColumn("other", up).withColumnRenamed("tile", "first")
    right = dealt.withColumn("first", down).withColumnRenamed("tile", "other")
    keys = ["width", "first", "other"]
    compared = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _compare_tiles(least), "a bigint, b bigint, n bigint"
    )
    compared = stored(compared, f"{folder}/compared")
    labels = connected_components(compared.filter("a <> b"), f"{folder}/components")
    counts = compared.filter("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    known = classes.select("class", "copies").join(counts, "class", "left").join(
        labels.withColumnRenamed("node", "class"), "class", "left"
    ).withColumn("label", F.coalesce("label", "class"))
    grouped = rows.select("vec_id", "class").join(known, "class", "left")
    smallest = grouped.filter("label is not null").groupBy("label").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return grouped.join(smallest, "label", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
