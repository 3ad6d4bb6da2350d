from itertools import combinations

import numpy as np

from shelfmark.llm import ngram_join as join
from shelfmark.llm.ngram_join import ngram_join


def shingles(text, width=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        same_id = rows[i][0] is not None and rows[i][0] == rows[j][0]
        if same_id or sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted(((d, len(s), smallest.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def test_matches_brute_force_on_chains_copies_and_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(100 - k, " ".join(words[k * 6 : k * 6 + 120])) for k in range(30)]  # a chain: only neighbours are similar
    rows += [(200 + k, " ".join([*words[300:380], *(f"x{k}y{i}" for i in range(k))])) for k in range(25)]
    rows += [(300, "Copy of ONE text\tthat is short"), (301, "copy of one text that is short"), (302, "two words"),
             (303, "Two  words"), (304, ""), (305, None), (306, " \n "), (None, "two words"), (None, None),
             (307, "same id first text"), (307, "same id second text"), (307, "same id first text"),
             (309, " ".join(words[:50])), (309, " ".join(words[200:260])), (310, " ".join(words[201:260])),
             (308, " ".join(f"long{i}" for i in range(50_000)))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, class string, shingle int")
    found = sorted((tuple(r) for r in ngram_join(docs).collect()), key=str)
    assert found == brute_force(rows)


def test_texts_that_differ_too_much_are_not_compared_in_full(spark, monkeypatch):
    # In a large table most shingles count as equally frequent; then texts with much in common become candidates.
    monkeypatch.setattr(join, "_slot_counts", lambda docs, width: np.ones(1 << join.SLOT_BITS, np.int64))
    compared = []
    monkeypatch.setattr(join, "_links", lambda pairs, *rest, links=join._links: compared.append(pairs.count()) or links(pairs, *rest))
    common = " ".join(f"w{i}" for i in range(300))
    rows = [(i, f"{common} {' '.join(f'own{i}x{j}' for j in range(60))}") for i in range(20)]
    rows.append((20, rows[7][1] + " end"))
    found = ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(20)} | {20: 7}
    assert sum(compared) == 1


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
