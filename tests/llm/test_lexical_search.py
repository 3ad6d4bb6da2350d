import math
import random
import re
from collections import Counter, defaultdict

from shelfmark.llm import lexical_search
from shelfmark.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    found = defaultdict(list)
    for item, text in dict.fromkeys(items):
        scored = []
        for (doc, c), n in zip(counts, sizes, strict=True):
            m = 25 + 75 * n * n_docs // total if total else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1):
            found[item].append((rank, doc, -score))
    return {item: sorted(rows, key=str) for item, rows in found.items()}


def check(spark, docs, items, k=10):
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    wanted = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    got = defaultdict(list)
    for r in rank_documents(table, wanted, k).collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert {item: sorted(rows, key=str) for item, rows in got.items()} == brute_force(docs, items, k)


def made_up():
    """Random texts over a skewed vocabulary, with copies, ties, odd characters, nulls and one long text."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Élan", "ÉLAN", "naïve", "日本語", "a1", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return "".join(w + draw.choice([" ", ", ", "\n", "-", "_", "\x00"]) for w in draw.choices(words, weights, k=n))

    docs = [(i, text(draw.randrange(1, 60))) for i in range(700)]
    docs += [(900 + i, docs[3][1]) for i in range(40)] + [(3, docs[3][1]), (None, docs[3][1]), (5000, text(30_000))]
    docs += [(6000, None), (6001, ""), (6002, " .-!")]
    items = [(i, text(draw.randrange(1, 25))) for i in range(40)]
    items += [(100, docs[3][1]), (101, None), (102, "?"), (103, "unknownword"), (104, "w0"), (104, "w0"), (None, "w5 w5 w9")]
    return docs, items


def test_matches_brute_force(spark):
    check(spark, *made_up())


def test_several_passes_and_small_batches(spark, monkeypatch):
    docs, items = made_up()
    monkeypatch.setattr(lexical_search, "ITEMS_A_PASS", 20)
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        check(spark, docs, items, 3)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def test_empty_tables(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a")], [])
    check(spark, [(1, None)], [(1, "a")])
