import random

from shelfmark.llm.decontaminate import edits_within, find_benchmark_passages


def fewest_edits(item, words):
    """Textbook table of edit distances to any part of ``words``."""
    row = [0] * (len(words) + 1)
    for n, a in enumerate(item, 1):
        new = [n]
        for j, b in enumerate(words, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edits_within_equals_the_textbook_table():
    import numpy as np

    draw = random.Random(2)
    for _ in range(300):
        item, words = ([draw.randrange(4) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        edits, begin, end = edits_within(np.array(item), np.array(words))
        assert edits == fewest_edits(item, words)
        assert edits == fewest_edits(item, words[begin:end])


def test_finds_edited_passages_and_leaves_the_rest(spark):
    draw = random.Random(4)
    vocabulary = [f"word{i}" for i in range(3000)] + ["the"] * 600

    def text(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    items = [text(draw.randrange(15, 60)) for _ in range(60)]
    docs, expected = [], set()
    for i in range(300):
        words = text(200)
        if i % 3 == 0:
            item = i // 3 % 60
            passage = list(items[item])
            for _ in range(draw.randrange(len(passage) // 6 + 1)):
                at = draw.randrange(len(passage))
                passage[at : at + draw.randrange(2)] = draw.choice([[], ["changed"]])
            words[50:50] = passage
            expected.add((i, item))
        docs.append((i, " ".join(words).upper() if i % 2 else ", ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "the the the " * 20000, "x"), (None, " ".join(items[5]), "x")]
    bench = [(i, " ".join(w) + ".") for i, w in enumerate(items)] + [(70, None), (71, ""), (72, "...")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    found = find_benchmark_passages(table, spark.createDataFrame(bench, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs - {(None, 5)} <= expected
    assert len(pairs & expected) >= 0.98 * len(expected)
    assert (None, 5) in pairs


def test_places_are_characters_of_the_text(spark):
    passage = "Größe über alles zählt hier wohl nicht, sagte die alte Dame dem jungen Mann am Ufer"
    docs = spark.createDataFrame([(1, f"é ü. {passage}! Und mehr.")], "doc_id long, text string")
    row = find_benchmark_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).first()
    assert (row.n_edits, row.start, row.end) == (0, 5, 5 + len(passage))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c d e f")], "doc_id long, item_id long, text string")
    assert find_benchmark_passages(none, some).count() == find_benchmark_passages(some, none).count() == 0
