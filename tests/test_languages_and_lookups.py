"""Languages and vocabulary terms resolved through tables."""

from __future__ import annotations

from shelfmark.operators.vocabulary import lookup_vocabulary, read_languages, resolve_languages

# A few lines in the form of the published code table; 'Tolo Minor' and 'Lumen' are made up.
TABLE = """Id\tPart2b\tPart2t\tPart1\tScope\tLanguage_Type\tRef_Name\tComment
eng\teng\teng\ten\tI\tL\tEnglish\t
ell\tgre\tell\tel\tI\tL\tModern Greek (1453-)\t
nah\tnah\tnah\t\tM\tL\tNahuatl\t
qto\t\t\t\tI\tL\tTolo\t
qtm\t\t\t\tI\tL\tTolo Minor\t
qlu\t\t\t\tI\tL\tLumen\t
"""

CASES = [
    (["eng"], [("eng", "English")]),
    (["EN-us", "gre"], [("eng", "English"), ("ell", "Modern Greek (1453-)")]),
    (["nah", "English", "en"], [("nah", "Nahuatl"), ("eng", "English")]),
    (["modern greek"], [("ell", "Modern Greek (1453-)")]),
    (["In Lumen, with some Tolo Minor; English?"], [("qlu", "Lumen"), ("qtm", "Tolo Minor"), ("eng", "English")]),
    (["Tolo / Tolo Minor"], [("qto", "Tolo"), ("qtm", "Tolo Minor")]),
    (["???", "eng", None], [(None, "???"), ("eng", "English")]),
    ([" nothing known "], [(None, "nothing known")]),
    ([None], None),
    ([], None),
    (None, None),
]


def test_codes_names_and_word_runs_of_a_full_table(spark, tmp_path):
    (tmp_path / "codes.tab").write_text(TABLE)
    rows = [(i, values) for i, (values, _) in enumerate(CASES)] + [(0, CASES[0][0])]
    df = spark.createDataFrame(rows, "id int, language array<string>")
    table = read_languages(spark, str(tmp_path / "codes.tab"))
    found = resolve_languages(df, target="found", languages=table, keep_unknown=True).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (None if r.found is None else [tuple(x) for x in r.found]) == CASES[r.id][1], r
        assert r.language == CASES[r.id][0]


def test_unknown_values_beside_known_ones_are_dropped_by_default(spark):
    df = spark.createDataFrame([(1, ["???", "eng"]), (2, ["???"])], "id int, language array<string>")
    found = {r.id: [tuple(x) for x in r.language] for r in resolve_languages(df).collect()}
    assert found == {1: [("eng", "English")], 2: [(None, "???")]}


def test_lookup_in_both_directions(spark):
    df = spark.createDataFrame([(1, ["a", "x", None, "a"]), (2, []), (3, None), (4, ["A"])], "id int, code array<string>")
    vocab = spark.createDataFrame([("a", "A"), ("a", "B"), ("b", "B"), (None, "N")], "term string, label string")
    assert {r.id: r.code for r in lookup_vocabulary(df, "code", vocab).collect()} == {1: ["A", "x", None, "A"], 2: [], 3: None, 4: ["A"]}
    assert {r.id: r.code for r in lookup_vocabulary(df, "code", vocab, inverse=True).collect()}[4] == ["a"]
