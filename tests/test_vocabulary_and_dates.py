"""Date parsing, type classification and language resolution on hand-made rows."""

from __future__ import annotations

import pytest

from shelfmark.operators import dates, vocabulary

# (input, begin, end) pairs: published examples of the parsing rules, plus odd values.
DATE_CASES = [
    ("ca. July 1896", "1896-07", "1896-07"),
    ("c. 1890-95", "1890", "1895"),
    ("12-19-2010", "2010-12-19", "2010-12-19"),
    ("5/7/2012", "2012-05-07", "2012-05-07"),
    ("1999 - 2004", "1999", "2004"),
    ("195-", "1950", "1959"),
    ("1920s", "1920", "1929"),
    ("1970-9", "1970-09", "1970-09"),
    ("2001-09", "2001", "2009"),
    ("1970-", "1970", None),
    ("-1970", None, "1970"),
    ("2012-02-31", None, None),
    ("between 1915 and 1910", "1910", "1915"),
    ("1968-08-01/02", "1968-08-01", "1968-08-02"),
    ("October 1933", "1933-10", "1933-10"),
    ("undated", None, None),
    ("0000", None, None),
    ("", None, None),
]


def test_date_forms(spark):
    rows = [(i, [v]) for i, (v, _, _) in enumerate(DATE_CASES)]
    df = dates.normalize_dates(spark.createDataFrame(rows, "id int, date array<string>"))
    got = {r.id: r.date for r in df.collect()}
    for i, (text, begin, end) in enumerate(DATE_CASES):
        if text == "":
            assert got[i] is None
            continue
        (rng,) = got[i]
        assert (rng.begin, rng.end, rng.display) == (begin, end, text), text


def test_dates_sorted_split_and_year_lists(spark):
    df = spark.createDataFrame(
        [(1, ["1980; 1972-1975"]), (2, ["1901", "1905"]), (3, ["1950", "1940"]), (4, None)], "id int, date array<string>"
    )
    got = {r.id: r.date for r in dates.normalize_dates(df).collect()}
    assert [(x.begin, x.end) for x in got[1]] == [("1972", "1975"), ("1980", "1980")]
    assert [(x.begin, x.end) for x in got[2]] == [("1901", "1905")]
    assert [(x.begin, x.end) for x in got[3]] == [("1940", "1940"), ("1950", "1950")]
    assert got[4] is None


@pytest.mark.parametrize(
    "types,formats,want",
    [
        (["Unknown", "Photographs"], None, ["image"]),
        (["mixed material"], None, ["image", "text"]),
        (["http://purl.org/dc/dcmitype/Image"], None, ["image"]),
        (["Unknown"], ["video/mp4"], ["moving image"]),
        (None, ["8 x 10"], None),
        (["Texts"], None, ["text"]),
    ],
)
def test_classify_types(spark, types, formats, want):
    df = spark.createDataFrame([(types, formats)], "type array<string>, format array<string>")
    assert vocabulary.classify_types(df).first().type == want


@pytest.mark.parametrize(
    "values,want",
    [
        (["en-US"], [("eng", "English")]),
        (["  eng ", "English"], [("eng", "English")]),
        (["English; Spanish"], [("eng", "English"), ("spa", "Spanish")]),
        (["xx-pig", "fre"], [("fra", "French")]),
        (["xx-pig"], [(None, "xx-pig")]),
    ],
)
def test_resolve_languages(spark, values, want):
    df = spark.createDataFrame([(values,)], "language array<string>")
    got = vocabulary.resolve_languages(df).first().language
    assert [(x.code, x.name) for x in got] == want


def test_lookup_keeps_order_unmatched_and_nulls(spark):
    df = spark.createDataFrame([(["eng", "zz", None, "fra"],), (None,), ([],)], "language array<string>")
    vocab = vocabulary.language_table(spark)
    got = [r.language for r in vocabulary.lookup_vocabulary(df, "language", vocab).collect()]
    assert sorted(got, key=repr) == sorted([["English", "zz", None, "French"], None, []], key=repr)
    back = vocabulary.lookup_vocabulary(
        spark.createDataFrame([(["English"],)], "language array<string>"), "language", vocab, inverse=True
    ).first().language
    assert back == ["eng"]
