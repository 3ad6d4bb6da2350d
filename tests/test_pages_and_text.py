"""Damaged pages, character references and language values; all input is made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.functions.text import strip_markup
from shelfmark.operators.vocabulary import resolve_language
from shelfmark.sources.oai import parse_oai_records, unparsed_pages


def _page(title: str) -> str:
    return (
        "<OAI-PMH><ListRecords><record><header><identifier>a</identifier></header>"
        f"<metadata><oai_dc:dc><dc:title>{title}</dc:title></oai_dc:dc></metadata></record></ListRecords></OAI-PMH>"
    )


def test_bare_ampersand_is_read_and_broken_pages_are_listed(spark):
    bodies = [_page("Salt & Pepper"), _page("Fish &amp; Chips"), _page("<b>never closed"),
              _page("caf&eacute;&nbsp;&copy; &amp;eacute; &#233; &nosuch; &lt;i&gt;")]
    rows = [(1, "v1", n, "url", body) for n, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "collection_id bigint, version string, page_no int, request_url string, body string")
    titles = {r.page_no: r.title for r in parse_oai_records(pages, ["title"]).collect()}
    assert titles == {0: ["Salt & Pepper"], 1: ["Fish & Chips"], 3: ["café\xa0© &eacute; é &nosuch; <i>"]}
    assert [(r.page_no, r.records) for r in unparsed_pages(pages).collect()] == [(2, 1)]


def test_character_references(spark):
    texts = {"&copy 1990": "© 1990", "1990&#150;95": "1990–95", "a &notin; b": "a ∉ b", "R&amp;D": "R&D", "AT&T": "AT&T"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.plain for r in rows.select("text", strip_markup("text").alias("plain")).collect()} == texts


def test_languages_beyond_the_common_ones(spark):
    rows = spark.createDataFrame([(["khm", "Punjabi", "English"],)], "language array<string>")
    found = rows.select(resolve_language(F.col("language")).alias("l")).first().l
    assert [(x.code, x.name) for x in found] == [
        ("khm", "Khmer"), ("pan", "Punjabi"), ("eng", "English")]
