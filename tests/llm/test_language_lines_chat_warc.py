import hashlib
from base64 import b32encode

from shelfmark.llm.chat import rotate_perspectives
from shelfmark.llm.language import identify_language, train_language_model
from shelfmark.llm.line_templates import drop_recurring_lines
from shelfmark.llm.warc import read_archives, write_archives
from shelfmark.session import run_dir


def test_held_out_accuracy_and_texts_without_letters(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(docs.filter("doc_id % 4 <> 2"))
    found = identify_language(docs.filter("doc_id % 4 = 2"), model).filter("lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (3, "12 ½ !?", 3.0), (4, "le", 3.0)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[3].score == 0
    assert rows[4].lang_pred == "fr" and 0 <= rows[4].score <= 1
    assert train_language_model(docs.limit(0)).predict("text") == ("und", 0.0)


def test_recurring_templates_stay_in_one_document_only(spark):
    own = [" ".join(chr(97 + i) * k for k in range(1, 9)) for i in range(6)]
    rows = [(i, f"Posted on 2024-01-{i:02d} by user{i} in the evening\n\n{own[i]}\nshared by {'two' if i < 2 else own[i]}", "x")
            for i in range(6)]
    rows += [(10, None, "x"), (11, "", "x"), (None, "alone", "x"), (12, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert len(found) == len(rows) and found[10].text is None and found[11].text == "" and found[None].text == "alone"
    kept = [i for i in range(6) if found[i].text.startswith("Posted")]
    assert len(kept) == 1
    assert all(own[i] in found[i].text for i in range(6)) and found[12].n_lines_dropped == 0
    assert all("shared by two" in found[i].text for i in (0, 1))
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_are_taken_out_once_and_not_sent_to_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, "a line that recurs\nanother") for i in range(4)], "doc_id long, text string")
    drop_recurring_lines(docs).filter("n_lines_dropped = 0 or text rlike '\\\\S'").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Broadcast" not in plan


def test_templates_with_thousands_of_variants(spark):
    # Names and texts are made up for the test.
    def name(i):
        return "".join(chr(97 + i // 26**k % 26) for k in range(4))

    rows = [(i, f"{name(7 * i)}\nThanks for reading this, {name(i)}\n"
                f"This post was written {name(i)} and first shown on the pages of our club") for i in range(4500)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_lines_dropped for r in found) == [0] + [2] * 4499
    assert all(r.text.split("\n")[0] == name(7 * r.doc_id) for r in found)


def test_each_speaker_is_the_assistant_once(spark):
    # Made-up dialogue.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann B", "Hi <|end|>"), (1, 2, "Bo", "Hello"), (1, 2, "Bo", "Hello"), (1, 3, "Ann B", None),
             (2, 0, "system", "alone"), (None, None, None, "who?")]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, speaker int")
    rows = {(r.conv_id, r.speaker): r for r in rotate_perspectives(table).collect()}
    assert set(rows) == {(1, "Ann B"), (1, "Bo"), (None, "unknown")}
    bo = rows[1, "Bo"]
    assert bo.text == ("<|start|>system\nBe kind.<|end|>\n<|start|>user name=Ann_B\nHi < |end|><|end|>\n"
                       "<|start|>assistant\nHello<|end|>\n<|start|>user name=Ann_B\n<|end|>\n")
    at, trained = 0, ""
    for span in bo["mask"]:
        trained += bo.text[at : at + span.n_chars] if span.trained else ""
        at += span.n_chars
    assert at == len(bo.text) and trained == "Hello<|end|>\n"
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_archives_round_trip_from_any_byte_range(spark):
    rows = [(i, f"http://h/{i}", f"<p>{i % 7}</p>" * (i % 7 * 900)) for i in range(60)]
    rows += [(100, None, None), (101, "bad\r\nurl", ""), (None, "http://h", "é"), (102, "x", "é" * 300_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    files = write_archives(pages, run_dir(spark, "archives"))
    largest = {}
    for i, _, h in rows:
        largest[h or ""] = max(i if i is not None else -1, largest.get(h or "", -1))
    expected = []
    for i, _, h in rows:
        payload, first = (h or "").encode(), largest[h or ""]
        revisit = first not in (i, -1)
        expected.append((i, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", first if revisit else None))
    for split in (1000, 1 << 24):
        assert sorted(map(tuple, read_archives(files, split).collect()), key=str) == sorted(expected, key=str)
    assert read_archives(write_archives(pages.limit(0), run_dir(spark, "archives"))).count() == 0
