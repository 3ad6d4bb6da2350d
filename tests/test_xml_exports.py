"""XML exports read from files by many tasks, and from stored pages."""

from __future__ import annotations

from shelfmark.sources.xml_pages import read_xml_files, read_xml_records


def test_a_file_read_in_pieces_gives_the_records_of_the_whole(spark, tmp_path):
    # A made-up export with repeated tags, attributes, references, line breaks and an empty record.
    records = "".join(
        f'<item id="{i}">\n<title>Pier {i} &amp; café</title><n>{i}</n><n>0{i}</n>\n<itemtype>a</itemtype></item>\n' for i in range(20_000)
    )
    body = f"<?xml version='1.0'?>\n<export><count>3</count>{records}<item></item></export>\n"
    (tmp_path / "export.xml").write_text(body)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        pieces = read_xml_files(spark, str(tmp_path), "item")
        assert pieces.rdd.getNumPartitions() > 10
        got = [tuple(sorted(r.fields.items())) for r in pieces.collect()]
    finally:
        spark.conf.set(setting, before)
    page = spark.createDataFrame([(1, "v", 0, body)], "collection_id long, version string, page_no int, body string")
    whole = [tuple(sorted(r.fields.items())) for r in read_xml_records(page, "item").collect()]
    assert sorted(got) == sorted(whole) and len(got) == 20_001
    assert (("itemtype", "a"), ("n", "07"), ("title", "Pier 7 & café")) in got
