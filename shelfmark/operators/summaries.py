"""Counts per collection: harvests, mappings, content and the published index.

All of these aggregate with partial (map-side) aggregation first, so a
collection holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.functions.ordering import row_number_within
from shelfmark.functions.text import utrim
from shelfmark.operators.identity import latest_by
from shelfmark.sources.oai import (
    deleted_record_count,
    distinct_pages,
    latest_version_pages,
    record_element_count,
    resumption_token,
)


def harvest_summary(pages: DataFrame, collections: DataFrame) -> DataFrame:
    """Pages, live and deleted records of each collection's latest harvest.

    The latest harvest is the greatest version of the collection's pages.
    status compares live records with the registry's expected count:
    'new' (more), 'lost' (fewer), 'same', or null without an expectation.
    """
    latest = latest_version_pages(pages).select(
        "collection_id", "version", "page_no",
        record_element_count("body").alias("n"), deleted_record_count("body").alias("d"),
    )
    per = latest.groupBy("collection_id", "version").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("n") - F.col("d")).alias("records"),
        F.sum("d").alias("deleted"),
    )
    expected = collections.select(F.col("id").alias("collection_id"), "expected_count")
    out = per.join(expected, "collection_id", "left")
    status = (
        F.when(F.col("expected_count").isNull(), F.lit(None).cast("string"))
        .when(F.col("records") > F.col("expected_count"), "new")
        .when(F.col("records") < F.col("expected_count"), "lost")
        .otherwise("same")
    )
    return out.select(
        "collection_id", "version",
        F.col("pages").cast("bigint").alias("pages"),
        F.col("records").cast("bigint").alias("records"),
        F.col("deleted").cast("bigint").alias("deleted"),
        F.col("expected_count").cast("bigint").alias("expected_count"),
        status.alias("status"),
    )


def latest_version_page_list(pages: DataFrame) -> DataFrame:
    """Each page of every collection's greatest version, once, with sizes."""
    return latest_version_pages(pages).select(
        "collection_id", "version", "page_no",
        record_element_count("body").cast("bigint").alias("record_elements"),
        F.length("body").cast("bigint").alias("body_chars"),
    )


def interrupted_harvests(pages: DataFrame) -> DataFrame:
    """Harvests whose last page still carries a resumption token.

    One row per (collection_id, version) whose greatest page_no has a
    non-empty token, with the cursor to resume from and what was fetched.
    """
    pg = distinct_pages(pages).select(
        "collection_id", "version", "page_no",
        record_element_count("body").alias("n"), resumption_token("body").alias("token"),
    )
    per = pg.groupBy("collection_id", "version").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages_fetched"),
        F.max("page_no").cast("int").alias("last_page_no"),
        F.sum("n").cast("bigint").alias("records_fetched"),
        F.max_by("token", "page_no").alias("resume_token"),
    )
    return per.filter(F.col("resume_token") != "")


def mapping_summary(records: DataFrame) -> DataFrame:
    """Rows, distinct records, pages, component records and exact repeats per version.

    Exact repeats collapse in a first aggregation on the whole row, which
    combines map-side, before the per-version counts.
    """
    cols = records.columns
    distinct_rows = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("collection_id", "version").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_distinct("harvest_id").cast("bigint").alias("records"),
        F.count_distinct("page_no").cast("bigint").alias("pages"),
        F.count_distinct(F.when(F.col("parent_id").isNotNull(), F.col("harvest_id"))).cast("bigint").alias("children"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def content_summary(records: DataFrame) -> DataFrame:
    """Records by media type per collection, plus an 'all' row per collection.

    A record without thumbnail URL and without is_shown_by misses its
    thumbnail: a warning for sound recordings, otherwise an error.
    """
    missing = F.col("thumbnail_source.url").isNull() & F.col("is_shown_by").isNull()
    sound = F.coalesce(F.exists("type", lambda x: F.lower(utrim(x)) == "sound"), F.lit(False))
    base = records.select(
        "collection_id",
        F.coalesce(F.col("media_source.mimetype"), F.lit("none")).alias("media_mimetype"),
        F.col("parent_id").isNotNull().alias("child"),
        missing.alias("missing"),
        (missing & sound).alias("warn"),
    )
    agg = base.groupingSets(
        [["collection_id", "media_mimetype"], ["collection_id"]], "collection_id", "media_mimetype"
    ).agg(
        F.grouping("media_mimetype").alias("_all"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("child").alias("children"),
        F.count_if("missing").alias("missing_thumbnail"),
        F.count_if("warn").alias("warnings"),
    )
    return agg.select(
        "collection_id",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("media_mimetype")).alias("media_mimetype"),
        F.col("records").cast("bigint"),
        F.col("children").cast("bigint"),
        F.col("missing_thumbnail").cast("bigint"),
        F.col("warnings").cast("bigint"),
        (F.col("missing_thumbnail") - F.col("warnings")).cast("bigint").alias("errors"),
    )


def index_facets(index: DataFrame, field: str = "type", k: int = 3) -> DataFrame:
    """Top ``k`` values of a list field per collection, and version counts.

    rank is dense by count descending, then value ascending.  A collection
    whose rows carry more than one version is flagged ``mixed``.
    """
    values = index.select("collection_id", F.explode(field).alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy("collection_id", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    w = Window.partitionBy("collection_id").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.dense_rank().over(w).cast("int")).filter(F.col("rank") <= k)
    versions = index.groupBy("collection_id").agg(F.count_distinct("version").cast("bigint").alias("versions"))
    return top.join(versions, "collection_id").select(
        "collection_id", "value", "count", "rank", "versions", (F.col("versions") > 1).alias("mixed")
    )


def duplicate_ids(index: DataFrame) -> DataFrame:
    """Public ids found in two or more index rows, most frequent first.

    The global rank uses the range-partitioned numbering, not a window over
    one partition.
    """
    dup = (
        index.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("occurrences"),
            F.count_distinct("collection_id").cast("bigint").alias("collections"),
        )
        .filter(F.col("occurrences") >= 2)
        .withColumn("surplus", F.col("occurrences") - 1)
    )
    ranked = row_number_within(dup, [], [F.col("occurrences").desc(), F.col("id").asc()], "rank")
    return ranked.select("id", "occurrences", "surplus", "collections", F.col("rank").cast("int"))


def repository_type_decades(index: DataFrame, collections: DataFrame) -> DataFrame:
    """Published records per repository, resource type and decade.

    A record counts by its latest index row, once for each combination of its
    repositories, types and decades; 'unknown' stands for a missing type or
    decade, and a null repository for records of collections without one.
    """
    current = latest_by(index, "id", ["indexed_at", "collection_id", "version", "harvest_id"],
                        ["id", "collection_id", "type", "facet_decade"])
    unknown = F.array(F.lit("unknown"))

    def distinct_or_unknown(values: Column) -> Column:
        return F.coalesce(null_if_empty(F.array_distinct(values)), unknown)

    types = F.filter(F.transform("type", lambda t: F.lower(utrim(t))), lambda t: t != "")
    decades = F.filter("facet_decade", lambda d: d.isNotNull())
    named = collections.select(F.col("id").alias("collection_id"), F.explode("repository").alias("r")).select(
        "collection_id", F.col("r.id").cast("string").alias("repository_id"), F.col("r.name").alias("name")
    ).filter("repository_id is not null")
    names = named.groupBy("repository_id").agg(F.min("name").alias("repository_name"))
    counted = (
        current.join(named.select("collection_id", "repository_id").distinct(), "collection_id", "left")
        .select("repository_id", F.explode(distinct_or_unknown(types)).alias("type"), distinct_or_unknown(decades).alias("decades"))
        .select("repository_id", "type", F.explode("decades").alias("decade"))
        .groupBy("repository_id", "type", "decade").agg(F.count(F.lit(1)).alias("records"))
    )
    return counted.join(names, "repository_id", "left").select("repository_id", "repository_name", "type", "decade", "records")
