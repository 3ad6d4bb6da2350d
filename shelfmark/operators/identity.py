"""Record identity: public ids, and one current row per harvested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import first_item
from shelfmark.functions.text import utrim

# An ARK: 'ark:/', a five-digit authority number, '/', then a name.
ARK_PATTERN = r"(?U)ark:/\d{5}/[^/|\s]*"
ARK_PRESENT = r"ark:/\d{5}/"


def first_ark(identifiers: Column, pattern: str = ARK_PATTERN) -> Column:
    """The first ARK found scanning identifier values in order, else null."""
    found = F.filter(
        F.transform(identifiers, lambda x: F.regexp_extract(x, pattern, 0)), lambda x: x.isNotNull() & (x != "")
    )
    return F.get(found, 0)


def md5_id(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(F.encode(text, "UTF-8"))


def public_id(identifiers: Column, collection_id: Column, local_id: Column, harvest_type: Column) -> Column:
    """Public id: first ARK in the identifiers; the local id for asset-repository
    sources; else MD5 of ``<collection_id>--<local_id>``; null without a local id."""
    has_local = local_id.isNotNull() & (local_id != "")
    return F.coalesce(
        first_ark(identifiers),
        F.when((harvest_type == "nuxeo") & has_local, local_id),
        F.when(has_local, md5_id(F.concat(collection_id.cast("string"), F.lit("--"), local_id))),
    )


def assign_public_id(records: DataFrame, collections: DataFrame) -> DataFrame:
    """Add ``id`` to every record, using the registry's harvest type."""
    reg = collections.select(F.col("id").alias("_reg_id"), F.col("harvest_type").alias("_harvest_type"))
    joined = records.join(reg, F.col("collection_id") == F.col("_reg_id"), "left")
    return joined.withColumn(
        "id", public_id(F.col("identifier"), F.col("collection_id"), F.col("local_id"), F.col("_harvest_type"))
    ).drop("_reg_id", "_harvest_type")


def latest_record_per_id(records: DataFrame) -> DataFrame:
    """One current row per harvest_id, with copy and variant counts.

    Exact repeats collapse in a first aggregation over the whole row (combined
    map-side); the current row is then the maximum of (mapped_at, version,
    first title, ...) per harvest_id, an aggregate rather than a window, so a
    record copied very many times costs one partial aggregate per task.
    """
    cols = records.columns
    distinct_rows = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(
        F.struct(
            F.col("mapped_at"), F.col("version"), first_item("title").alias("t0"),
            F.col("collection_id"), F.col("title"),
        )
    )
    per = distinct_rows.groupBy("harvest_id").agg(
        best.alias("_best"),
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
    )
    return per.select(
        "harvest_id", "_best.collection_id", "_best.version", "_best.mapped_at", "_best.title", "copies", "variants"
    )


def latest_by(df: DataFrame, key: str, order: list[Column | str], keep: list[str]) -> DataFrame:
    """Per ``key``, the row whose ``order`` values are greatest; keeps ``keep`` columns.

    A max over a struct: partial aggregation makes this safe for hot keys.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c) for c in keep if c != key]
    return df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_m")).select(
        key, *[F.col(f"_m.{c}").alias(c) for c in keep if c != key]
    )


def landing_page_key(url: Column | str) -> Column:
    """A landing page without edge white space, its http or https scheme and one final slash; null if blank."""
    bare = F.regexp_replace(utrim(url), r"^(?i:https?://)", "")
    key = F.regexp_replace(bare, "/$", "")
    return F.when(key != "", key)


def redirect_changed_ids(legacy: DataFrame, records: DataFrame, collections: DataFrame) -> DataFrame:
    """Where each public id that no longer exists must lead: the item now at the same landing page.

    Returns, for every legacy row whose id no mapped record has, harvest_id,
    old_id, status and new_id: 'moved' with the one successor, else 'lost'
    (none) or 'ambiguous' (several) and null.
    """
    current = assign_public_id(records, collections).select("id", landing_page_key("is_shown_at").alias("page")).filter("id is not null")
    # One successor is enough to know, so the smallest and greatest id per page tell all three cases apart.
    at_page = current.filter("page is not null").groupBy("page").agg(F.min("id").alias("new_id"), F.max("id").alias("other"))
    gone = legacy.select("harvest_id", "id", landing_page_key("url_item").alias("page")).join(
        current.select("id").distinct(), "id", "left_anti"
    )
    one = F.col("new_id") == F.col("other")
    return gone.join(at_page, "page", "left").select(
        "harvest_id", F.col("id").alias("old_id"),
        F.when(one, "moved").when(F.col("new_id").isNull(), "lost").otherwise("ambiguous").alias("status"),
        F.when(one, F.col("new_id")).alias("new_id"),
    )
