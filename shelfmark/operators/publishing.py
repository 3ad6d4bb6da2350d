"""Publishing the search index as versioned tables.

Plain Parquet has no MERGE, so an upsert builds the next index table from
the current one and the new documents (anti-join, union) and writes it as
a new table version.  An id may move between collections, and a collection
emptied by a harvest vanishes because its rows are left out, not deleted in
place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import is_blank
from shelfmark.functions.ordering import row_number_within
from shelfmark.operators.identity import md5_id

# An ARK up to the next '/': 'ark:/', five digits, '/', a name.
PUBLISH_ARK = r"ark:/\d{5}/[^/]*"


def document_id(identifiers: Column, harvest_id: Column) -> Column:
    """Document id: the first identifier's ARK, else MD5 of the harvest id."""
    arks = F.filter(
        F.transform(identifiers, lambda x: F.regexp_extract(x, PUBLISH_ARK, 0)), lambda x: x.isNotNull() & (x != "")
    )
    return F.coalesce(F.get(arks, 0), md5_id(harvest_id))


def collection_documents(records: DataFrame, collection_id: int, version: str | None = None) -> DataFrame:
    """(id, harvest_id, version) for one collection's records of one version.

    The version defaults to the collection's greatest.  An id reached from
    several harvest ids keeps the greatest harvest id.
    """
    recs = records.filter(F.col("collection_id") == collection_id)
    if version is None:
        latest = recs.agg(F.max("version").alias("version"))
        recs = recs.join(latest, "version", "left_semi")
    else:
        recs = recs.filter(F.col("version") == version)
    pairs = recs.select(document_id(F.col("identifier"), F.col("harvest_id")).alias("id"), "harvest_id", "version").distinct()
    return pairs.groupBy("id").agg(F.max(F.struct("harvest_id", "version")).alias("m")).select("id", "m.harvest_id", "m.version")


def publish_version(index: DataFrame, docs: DataFrame, collection_id: int, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Upsert one collection's documents by id, then drop its other versions.

    Returns (the new index, rows removed per old version of the collection).
    Index rows whose id is republished are replaced by the new row, even if
    they belonged to another collection.
    """
    version = docs.agg(F.max("version").alias("_v")).withColumn("collection_id", F.lit(collection_id).cast("bigint"))
    stamped = docs.select("id", "harvest_id", F.lit(collection_id).cast("bigint").alias("collection_id"), "version", F.lit(now).alias("indexed_at"))
    kept = index.join(docs.select("id"), "id", "left_anti")
    stale = (F.col("collection_id") == collection_id) & (F.col("version") != F.col("_v"))
    kept = kept.join(F.broadcast(version), "collection_id", "left")
    removed = kept.filter(stale).groupBy("version").agg(F.count(F.lit(1)).cast("bigint").alias("rows_removed"))
    survivors = kept.filter(~F.coalesce(stale, F.lit(False))).drop("_v")
    new_index = survivors.unionByName(stamped, allowMissingColumns=True)
    return new_index, removed.select(F.lit(collection_id).cast("bigint").alias("collection_id"), "version", "rows_removed")


def unpublish(index: DataFrame, collection_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """Remove collections from the index; count removed rows per (collection, version)."""
    gone = F.col("collection_id").isin(*collection_ids)
    removed = index.filter(gone).groupBy("collection_id", "version").agg(F.count(F.lit(1)).cast("bigint").alias("rows_removed"))
    return index.filter(~F.coalesce(gone, F.lit(False))), removed


def merge_indexes(*indexes: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Combine index tables by id; a later table wins over an earlier one.

    Within one table a repeated id keeps its latest indexed_at, then
    greatest collection_id, then greatest version.  ``source`` names the
    table the kept row came from.
    """
    labels = labels or [chr(ord("A") + i) for i in range(len(indexes))]
    tagged = None
    for rank, (df, label) in enumerate(zip(indexes, labels)):
        t = df.withColumns({"_rank": F.lit(rank), "source": F.lit(label)})
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    cols = [c for c in tagged.columns if c not in ("id", "_rank", "indexed_at", "collection_id", "version")]
    best = F.max(F.struct("_rank", "indexed_at", "collection_id", "version", *cols))
    return tagged.groupBy("id").agg(best.alias("_b")).select(
        "id", "_b.collection_id", "_b.version", "_b.indexed_at", *[F.col(f"_b.{c}").alias(c) for c in cols]
    )


def apply_edits(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert hand-made edits by id: edited columns replace the published ones.

    ``edits`` has ``id`` and the columns it sets, one row per id.  Rows
    without an edit are unchanged, repeats included.
    """
    set_cols = [c for c in edits.columns if c != "id"]
    e = edits.select(F.col("id").alias("_eid"), *[F.col(c).alias(f"_e_{c}") for c in set_cols])
    joined = index.join(e, F.col("id") == F.col("_eid"), "left")
    has = F.col("_eid").isNotNull()
    return joined.withColumns({c: F.when(has, F.col(f"_e_{c}")).otherwise(F.col(c)) for c in set_cols}).drop(
        "_eid", *[f"_e_{c}" for c in set_cols]
    )


def backfill_index(index: DataFrame, title_default: str = "~title unknown") -> DataFrame:
    """Fill blank sort titles and add initial lineage to rows published before versioning."""
    initial = F.coalesce(F.col("version") == "initial", F.lit(False))
    blank = is_blank("sort_title")
    return index.withColumns(
        {
            "sort_title": F.when(blank, F.lit(title_default)).otherwise(F.col("sort_title")),
            "lineage_version": F.col("version"),
            "lineage_page": F.when(initial, F.lit(0)).cast("int"),
            "changed": blank | initial,
        }
    )


def bulk_lines(index: DataFrame, index_name: str) -> DataFrame:
    """Bulk-request lines per document: an action naming index and id, then the document.

    Null fields are left out of the document; dates are YYYY-MM-DD and
    timestamps ISO 8601 in UTC.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id")).alias("index")))
    doc = F.to_json(
        F.struct(*[F.col(c) for c in index.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"},
    )
    return index.select("id", action.alias("action"), doc.alias("document"))


def query_value_encode(c: Column) -> Column:
    """Percent-encode text as a URL query value (UTF-8, space as '+').

    Unreserved characters are letters, digits and ``_.-~``.
    """
    enc = F.url_encode(c)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def findings_export(findings: DataFrame, review_base: str) -> DataFrame:
    """Findings numbered by (harvest_id, rule, mapped_at) with a review link each."""
    numbered = row_number_within(findings, [], ["harvest_id", "rule", "mapped_at"], "line_no")
    return numbered.withColumn("review_url", F.concat(F.lit(review_base), query_value_encode(F.col("harvest_id"))))


def write_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """A folder of CSV files, each with a header, every value quoted, rows in ``order``.

    The sort and the writing run in parallel over range partitions, one file
    each; in the order of their names, the files hold the sorted rows.
    """
    (
        df.orderBy(*order).write.mode("overwrite")
        .option("header", True).option("quoteAll", True).option("escape", '"')
        .csv(path)
    )
