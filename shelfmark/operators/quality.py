"""Quality checks: admission rules, constraint findings, missing fields, diffs.

Findings are long-form rows built per record with ``inline`` over an array
of rule results, so no rule needs its own pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import is_blank, items, list_blank
from shelfmark.operators.identity import ARK_PRESENT, latest_by
from shelfmark.operators.versions import ancestors_at


def _rule_results(checks: list[tuple[str, str, Column]]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field"))) for rule, field, cond in checks]),
        lambda x: x.isNotNull(),
    )


def admit_records(records: DataFrame, ark_required: Column | None = None) -> DataFrame:
    """Mark each record admitted or rejected with the first failed rule.

    Rules in order: 'no_title', 'no_thumbnail' (no thumbnail URL and no
    is_shown_by), 'no_ark' (no identifier holding an ARK) where
    ``ark_required`` holds; by default for collections whose id is a multiple of 3.
    """
    if ark_required is None:
        ark_required = F.col("collection_id") % 3 == 0
    no_title = list_blank("title")
    no_thumb = (F.col("thumbnail_source").isNull() | is_blank(F.col("thumbnail_source.url"))) & is_blank("is_shown_by")
    has_ark = F.coalesce(F.exists("identifier", lambda x: x.rlike(ARK_PRESENT)), F.lit(False))
    reason = (
        F.when(no_title, "no_title")
        .when(no_thumb, "no_thumbnail")
        .when(ark_required & ~has_ark, "no_ark")
    )
    return records.withColumns({"admitted": reason.isNull(), "reason": reason})


def constraint_checks() -> list[tuple[str, str, Column]]:
    """Required-field rules as (rule, field, failed-condition)."""
    shown_at = F.col("is_shown_at")
    return [
        ("local_id_required", "local_id", is_blank("local_id")),
        ("title_required", "title", list_blank("title")),
        ("rights_required", "rights", list_blank("rights") & is_blank("rights_uri")),
        ("is_shown_at_required", "is_shown_at", is_blank(shown_at)),
        (
            "is_shown_at_form", "is_shown_at",
            ~is_blank(shown_at) & ~(shown_at.startswith("http://") | shown_at.startswith("https://")),
        ),
    ]


def check_constraints(records: DataFrame, keep: list[str] | None = None, level: str = "ERROR") -> DataFrame:
    """One finding row per (record, failed rule) with rule, field and level."""
    keep = keep or ["harvest_id", "mapped_at", "collection_id"]
    return records.select(*keep, F.inline(_rule_results(constraint_checks()))).withColumn("level", F.lit(level))


REQUIRED_FIELDS = ["local_id", "title", "type", "rights", "is_shown_at", "is_shown_by"]


def _missing(df: DataFrame, field: str) -> Column:
    dtype = df.schema[field].dataType.simpleString()
    c = F.col(field)
    if dtype.startswith("array"):
        return list_blank(c)
    return c.isNull() | (c == "")


def missing_fields(records: DataFrame, fields: list[str] = REQUIRED_FIELDS, examples: int = 3) -> DataFrame:
    """Per collection and required field: records missing it, total, first examples.

    Examples are the smallest distinct harvest ids; the per-group limit is
    applied map-side before the shuffle (window group limit), so a large
    collection sends only a few candidates per task.
    """
    flags = F.filter(
        F.array(*[F.when(_missing(records, f), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
    )
    rows = records.select("collection_id", "harvest_id", F.explode(flags).alias("field"))
    counts = rows.groupBy("collection_id", "field").agg(F.count(F.lit(1)).cast("bigint").alias("missing"))
    totals = records.groupBy("collection_id").agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    w = Window.partitionBy("collection_id", "field").orderBy("harvest_id")
    firsts = (
        rows.filter(F.col("harvest_id").isNotNull())
        .select("collection_id", "field", "harvest_id").distinct()
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= examples)
        .groupBy("collection_id", "field")
        .agg(F.array_sort(F.collect_list("harvest_id")).alias("examples"))
    )
    return (
        counts.join(totals, "collection_id")
        .join(firsts, ["collection_id", "field"], "left")
        .select("collection_id", "field", "missing", "total", F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))
    )


def diff_ids(candidate: DataFrame, published: DataFrame) -> DataFrame:
    """Harvest ids only in the published index ('dropped') or only in the candidate ('new').

    Published rows are limited to collections present in the candidate.
    """
    cand = candidate.groupBy("harvest_id").agg(F.min("collection_id").alias("c_cid"))
    colls = candidate.select("collection_id").distinct()
    pub = (
        published.filter(F.col("harvest_id").isNotNull())
        .join(colls, "collection_id", "left_semi")
        .groupBy("harvest_id")
        .agg(F.min("collection_id").alias("p_cid"))
    )
    both = cand.join(pub, "harvest_id", "full_outer")
    return both.filter(F.col("c_cid").isNull() | F.col("p_cid").isNull()).select(
        "harvest_id",
        F.coalesce("c_cid", "p_cid").alias("collection_id"),
        F.when(F.col("c_cid").isNull(), "dropped").otherwise("new").alias("status"),
    )


DIFF_FIELDS = ["title", "creator", "subject", "type", "date", "description", "rights", "language"]


def current_candidates(records: DataFrame, fields: list[str]) -> DataFrame:
    """Per harvest_id the mapped row with the latest mapped_at (ties: greatest first title)."""
    return latest_by(records, "harvest_id", ["mapped_at", F.get(F.col("title"), 0)], ["harvest_id", *fields])


def current_published(index: DataFrame, fields: list[str]) -> DataFrame:
    """Per non-null harvest_id the index row with the latest indexed_at (ties: greatest id)."""
    return latest_by(index.filter(F.col("harvest_id").isNotNull()), "harvest_id", ["indexed_at", "id"], ["harvest_id", *fields])


def list_changes(cand: Column, pub: Column) -> tuple[Column, Column]:
    """(added, removed): distinct non-null items on one side only, sorted."""
    c = F.filter(items(cand), lambda x: x.isNotNull())
    p = F.filter(items(pub), lambda x: x.isNotNull())
    return F.array_sort(F.array_except(c, p)), F.array_sort(F.array_except(p, c))


def _field_changes(candidates: DataFrame, baseline: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """One row per record and field that differ between both sides, with the baseline's ``keep`` columns."""
    cand = candidates.select("harvest_id", *[F.col(f).alias(f"c_{f}") for f in fields])
    base = baseline.select("harvest_id", *keep, *[F.col(f).alias(f"p_{f}") for f in fields])
    changes = []
    for f in fields:
        added, removed = list_changes(F.col(f"c_{f}"), F.col(f"p_{f}"))
        changes.append(F.struct(F.lit(f).alias("field"), added.alias("added"), removed.alias("removed")))
    out = cand.join(base, "harvest_id").select("harvest_id", *keep, F.inline(F.array(*changes)))
    return out.filter((F.size("added") > 0) | (F.size("removed") > 0))


def diff_records(records: DataFrame, index: DataFrame, fields: list[str] = DIFF_FIELDS) -> DataFrame:
    """Field-level changes between each published record and its new mapping, order ignored."""
    return _field_changes(current_candidates(records, fields), current_published(index, fields), fields, [])


def published_mappings(records: DataFrame, index: DataFrame, snapshots: DataFrame, fields: list[str] = DIFF_FIELDS) -> DataFrame:
    """Each published record as it was mapped for the version that is in the index.

    The index names the version published; its mapped version is found by
    walking the version table, and is itself where that table lacks it.  The record is
    the latest of that collection and version.  Where none is stored, as for records published
    before versions were kept (``initial``), the index row stands in for it.
    Returns harvest_id, baseline_version (null for such rows) and ``fields``.
    """
    named = [f"p_{f}" for f in fields]
    published = latest_by(index.filter(F.col("harvest_id").isNotNull()), "harvest_id", ["indexed_at", "id"],
                          ["harvest_id", "collection_id", "version", *fields])
    published = published.withColumnsRenamed(dict(zip(fields, named, strict=True)))
    mapped_from = ancestors_at(snapshots, "mapped_metadata")
    published = published.join(mapped_from, ["collection_id", "version"], "left").select(
        F.struct("harvest_id", "collection_id", F.coalesce("ancestor", "version").alias("version")).alias("key"), *named
    )
    keyed = records.withColumn("key", F.struct("harvest_id", "collection_id", "version"))
    mapped = latest_by(keyed, "key", ["mapped_at", F.get("title", 0)], ["key", *fields]).withColumn("stored", F.lit(True))
    chosen = [F.when(F.col("stored"), F.col(f)).otherwise(F.col(p)).alias(f) for f, p in zip(fields, named, strict=True)]
    return published.join(mapped, "key", "left").select(
        "key.harvest_id", F.when(F.col("stored"), F.col("key.version")).alias("baseline_version"), *chosen
    )


def diff_mappings(records: DataFrame, index: DataFrame, snapshots: DataFrame, fields: list[str] = DIFF_FIELDS) -> DataFrame:
    """Field-level changes between each record's current mapping and the mapping behind its published version.

    Unlike a comparison with the index, this shows only what the source or the
    mapping changed, not what enrichment did on the way to the index.
    """
    baseline = published_mappings(records, index, snapshots, fields)
    return _field_changes(current_candidates(records, fields), baseline, fields, ["baseline_version"])
