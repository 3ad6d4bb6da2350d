"""Validation of a new mapping against the published baseline.

The candidate side is each harvest id's current mapped row, turned into the
values a search document would carry; the baseline is each harvest id's
current index row.  One left join by harvest id brings them together and
every field rule is evaluated on the joined row, so all rules cost a single
pass: a rule's verdicts are packed into an array and ``inline`` turns the
failures into finding rows.

Modes decide when two values are equal:

* ``strict``: lists equal item by item, in order.
* ``order_insensitive``: lists equal once sorted (repeats still count).
* ``lax``: like ``order_insensitive`` for lists; text compared without case.

Levels order findings (DEBUG < INFO < WARNING < ERROR); results keep those
at or above a minimum level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import items, list_blank, null_if_empty
from shelfmark.operators.identity import latest_by
from shelfmark.operators.publishing import document_id

LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR"]
MODES = ["strict", "order_insensitive", "lax"]


@dataclass(frozen=True)
class FieldRule:
    """How one field is compared: level of a mismatch, mode, whether it is required, and what its values are.

    ``values`` of kind ``text`` compare as they are; ``instant`` as points in
    time, however written; ``registry`` with every registry URL reduced to its id and '::' to ':'.
    """

    field: str
    level: str = "WARNING"
    mode: str = "strict"
    required: bool = False
    values: str = "text"


# Identity and rights fields must match exactly; descriptive fields may be reordered.
DEFAULT_RULES = [
    FieldRule("id", "ERROR", "strict"),
    FieldRule("title", "ERROR", "strict", required=True),
    FieldRule("type", "ERROR", "strict", required=True),
    FieldRule("rights", "ERROR", "strict"),
    FieldRule("creator", "WARNING", "order_insensitive"),
    FieldRule("date", "WARNING", "order_insensitive"),
    FieldRule("subject", "WARNING", "order_insensitive"),
    FieldRule("description", "WARNING", "strict"),
    FieldRule("language", "WARNING", "strict"),
]

# Every field of a published document: those that must be right in content and type, then those that may need review.
DOCUMENT_RULES = [
    FieldRule("id", "ERROR"),
    FieldRule("identifier", "ERROR", "order_insensitive"),
    FieldRule("title", "ERROR", required=True),
    FieldRule("type", "ERROR", required=True),
    *[FieldRule(f, "ERROR") for f in ("rights", "rights_uri", "sort_title", "collection_name", "repository_name", "url_item")],
    *[FieldRule(f, "ERROR", values="registry") for f in (
        "collection_data", "collection_url", "sort_collection_data", "repository_data", "repository_url", "campus_data", "campus_url")],
    *[FieldRule(f, mode="order_insensitive") for f in ("creator", "date", "facet_decade", "format", "subject", "temporal")],
    *[FieldRule(f) for f in (
        "alternative_title", "contributor", "coverage", "description", "extent", "genre", "language", "location", "provenance",
        "publisher", "relation", "rights_holder", "rights_note", "rights_date", "source", "spatial", "transcription", "campus_name")],
    *[FieldRule(f, values="instant") for f in ("sort_date_start", "sort_date_end")],
]

FINDING_COLUMNS = ["harvest_id", "collection_id", "field", "level", "kind", "mode", "candidate", "baseline"]


def candidate_documents(records: DataFrame, fields: list[str]) -> DataFrame:
    """Each harvest id's current mapped row with document-form values.

    The current row has the latest ``mapped_at`` (ties: greatest first title),
    found by a max over a struct, which combines map-side.  Types are
    lower-cased as in published documents, and ``id`` is the public id.
    """
    wanted = [f for f in fields if f != "id"]
    keep = ["harvest_id", "collection_id", "identifier", *[f for f in wanted if f != "identifier"]]
    current = latest_by(records, "harvest_id", ["mapped_at", F.get(F.col("title"), 0)], keep)
    out = current.withColumn("id", document_id(F.col("identifier"), F.col("harvest_id")))
    if "type" in wanted:
        out = out.withColumn("type", F.transform("type", lambda x: F.lower(x)))
    return out


def baseline_documents(index: DataFrame, fields: list[str]) -> DataFrame:
    """Each harvest id's current index row (latest ``indexed_at``, then greatest id)."""
    present = [f for f in fields if f in index.columns and f != "id"]
    base = index.filter(F.col("harvest_id").isNotNull())
    return latest_by(base, "harvest_id", ["indexed_at", "id"], ["harvest_id", "id", *present])


def _as_list(c: Column, dtype: str) -> Column:
    return c if dtype.startswith("array") else F.when(c.isNotNull(), F.array(c))


def values_equal(cand: Column, base: Column, mode: str, is_list: bool) -> Column:
    """Null-safe equality of two values of one field under a comparison mode."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if not is_list:
        if mode == "lax":
            return F.lower(cand).eqNullSafe(F.lower(base))
        return cand.eqNullSafe(base)
    if mode == "strict":
        return cand.eqNullSafe(base)
    return F.array_sort(cand).eqNullSafe(F.array_sort(base))


_REGISTRY_URL = r"https?://[^/\s]+/api/v\d+/(?:collection|repository|campus)/(\d+)/?"


def _comparable(c: Column, rule: FieldRule, dtype: str) -> Column:
    """A field's value in the form in which it is compared."""
    if rule.values == "instant":
        return F.try_to_timestamp(c.cast("string"))
    if rule.values == "registry":
        return F.transform(_as_list(c, dtype), lambda x: F.replace(F.regexp_replace(x, _REGISTRY_URL, "$1"), F.lit("::"), F.lit(":")))
    return c


def _level_at_least(level: str, minimum: str) -> bool:
    return LEVELS.index(level) >= LEVELS.index(minimum)


def compare_to_baseline(
    records: DataFrame,
    index: DataFrame,
    rules: list[FieldRule] = DEFAULT_RULES,
    mode: str | None = None,
    min_level: str = "WARNING",
    new_record_level: str = "WARNING",
) -> DataFrame:
    """Findings from comparing every current mapped record with its published row; see ``compare_documents``."""
    fields = [r.field for r in rules]
    return compare_documents(
        candidate_documents(records, fields), baseline_documents(index, fields), rules, mode, min_level, new_record_level
    )


def compare_documents(
    cand: DataFrame,
    base: DataFrame,
    rules: list[FieldRule] = DOCUMENT_RULES,
    mode: str | None = None,
    min_level: str = "WARNING",
    new_record_level: str = "WARNING",
) -> DataFrame:
    """Findings from comparing documents field by field with a baseline, both with one row per ``harvest_id``.

    ``mode`` overrides each rule's own mode.  Kinds: 'required' (a required
    field is empty in the new mapping), 'content mismatch' (values differ
    under the mode) and 'new record' (no published row).  Values are shown
    as JSON text.  A list and a single value compare as lists.  A field that one
    side lacks is empty there; one that both lack is not compared.  An empty list is no value.
    """
    rules = [r for r in rules if r.field in cand.columns or r.field in base.columns]
    fields = [r.field for r in rules]
    lacking = {f: F.lit(None).cast(base.schema[f].dataType) for f in fields if f not in cand.columns}
    cand = cand.withColumns(lacking).select("harvest_id", "collection_id", *[F.col(f).alias(f"c_{f}") for f in fields])
    base = base.select("harvest_id", F.lit(True).alias("_published"), *[F.col(f).alias(f"b_{f}") for f in fields if f in base.columns])
    joined = cand.join(base, "harvest_id", "left")
    types = dict((n, t.simpleString()) for n, t in ((s.name, s.dataType) for s in joined.schema.fields))
    published = F.col("_published").isNotNull()

    checks = []
    if _level_at_least(new_record_level, min_level):
        checks.append(F.when(~published, F.struct(
            F.lit(None).cast("string").alias("field"), F.lit(new_record_level).alias("level"),
            F.lit("new record").alias("kind"), F.lit(None).cast("string").alias("mode"),
            F.lit(None).cast("string").alias("candidate"), F.lit(None).cast("string").alias("baseline"),
        )))
    for rule in rules:
        if not _level_at_least(rule.level, min_level):
            continue
        f = rule.field
        use = mode or rule.mode
        c = F.col(f"c_{f}")
        b = F.col(f"b_{f}") if f"b_{f}" in joined.columns else F.lit(None).cast(types[f"c_{f}"])
        is_list = types[f"c_{f}"].startswith("array")
        if f"b_{f}" in joined.columns and types[f"b_{f}"] != types[f"c_{f}"] and rule.values != "instant":
            c, b = _as_list(c, types[f"c_{f}"]), _as_list(b, types[f"b_{f}"])
            is_list = True
        if is_list:
            c, b = null_if_empty(c), null_if_empty(b)
        shown_c = F.to_json(F.array(c)) if not is_list else F.to_json(c)
        shown_b = F.to_json(F.array(b)) if not is_list else F.to_json(b)
        kind = "array" if is_list else "string"
        plain_c, plain_b = _comparable(c, rule, kind), _comparable(b, rule, kind)
        if rule.required:
            empty = list_blank(c) if is_list else (c.isNull() | (F.trim(c) == ""))
            checks.append(F.when(empty, F.struct(
                F.lit(f).alias("field"), F.lit(rule.level).alias("level"), F.lit("required").alias("kind"),
                F.lit(use).alias("mode"), shown_c.alias("candidate"), F.lit(None).cast("string").alias("baseline"),
            )))
        differs = published & ~values_equal(plain_c, plain_b, use, is_list or rule.values == "registry")
        checks.append(F.when(differs, F.struct(
            F.lit(f).alias("field"), F.lit(rule.level).alias("level"), F.lit("content mismatch").alias("kind"),
            F.lit(use).alias("mode"), shown_c.alias("candidate"), shown_b.alias("baseline"),
        )))
    if not checks:
        return joined.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in FINDING_COLUMNS)).withColumn(
            "collection_id", F.lit(None).cast("bigint"))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return joined.select("harvest_id", "collection_id", F.inline(found)).select(*FINDING_COLUMNS)


@dataclass(frozen=True)
class Tolerance:
    """A known, accepted difference: both sides are normalised the same way per item,
    or, with ``superset``, the new values only need to contain the published ones,
    or, with ``when_baseline_empty``, any new value is accepted where nothing was published."""

    name: str
    fields: tuple[str, ...]
    pattern: str | None = None
    replacement: str = ""
    lower: bool = False
    sort_distinct: bool = False
    superset: bool = False
    when_baseline_empty: bool = False


URL_FIELDS = ("identifier", "is_shown_at", "is_shown_by")
TEXT_FIELDS = ("title", "creator", "subject", "description", "rights", "date", "language", "type")

# Differences accepted by default, checked in this order; the first that accepts a change names it.
DEFAULT_TOLERANCES = [
    Tolerance("url scheme", URL_FIELDS, pattern=r"^https?://", replacement=""),
    Tolerance("trailing dot or space", TEXT_FIELDS, pattern=r"[.\s]+$", replacement=""),
    Tolerance("spaces, order and repeats", TEXT_FIELDS, pattern=r"\s+", replacement="", sort_distinct=True),
    Tolerance("case", TEXT_FIELDS, lower=True),
    Tolerance("masked digits", ("identifier", "description"), pattern=r"\d+", replacement="#"),
    Tolerance("superset", ("subject", "creator", "identifier"), superset=True),
    Tolerance("allowed where baseline empty", ("rights", "type", "language"), when_baseline_empty=True),
]


def _normalised(values: Column, tol: Tolerance) -> Column:
    def one(x: Column) -> Column:
        y = x
        if tol.pattern is not None:
            y = F.regexp_replace(y, tol.pattern, tol.replacement)
        if tol.lower:
            y = F.lower(y)
        return y

    out = F.transform(items(values), one)
    if tol.sort_distinct:
        out = F.array_sort(F.array_distinct(out))
    return out


def _accepts(tol: Tolerance, c: Column, b: Column) -> Column:
    if tol.when_baseline_empty:
        return (b.isNull() | (F.size(b) == 0)) & c.isNotNull()
    if tol.superset:
        return F.size(F.array_except(items(b), items(c))) == 0
    return _normalised(c, tol) == _normalised(b, tol)


def compare_with_tolerance(
    records: DataFrame,
    index: DataFrame,
    tolerances: list[Tolerance] = DEFAULT_TOLERANCES,
    rules: list[FieldRule] = DEFAULT_RULES,
    min_level: str = "WARNING",
) -> DataFrame:
    """Content mismatches of the baseline comparison, each either accepted by a
    known tolerance (``accepted_by`` names it) or left standing (``accepted_by``
    null).  Fields compared here are list fields; other findings pass through."""
    findings = compare_to_baseline(records, index, rules, mode=None, min_level=min_level)
    mism = findings.filter(F.col("kind") == "content mismatch")
    list_type = "array<string>"
    c = F.from_json("candidate", list_type)
    b = F.from_json("baseline", list_type)
    verdict = F.lit(None).cast("string")
    for tol in reversed(tolerances):
        applies = F.col("field").isin(*tol.fields)
        verdict = F.when(applies & F.coalesce(_accepts(tol, c, b), F.lit(False)), F.lit(tol.name)).otherwise(verdict)
    checked = mism.withColumn("accepted_by", verdict)
    others = findings.filter(F.col("kind") != "content mismatch").withColumn("accepted_by", F.lit(None).cast("string"))
    return checked.unionByName(others)


_RUNS = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"


def edit_signature(old: Column, new: Column) -> Column:
    """What was taken out of ``old`` and put into ``new``, so that equal corrections read the same.

    Both texts are cut into runs of letters, digits and other marks; the runs
    that only one of them has are listed.  Texts with less than half of their
    distinct runs in common count as rewritten; short ones are given in full,
    long ones by a checksum of both texts, so unrelated rewrites never read the same.
    """
    before, after = (F.array_distinct(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_RUNS), F.lit(0))) for c in (old, new))
    gone, fresh = F.array_except(before, after), F.array_except(after, before)
    differ = F.size(gone) + F.size(fresh)
    listed = F.concat(F.lit("["), F.array_join(gone, " "), F.lit("] to ["), F.array_join(fresh, " "), F.lit("]"))
    full = F.concat_ws(" -> ", *(F.coalesce(c, F.lit("(none)")) for c in (old, new)))
    rewritten = F.concat(F.lit("rewritten "), F.md5(F.encode(full, "UTF-8")))
    return (
        F.when(old.eqNullSafe(new), "unchanged")
        .when(differ == 0, "same words, other order or spacing")
        .when(differ * 2 > F.size(before) + F.size(after), F.when(F.length(full) <= 80, full).otherwise(rewritten))
        .otherwise(listed)
    )


CHANGE_FIELDS = ["title", "creator", "subject", "type", "date", "description", "rights", "language"]


def field_changes(records: DataFrame, index: DataFrame, fields: list[str] = CHANGE_FIELDS) -> DataFrame:
    """(collection_id, harvest_id, field, old, new) for every changed field of a
    record present in both the index and the new mapping.

    Lists are compared ignoring order: both sides are sorted and joined with
    ' | ' into one text each; a field is changed when those texts differ.
    """
    cand = candidate_documents(records, fields).select(
        "harvest_id", "collection_id", *[F.col(f).alias(f"c_{f}") for f in fields])
    base = baseline_documents(index, fields).select("harvest_id", *[F.col(f).alias(f"b_{f}") for f in fields])
    joined = cand.join(base, "harvest_id")

    def text(c: Column) -> Column:
        return F.array_join(F.array_sort(F.filter(items(c), lambda x: x.isNotNull())), " | ")

    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), text(F.col(f"b_{f}")).alias("old"), text(F.col(f"c_{f}")).alias("new"))
        for f in fields
    ])
    return joined.select("collection_id", "harvest_id", F.inline(pairs)).filter(F.col("old") != F.col("new"))


def change_patterns(changes: DataFrame, examples: int = 3) -> DataFrame:
    """Group field changes by edit signature and class each group.

    Per collection, ``changed`` is
    the number of records with any change; a signature found in all of them is
    'all', in at least 80% 'most', in two or more 'multiple', otherwise
    'record-specific'.  ``examples`` lists up to three records carrying the
    change (smallest harvest ids); for 'most', ``exceptions`` lists up to
    three changed records lacking it.  ``changes`` is read several times, so
    pass a stored table rather than a computed plan.
    """
    signature = F.concat(F.col("field"), F.lit(": "), edit_signature(F.col("old"), F.col("new")))
    signed = changes.select("collection_id", "harvest_id", "field", signature.alias("signature"))
    per_record = signed.select("collection_id", "harvest_id", "field", "signature").distinct()
    changed = changes.groupBy("collection_id").agg(F.countDistinct("harvest_id").cast("bigint").alias("changed"))
    counts = per_record.groupBy("collection_id", "field", "signature").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    classed = counts.join(changed, "collection_id").withColumn(
        "class",
        F.when(F.col("records") == F.col("changed"), "all")
        .when(F.col("records") >= F.col("changed") * 0.8, "most")
        .when(F.col("records") > 1, "multiple")
        .otherwise("record-specific"),
    )
    w = Window.partitionBy("collection_id", "signature").orderBy("harvest_id")
    firsts = (
        per_record.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= examples)
        .groupBy("collection_id", "signature").agg(F.array_sort(F.collect_list("harvest_id")).alias("examples"))
    )
    most = classed.filter(F.col("class") == "most").select("collection_id", "signature")
    changed_ids = changes.select("collection_id", "harvest_id").distinct()
    lacking = (
        changed_ids.join(most, "collection_id")
        .join(per_record.select("collection_id", "harvest_id", "signature"), ["collection_id", "harvest_id", "signature"], "left_anti")
    )
    w2 = Window.partitionBy("collection_id", "signature").orderBy("harvest_id")
    exceptions = (
        lacking.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= examples)
        .groupBy("collection_id", "signature").agg(F.array_sort(F.collect_list("harvest_id")).alias("exceptions"))
    )
    return (
        classed.join(firsts, ["collection_id", "signature"], "left")
        .join(exceptions, ["collection_id", "signature"], "left")
        .select(
            "collection_id", "field", "signature", "class", "records", "changed",
            F.round(F.col("records") / F.col("changed"), 4).alias("share"),
            "examples",
            F.when(F.col("class") == "most", F.coalesce("exceptions", F.array().cast("array<string>"))).alias("exceptions"),
        )
    )


def qa_report(diff: DataFrame, missing: DataFrame, patterns: DataFrame, totals: DataFrame) -> DataFrame:
    """One review row per collection from id differences, missing required
    fields and grouped change patterns.

    ``diff`` has (harvest_id, collection_id, status); ``missing`` has
    (collection_id, field, missing, total); ``patterns`` is the output of
    :func:`change_patterns`; ``totals`` has (collection_id, records).  Every
    input is already one or a few rows per collection, so the joins are small.
    """
    ids = diff.groupBy("collection_id").agg(
        F.count_if(F.col("status") == "dropped").cast("bigint").alias("dropped"),
        F.count_if(F.col("status") == "new").cast("bigint").alias("new"),
    )
    miss = missing.groupBy("collection_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "missing")))).alias("missing_fields")
    )
    pats = patterns.groupBy("collection_id").agg(
        F.max("changed").alias("changed_records"),
        F.count_if(F.col("class") == "all").cast("bigint").alias("changes_in_all"),
        F.count_if(F.col("class") == "most").cast("bigint").alias("changes_in_most"),
        F.count_if(F.col("class") == "multiple").cast("bigint").alias("changes_in_multiple"),
        F.count_if(F.col("class") == "record-specific").cast("bigint").alias("record_specific_changes"),
        F.max_by("signature", F.struct("records", F.col("signature"))).alias("top_change"),
    )
    out = (
        totals.join(ids, "collection_id", "full_outer")
        .join(miss, "collection_id", "left")
        .join(pats, "collection_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "collection_id",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("dropped", zero).alias("dropped"),
        F.coalesce("new", zero).alias("new"),
        "missing_fields",
        F.coalesce("changed_records", zero).alias("changed_records"),
        F.coalesce("changes_in_all", zero).alias("changes_in_all"),
        F.coalesce("changes_in_most", zero).alias("changes_in_most"),
        F.coalesce("changes_in_multiple", zero).alias("changes_in_multiple"),
        F.coalesce("record_specific_changes", zero).alias("record_specific_changes"),
        "top_change",
    )
