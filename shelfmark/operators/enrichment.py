"""Per-collection enrichment steps, applied to all collections in one pass.

Each collection's registry row lists its ordered steps (``pre_steps`` then
``steps``), each an operation name and string arguments.  Rather than run
one branch of the plan per collection and union them (a scan per branch),
the steps are joined onto the records, and each record's list of steps is
folded over its fields: what a step does is one ``CASE`` over its name.  The
plan holds that expression once, whatever the number of collections and
however many steps they have, and the records are read once.

Date parsing (``enrich_date``, ``enrich_earliest_date``) is expensive, so
such a step only records which values to parse; the values
are parsed once after all steps, into ``date_ranges`` and ``temporal_ranges``.  Steps with an
unknown name are skipped and listed in ``skipped_steps``, or rejected up
front with ``fail_on_unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import concat_lists, items, null_if_empty
from shelfmark.functions.text import strip_markup, upper_first, utrim
from shelfmark.operators import dates, vocabulary
from shelfmark.operators.cleaning import (
    DEDUPE_FIELDS,
    MARKUP_FIELDS,
    MIME_TYPE_TO_RESOURCE,
    formats_and_type,
    is_date_text,
    normalize_subject,
    tidy_punctuation,
)
from shelfmark.operators.registry import registry_defaults

LIST_FIELDS = [
    "title", "alternative_title", "creator", "contributor", "description", "date", "temporal", "type", "format",
    "extent", "language", "rights", "subject", "spatial", "identifier", "publisher", "relation",
]

# Steps that change nothing in the published data but are valid names.
NO_CHANGE_STEPS = {"geocode", "jsonfy_prop"}

# Steps whose target field is named by the 'field' argument.
FIELD_STEPS = {"drop_long_values", "capitalize_value", "cleanup_value", "shred", "replace_regex", "enrich_date"}

KNOWN_STEPS = FIELD_STEPS | NO_CHANGE_STEPS | {
    "set_prop", "copy_prop", "enrich_format", "enrich_language", "enrich_subject", "strip_html", "enrich_type",
    "filter_fields", "dedupe_sourceresource", "move_date_values", "lookup", "enrich_earliest_date",
    "required_values_from_collection_registry",
}

def _lit_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def _without_empty(c: Column) -> Column:
    return null_if_empty(F.filter(c, lambda x: x.isNotNull() & (x != "")))


def _drop_long(c: Column, max_length: int = 150) -> Column:
    return null_if_empty(F.filter(c, lambda x: x.isNotNull() & (x != "") & (F.length(x) <= max_length)))


def _cleanup(c: Column, field: str) -> Column:
    if field == "description":
        return c
    quotes = field == "title"
    dot = field in ("format", "extent", "rights", "spatial")
    return F.transform(c, lambda x: F.when(x.isNotNull(), tidy_punctuation(x, quotes, dot)))


def _shred(c: Column, delimiter: str = ";") -> Column:
    joined = F.array_join(c, delimiter)
    pieces = F.array_distinct(F.filter(F.transform(F.split(joined, delimiter, -1), lambda x: utrim(x)), lambda x: x != ""))
    return F.when(F.instr(joined, delimiter) > 0, null_if_empty(pieces)).otherwise(c)


def _dedupe(c: Column) -> Column:
    placeholder = (F.size(c) == 1) & F.get(c, 0).isin("none", "[none]")
    return F.when(c.isNull() | (F.size(c) == 0) | F.coalesce(placeholder, F.lit(False)), F.lit(None)).otherwise(F.array_distinct(c))


def _move_dates(subject: Column, temporal: Column) -> tuple[Column, Column]:
    def clean(x: Column) -> Column:
        return utrim(F.regexp_replace(x, r"[().?]", ""))

    def is_date(x: Column) -> Column:
        return x.isNotNull() & is_date_text(clean(x))

    new = F.array_except(F.array_distinct(F.transform(F.filter(subject, is_date), clean)), items(temporal))
    return (
        null_if_empty(F.filter(subject, lambda x: ~is_date(x))),
        F.when(F.size(new) > 0, F.concat(items(temporal), new)).otherwise(temporal),
    )


def _language_names(c: Column) -> Column:
    return F.transform(vocabulary.resolve_language(c), lambda x: x["name"])


def _lookup_languages(c: Column) -> Column:
    names = _lit_map({code3: name for code3, _, _, name in vocabulary.LANGUAGES})
    return F.transform(c, lambda x: F.coalesce(F.try_element_at(names, x), x))


def _registry_value(current: Column, default: Column, mode: Column) -> Column:
    empty = F.coalesce(F.size(current), F.lit(0)) == 0
    return (
        F.when(mode == "overwrite", F.coalesce(default, current))
        .when(mode == "append", concat_lists(current, default))
        .otherwise(F.when(empty, default).otherwise(current))
    )


def _steps_of_registry() -> Column:
    """A collection's steps in order: name, arguments and the field they name."""
    steps = F.concat(F.coalesce("pre_steps", F.array()), F.coalesce("steps", F.array()))
    return F.transform(steps, lambda s: F.struct(
        s["op"].alias("op"), s["args"].alias("args"),
        F.coalesce(s["args"]["field"], s["args"]["prop"], s["args"]["dest"]).alias("target")))


# Steps that change the field named by their arguments.
TARGETED_STEPS = ["drop_long_values", "capitalize_value", "cleanup_value", "shred", "replace_regex", "set_prop",
                  "copy_prop", "required_values_from_collection_registry"]

# What the steps leave for later beside the fields: dates to parse, and the names of unknown steps.
NOTES = {"_date_src": "array<string>", "_date_earliest": "boolean", "_temporal_src": "array<string>",
         "skipped_steps": "array<string>"}


def _cleanup_by_target(sel: Column, target: Column) -> Column:
    def tidy(quotes: bool, dot: bool) -> Column:
        return F.transform(sel, lambda x: F.when(x.isNotNull(), tidy_punctuation(x, quotes, dot)))

    return (
        F.when(target == "description", sel)
        .when(target == "title", tidy(True, False))
        .when(target.isin("format", "extent", "rights", "spatial"), tidy(False, True))
        .otherwise(tidy(False, False))
    )


def _case(key: Column, values: dict[str, Column], otherwise: Column) -> Column:
    """The value whose name is in ``key``."""
    case = F
    for name, value in values.items():
        case = case.when(key == name, value)
    return case.otherwise(otherwise)


def _targeted_value(step: Column, sel: Column, source: Column) -> Column:
    """New value of the step's target, whose value is ``sel``; ``source`` is that of the field to copy."""
    args, target = step["args"], step["target"]
    default = (F.when(target == "rights", F.col("_reg_rights")).when(target == "type", F.col("_reg_type"))
               .when(target == "title", F.array(F.lit("Title unknown"))))
    return _case(step["op"], {
        "drop_long_values": _drop_long(sel),
        "capitalize_value": F.transform(sel, lambda x: upper_first(x)),
        "cleanup_value": _cleanup_by_target(sel, target),
        "shred": _shred(sel),
        "replace_regex": F.transform(sel, lambda x: utrim(F.regexp_replace(x, args["regex"], F.coalesce(args["new"], F.lit(""))))),
        "set_prop": F.array(args["value"]),
        "copy_prop": concat_lists(sel, source),
        "required_values_from_collection_registry": F.when(
            target.isin("rights", "type", "title"), _registry_value(sel, default, args["mode"])).otherwise(sel),
    }, sel)


def _after_step(state: Column, step: Column, fields: list[str]) -> Column:
    """The record's fields and notes after one step, as a struct like ``state``."""
    missing = F.lit(None).cast("array<string>")
    now = {f: state[f] if f in fields else missing for f in LIST_FIELDS}
    own = {f: now[f] for f in fields}
    op, target = step["op"], step["target"]

    def changed(new: dict[str, Column]) -> Column:
        return F.struct(*[new.get(c, state[c]).alias(c) for c in [*fields, *NOTES]])

    fmt, typ = formats_and_type(now["format"], now["type"], _lit_map(MIME_TYPE_TO_RESOURCE))
    subject, temporal = _move_dates(now["subject"], now["temporal"])
    subjects = F.transform(now["subject"], lambda x: F.when(x.isNotNull(), normalize_subject(x)))
    dates_of_field = {"_temporal_src": F.when(target.isNull(), now["temporal"]).otherwise(_case(target, own, missing))}
    targeted = dates.let(
        dates.let(_case(target, own, missing), lambda sel: _targeted_value(step, sel, _case(step["args"]["src"], own, missing))),
        lambda value: changed({f: F.when(target == f, value).otherwise(state[f]) for f in fields}),
    )
    return F.when(op.isin(TARGETED_STEPS), targeted).otherwise(_case(op, {
        "enrich_format": changed({"format": fmt, "type": typ}),
        "enrich_language": changed({"language": null_if_empty(_language_names(now["language"]))}),
        "enrich_subject": changed({"subject": _without_empty(subjects)}),
        "strip_html": changed({f: F.transform(now[f], lambda x: strip_markup(x)) for f in MARKUP_FIELDS}),
        "enrich_type": changed({"type": vocabulary.classify_type(now["type"], now["format"])}),
        "filter_fields": changed({f: _without_empty(now[f]) for f in fields}),
        "dedupe_sourceresource": changed({f: _dedupe(now[f]) for f in DEDUPE_FIELDS}),
        "move_date_values": changed({"subject": subject, "temporal": temporal}),
        "lookup": changed({"language": _lookup_languages(now["language"])}),
        "enrich_date": F.when(target == "date", changed({"_date_src": now["date"], "_date_earliest": F.lit(False)}))
        .otherwise(changed(dates_of_field)),
        "enrich_earliest_date": changed({"_date_src": now["date"], "_date_earliest": F.lit(True)}),
    }, F.when(op.isNull() | op.isin(sorted(KNOWN_STEPS)), state).otherwise(
        changed({"skipped_steps": F.concat(state["skipped_steps"], F.array(op))}))))


def enrich_records(records: DataFrame, collections: DataFrame, fail_on_unknown: bool = False) -> DataFrame:
    """Apply every collection's ordered enrichment steps to its records.

    Adds ``date_ranges`` (parsed ``date``), ``temporal_ranges`` (parsed
    ``temporal``, which ``enrich_date`` reads unless it names a field), each
    null where no such step ran, and ``skipped_steps`` (unknown step names, in order).  Records of a
    collection missing from the registry pass through unchanged.  The
    registry side (steps and defaults) is small, so Spark
    broadcasts it by its measured size and the records are not shuffled by
    collection, whose sizes are very uneven.
    """
    if fail_on_unknown:
        names = collections.select(F.explode(_steps_of_registry()["op"]).alias("op")).distinct()
        unknown = sorted(r.op for r in names.filter(~F.col("op").isin(sorted(KNOWN_STEPS))).collect())
        if unknown:
            raise ValueError(f"unknown enrichment steps: {unknown}")
    fields = [f for f in LIST_FIELDS if f in records.columns]
    reg = (
        collections.select(F.col("id").alias("_cid"), _steps_of_registry().alias("_steps"))
        .join(registry_defaults(collections), F.col("_cid") == F.col("_reg_id"))
        .drop("_reg_id")
    )
    notes = {"_date_earliest": F.lit(False), "skipped_steps": F.array()}
    before = F.struct(*fields, *[notes.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in NOTES.items()])
    after = F.aggregate("_steps", before, lambda state, step: _after_step(state, step, fields))
    df = records.join(reg, F.col("collection_id") == F.col("_cid"), "left").withColumn("_after", F.coalesce(after, before))
    df = df.select(*[F.col(f"_after.{c}").alias(c) if c in fields else F.col(c) for c in records.columns],
                   *[F.col(f"_after.{c}").alias(c) for c in NOTES])
    # Both lists pass through one expression, which is large.
    ranges = F.transform(F.array("_date_src", "_temporal_src"), dates.ranges_of)
    df = df.withColumn("_ranges", ranges)
    found = F.get("_ranges", 0)
    return df.withColumns({
        "date_ranges": F.when(F.col("_date_earliest"), F.slice(found, 1, 1)).otherwise(found),
        "temporal_ranges": F.get("_ranges", 1),
    }).drop("_date_src", "_date_earliest", "_temporal_src", "_ranges")
