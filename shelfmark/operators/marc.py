"""MARC crosswalk: data fields selected by tag and subfield specs.

A spec entry names a tag pattern, tags to leave out, and subfield codes to
keep (or to drop).  Every kept subfield is a value of its own, in field
order.  Subfield ``6`` links a field to an alternate-script field (tag 880)
whose own ``6`` starts with the original tag and the same occurrence number;
the subfield at the same place there follows as a value.  All of this is
array work inside each record, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.operators.mapping import harvest_id


@dataclass(frozen=True)
class FieldSpec:
    """Tags matching ``pattern`` (minus ``skip_tags``); subfields in ``keep`` or not in ``drop``."""

    pattern: str
    keep: tuple[str, ...] | None = None
    drop: tuple[str, ...] = ()
    skip_tags: tuple[str, ...] = ()


# Tags of headings by subject: names, titles, topics, places, and terms that are uncontrolled or local.
SUBJECT_TAGS = r"^6(00|1\d|30|5[013-8]|9\d)$"

# Which data fields feed each mapped field.
DEFAULT_SPEC = {
    "title": [FieldSpec("^245$", drop=("c",)), FieldSpec("^242$"), FieldSpec("^240$")],
    "alternative_title": [FieldSpec("^246$")],
    "creator": [FieldSpec("^700$", keep=("a", "e")), FieldSpec("^710$", keep=("a", "e"))],
    "contributor": [FieldSpec("^100$"), FieldSpec("^110$"), FieldSpec("^111$")],
    "description": [FieldSpec("^5..$", keep=("a",), skip_tags=("538", "540"))],
    "subject": [FieldSpec(SUBJECT_TAGS, drop=("2",))],
    "spatial": [FieldSpec("^651$", keep=("a",)), FieldSpec(SUBJECT_TAGS, keep=("z",))],
    "temporal": [FieldSpec("^648$")],
    "date": [FieldSpec("^26[04]$", keep=("c",))],
    "publisher": [FieldSpec("^26[04]$", keep=("a", "b"))],
    "rights": [FieldSpec("^506$"), FieldSpec("^540$")],
    "provenance": [FieldSpec("^541$", keep=("a",))],
    "format": [FieldSpec("^655$", drop=("2",))],
    "extent": [FieldSpec("^300$"), FieldSpec("^340$", keep=("b",))],
    "type": [FieldSpec("^336$")],
}


def _kept(s: Column, spec: FieldSpec) -> Column:
    ok = s["code"] != "6"
    if spec.keep is not None:
        ok = ok & s["code"].isin(*spec.keep)
    if spec.drop:
        ok = ok & ~s["code"].isin(*spec.drop)
    return ok


def _linked(field: Column, data: Column) -> Column:
    link = F.get(F.filter(field["subfields"], lambda s: s["code"] == "6"), 0)["value"]
    occ = F.split_part(link, F.lit("-"), F.lit(2))
    key = F.concat(field["tag"], F.lit("-"), occ)
    alt = F.filter(data, lambda d: (d["tag"] == "880") & F.exists(d["subfields"], lambda s: (s["code"] == "6") & s["value"].startswith(key)))
    return F.when(link.isNotNull(), F.get(alt, 0))


def marc_values(data: Column, specs: list[FieldSpec]) -> Column:
    """Values of the subfields selected by ``specs``, each followed by its linked 880 value."""
    parts = []
    for spec in specs:
        chosen = F.filter(data, lambda d: d["tag"].rlike(spec.pattern) & ~d["tag"].isin(*spec.skip_tags) if spec.skip_tags else d["tag"].rlike(spec.pattern))

        def values(d: Column, spec: FieldSpec = spec) -> Column:
            linked = _linked(d, data)["subfields"]
            return F.flatten(F.transform(
                d["subfields"], lambda s, i: F.when(_kept(s, spec), F.array(s["value"], F.get(linked, i)["value"])).otherwise(F.array())
            ))

        parts.append(F.flatten(F.transform(chosen, lambda d: values(d))))
    return null_if_empty(F.filter(F.concat(*parts), lambda x: x.isNotNull() & (x != "")))


def map_marc(records: DataFrame, spec: dict[str, list[FieldSpec]] = DEFAULT_SPEC) -> DataFrame:
    """MARC records (``control`` and ``data`` arrays) to the mapped schema.

    The local id is control field 001 (else the OAI header id); identifiers
    are 001 and 024, 901 and 035; languages are those of field 041, else 008 positions 36-38.
    Places lose a final full stop.
    """
    control = F.col("control")
    c001 = F.get(F.filter(control, lambda c: c["tag"] == "001"), 0)["value"]
    c008 = F.get(F.filter(control, lambda c: c["tag"] == "008"), 0)["value"]
    local = F.coalesce(c001, F.col("local_id"))
    cols = {name: marc_values(F.col("data"), specs).alias(name) for name, specs in spec.items()}
    ident = null_if_empty(F.filter(F.concat(F.array(c001), F.coalesce(marc_values(F.col("data"), [FieldSpec(f"^{tag}$", keep=("a",)) for tag in ("024", "901", "035")]), F.array().cast("array<string>"))), lambda x: x.isNotNull()))
    lang = F.substring(c008, 36, 3)
    if "spatial" in cols:
        cols["spatial"] = F.transform(marc_values(F.col("data"), spec["spatial"]), lambda x: F.regexp_replace(x, r"\.$", "")).alias("spatial")
    return records.select(
        "collection_id", "version", harvest_id(F.col("collection_id"), local).alias("harvest_id"), local.alias("local_id"),
        *cols.values(), ident.alias("identifier"),
        F.coalesce(marc_values(F.col("data"), [FieldSpec("^041$", keep=("a",))]), F.when(F.length(lang) == 3, F.array(lang))).alias("language"),
    )
