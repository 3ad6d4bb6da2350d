"""Structure of documents before they are published: what each field must look like, and fields nobody asked for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class DocumentRule:
    """One rule for the value at ``path`` (as in ``media.path``) of a document.

    Kinds: ``type`` (the value's structure matches the expression in
    ``expected``, as ``schema_of_variant`` writes it; absent and null values pass), ``form`` (its text
    matches), ``holds`` (it contains the value at the path in ``expected``) and
    ``any`` (it or the value at the path in ``expected`` is there and not empty).
    """

    path: str
    kind: str
    expected: str
    level: str = "ERROR"


TEXT, TEXTS = "STRING", "ARRAY<(STRING|VOID)>"
LIST_FIELDS = ["title", "creator", "subject", "type", "date", "description", "rights", "language", "facet_decade"]
PUBLISHED_RULES = [
    *[DocumentRule(f, "type", TEXTS) for f in LIST_FIELDS],
    *[DocumentRule(f, "type", TEXT) for f in ("id", "url_item", "sort_title", "media.mimetype", "media.path", "thumbnail.path")],
    DocumentRule("children", "type", r"ARRAY<(VOID|OBJECT<.*\bid: STRING\b.*>)>"),
    DocumentRule("id", "form", r"ark:/\d{5}/[^/\s]+|[0-9a-f]{32}"),
    DocumentRule("url_item", "holds", "id"),
    DocumentRule("rights", "any", "rights_uri", "WARNING"),
    DocumentRule("thumbnail.dimensions", "form", r"[1-9]\d*:[1-9]\d*", "WARNING"),
]


def check_documents(documents: DataFrame, document: str = "document", rules: list[DocumentRule] = PUBLISHED_RULES) -> DataFrame:
    """Findings for every document, a VARIANT column, that breaks a rule.

    Keeps the other columns and adds ``path``, ``rule`` (the kind), ``level``,
    ``expected`` and ``actual``: the structure found, or the value as text.  A document that is null
    has every finding that an empty one has.
    """
    def at(path: str) -> Column:
        return F.try_variant_get(document, f"$.{path}", "variant")

    def text(path: str) -> Column:
        return F.try_variant_get(document, f"$.{path}", "string")

    def filled(path: str) -> Column:
        return F.coalesce(~text(path).isin("", "[]", "{}"), F.lit(False))

    findings = []
    for rule in rules:
        actual = text(rule.path)
        if rule.kind == "type":
            actual = F.schema_of_variant(at(rule.path))
            broken = ~actual.rlike(f"^(VOID|{rule.expected})$")
        elif rule.kind == "form":
            broken = ~actual.rlike(f"^({rule.expected})$")
        elif rule.kind == "holds":
            broken = F.instr(actual, text(rule.expected)) == 0
        elif rule.kind == "any":
            broken = ~filled(rule.path) & ~filled(rule.expected)
        else:
            raise ValueError(f"unknown rule kind {rule.kind!r}")
        findings.append(F.when(broken, F.struct(
            F.lit(rule.path).alias("path"), F.lit(rule.kind).alias("rule"), F.lit(rule.level).alias("level"),
            F.lit(rule.expected).alias("expected"), actual.alias("actual"),
        )))
    others = [c for c in documents.columns if c != document]
    return documents.select(*others, F.inline(F.filter(F.array(*findings), lambda f: f.isNotNull())))


def conform(value: Column, have: DataType, want: DataType) -> Column:
    """A value without the struct fields that ``want`` lacks, at any depth, fields in the order of ``want``.

    Fields that ``have`` lacks are not added, and values keep their types.
    """
    if isinstance(have, ArrayType) and isinstance(want, ArrayType):
        return F.transform(value, lambda x: conform(x, have.elementType, want.elementType))
    if isinstance(have, StructType) and isinstance(want, StructType):
        fields = [conform(value[f.name], have[f.name].dataType, f.dataType).alias(f.name) for f in want.fields if f.name in have.names]
        return F.when(value.isNotNull(), F.struct(*fields)) if fields else F.lit(None)
    return value


def conform_records(records: DataFrame, target: StructType) -> DataFrame:
    """Records with only the fields of ``target``, inside structs and lists of structs too."""
    kept = [f for f in target.fields if f.name in records.columns]
    return records.select(*[conform(F.col(f.name), records.schema[f.name].dataType, f.dataType).alias(f.name) for f in kept])


def _surplus(value: Column, have: DataType, want: DataType | None, path: str) -> list[tuple[str, Column]]:
    """Paths that ``want`` lacks, each with whether the value holds something there."""
    if want is None:
        return [(path, value.isNotNull() & (F.size(value) > 0) if isinstance(have, ArrayType) else value.isNotNull())]
    if isinstance(have, StructType) and isinstance(want, StructType):
        inner = {f.name: f.dataType for f in want.fields}
        return [s for f in have.fields for s in _surplus(value[f.name], f.dataType, inner.get(f.name), f"{path}.{f.name}".lstrip("."))]
    if isinstance(have, ArrayType) and isinstance(want, ArrayType):
        def of_item(item: Column) -> list[tuple[str, Column]]:
            return _surplus(item, have.elementType, want.elementType, path)

        def held(place: int):
            return lambda item: F.coalesce(of_item(item)[place][1], F.lit(False))

        return [(name, F.exists(value, held(place))) for place, (name, _) in enumerate(of_item(F.get(value, 0)))]
    return []


def surplus_fields(records: DataFrame, target: StructType) -> DataFrame:
    """Per field that ``target`` lacks, at any depth (``media_source.kind``): how many records hold a value in it."""
    wanted = {f.name: f.dataType for f in target.fields}
    found = [s for f in records.schema.fields for s in _surplus(F.col(f.name), f.dataType, wanted.get(f.name), f.name)]
    if not found:
        return records.sparkSession.createDataFrame([], "field string, records bigint")
    counted = records.agg(*[F.count_if(has).alias(f"n{i}") for i, (_, has) in enumerate(found)])
    return counted.select(F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"n{i}").alias("records")) for i, (name, _) in enumerate(found)])))
