"""Joining records to the collection registry.

The registry holds one row per collection and does not grow with the
records.  Joins to it are plain equi-joins: Spark broadcasts it while its
measured size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join beyond that, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import first_item, null_if_empty
from shelfmark.functions.text import utrim

# Registry rights-status codes and their labels.
RIGHTS_STATUS_LABELS = {"CR": "copyrighted", "PD": "public domain", "UN": "copyright unknown"}

# Rights text used when the registry gives neither status nor statement.
DEFAULT_RIGHTS = (
    "Please contact the contributing institution for more information regarding the copyright status of this object."
)

# DCMI type vocabulary: registry type code to type name.
DCMI_TYPES = {
    "C": "Collection", "D": "Dataset", "E": "Event", "I": "Image", "F": "Moving Image",
    "R": "Interactive Resource", "V": "Service", "S": "Software", "A": "Sound", "T": "Text",
    "P": "Physical Object",
}


def _literal_map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def registry_fields(collections: DataFrame) -> DataFrame:
    """Registry columns added to records: provider, collection, repositories, campuses."""
    repo = F.col("repository")
    first = F.get(repo, 0)
    first_campus = F.get(first["campus"], 0)
    provider = F.when(first.isNotNull(), F.when(first_campus.isNotNull(), F.concat(first_campus["name"], F.lit(", "), first["name"])).otherwise(first["name"]))
    campuses = F.flatten(F.transform(repo, lambda r: F.coalesce(r["campus"], F.array().cast("array<struct<id:string,name:string>>"))))
    return collections.select(
        F.col("id").alias("collection_id"),
        provider.alias("data_provider"),
        F.concat(F.col("id").cast("string"), F.lit("::"), F.col("name")).alias("collection_data"),
        F.transform(repo, lambda r: r["id"]).alias("repository_ids"),
        F.transform(repo, lambda r: r["name"]).alias("repository_names"),
        F.transform(
            repo,
            lambda r: F.when(
                F.get(r["campus"], 0).isNotNull(),
                F.concat(r["id"], F.lit("::"), r["name"], F.lit("::"), F.get(r["campus"], 0)["name"]),
            ).otherwise(F.concat(r["id"], F.lit("::"), r["name"])),
        ).alias("repository_data"),
        null_if_empty(F.transform(campuses, lambda c: c["id"])).alias("campus_ids"),
        null_if_empty(F.transform(campuses, lambda c: F.concat(c["id"], F.lit("::"), c["name"]))).alias("campus_data"),
    )


def attach_registry(records: DataFrame, collections: DataFrame) -> DataFrame:
    """Add each record's data provider, collection, repository and campus fields."""
    return records.join(registry_fields(collections), "collection_id", "left")


def registry_defaults(collections: DataFrame) -> DataFrame:
    """Per collection id (``_reg_id``): default rights list and DCMI type list from the registry."""
    label = F.try_element_at(_literal_map(RIGHTS_STATUS_LABELS), F.col("rights_status"))
    parts = F.filter(F.array(utrim(label), utrim(F.col("rights_statement"))), lambda x: x.isNotNull() & (x != ""))
    rights = F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit(DEFAULT_RIGHTS)))
    dcmi = F.try_element_at(_literal_map(DCMI_TYPES), F.col("dcmi_type"))
    return collections.select(
        F.col("id").alias("_reg_id"),
        rights.alias("_reg_rights"),
        F.when(dcmi.isNotNull(), F.array(dcmi)).alias("_reg_type"),
    )


def _empty(field: str) -> Column:
    return F.coalesce(F.size(field), F.lit(0)) == 0


def fill_defaults(records: DataFrame, collections: DataFrame, title_default: str = "Title unknown") -> DataFrame:
    """Registry defaults: rights_filled, type_overwritten and title_filled.

    Rights fill an empty rights field from the registry status label and
    statement (or a stock sentence); the registry type code overwrites the
    type when it names a DCMI type; an empty title becomes 'Title unknown'.
    Records of a collection missing from the registry keep their fields.
    """
    joined = records.join(registry_defaults(collections), F.col("collection_id") == F.col("_reg_id"), "left")
    has_reg = F.col("_reg_id").isNotNull()
    return joined.withColumns(
        {
            "rights_filled": F.when(has_reg & _empty("rights"), F.col("_reg_rights")).otherwise(F.col("rights")),
            "type_overwritten": F.when(has_reg & F.col("_reg_type").isNotNull(), F.col("_reg_type")).otherwise(F.col("type")),
            "title_filled": F.when(has_reg & _empty("title"), F.array(F.lit(title_default))).otherwise(F.col("title")),
        }
    ).drop("_reg_id", "_reg_rights", "_reg_type")


_LEADING_ARTICLES = ["the", "a", "an"]


def sort_key(text: Column) -> Column:
    """Title sort key: lower-case, ASCII letters, digits and spaces, no leading article.

    An empty key, a null text or 'title unknown' gives '~title unknown'.
    """
    s = F.regexp_replace(F.lower(text), r"(?U)[^a-z0-9\s]", "")
    words = F.split(utrim(s), r"(?U)\s+", -1)
    stripped = F.when(F.get(words, 0).isin(*_LEADING_ARTICLES), F.array_join(F.slice(words, 2, 1 << 30), " ")).otherwise(s)
    return F.when(text.isNull() | (stripped == "") | (stripped == "title unknown"), F.lit("~title unknown")).otherwise(stripped)


def add_sort_keys(records: DataFrame, collections: DataFrame) -> DataFrame:
    """sort_title from the first title; sort_collection as 'key::name::id' from the registry."""
    reg = collections.select(
        F.col("id").alias("_reg_id"),
        F.concat(sort_key(F.col("name")), F.lit("::"), F.col("name"), F.lit("::"), F.col("id").cast("string")).alias("sort_collection"),
    )
    return (
        records.withColumn("sort_title", sort_key(first_item("title")))
        .join(reg, F.col("collection_id") == F.col("_reg_id"), "left")
        .drop("_reg_id")
    )


def select_collections(collections: DataFrame, harvest_type: str = "oai", offset: int = 2, limit: int = 100) -> DataFrame:
    """Ready collections of a harvest type, by id, from an offset, up to a limit.

    position is the 1-based place among all candidates, offset included.

    The registry is small and bounded, so one ordered window over it is fine.
    """
    cand = collections.filter(F.col("ready") & (F.col("harvest_type") == harvest_type))
    ranked = cand.withColumn("_pos", F.row_number().over(Window.orderBy("id")))
    return ranked.filter((F.col("_pos") > offset) & (F.col("_pos") <= offset + limit)).select(
        "id", "name", "mapper_type", F.col("_pos").cast("int").alias("position")
    )
