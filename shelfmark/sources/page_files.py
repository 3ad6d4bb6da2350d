"""Harvested pages stored as files, one page a file, in a folder per collection and version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# <collection>/<version>/data/<page>, with an optional ending; a version may span several folders.
_PLACE = r"/(\d+)/([^/]+(?:/[^/]+)*)/data/(\d+)(?:\.\w+)?$"


def read_page_files(spark: SparkSession, root: str, versions: DataFrame | None = None) -> DataFrame:
    """Pages under ``root`` as rows: collection_id, version, page_no, body.

    The keys come from each file's path.  With ``versions`` (collection_id,
    version), only their pages are returned.  Other files are ignored.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    pages = files.select(
        *[F.regexp_extract(path, _PLACE, n).alias(name) for n, name in enumerate(("collection_id", "version", "page_no"), 1)],
        F.col("value").alias("body"),
    ).filter("page_no <> ''")
    pages = pages.withColumns({"collection_id": F.col("collection_id").cast("bigint"), "page_no": F.col("page_no").cast("int")})
    return pages if versions is None else pages.join(versions, ["collection_id", "version"], "left_semi")
