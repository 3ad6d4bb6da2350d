"""Fetching every page of many harvest jobs from recorded answers, following paging cursors to the end.

All jobs advance together: each round asks for the next page of every job
that has one, as one join of the open requests with the answers.  Page
bodies stay out of the rounds; only what a page says about its successor
takes part, and bodies are attached once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import run_dir, stored
from shelfmark.sources.oai import record_element_count, resumption_token

# The query parameter that asks for the next page, by harvest type; other types have a single page.
PAGING_PARAMETERS = {
    "oai": "resumptionToken", "solr": "cursorMark", "blacklight": "cursorMark", "youtube": "pageToken",
    "flickr": "page", "ia": "page",
}
# Answers after which a request is repeated; any other status is final.
RETRYABLE_STATUSES = [413, 429, 500, 502, 503, 504]

_ITEM = "ARRAY<VARIANT>"
_JSON_PAGE = (
    f"nextCursorMark STRING, nextPageToken STRING, items {_ITEM}, photos STRUCT<page: BIGINT, pages: BIGINT, photo: {_ITEM}>, "
    f"response STRUCT<numFound: BIGINT, start: BIGINT, docs: {_ITEM}>"
)


def final_answers(responses: DataFrame, retries: int = 3) -> DataFrame:
    """One row per URL: the answer a client ends with that repeats a failed request up to ``retries`` times.

    That is the first answer, by ``attempt``, whose status is not retryable,
    else the last failure within the allowed tries.  Later attempts are never
    made; repeated rows change nothing.  Returns url, attempts, status, body.
    """
    tries = responses.filter(F.col("attempt") <= retries + 1)
    final = F.when(~F.col("status").isin(RETRYABLE_STATUSES), F.struct("attempt", "status", "body"))
    ended = tries.groupBy("url").agg(F.min(final).alias("final"), F.max(F.struct("attempt", "status")).alias("last"))
    return ended.select(
        "url",
        F.coalesce("final.attempt", "last.attempt").alias("attempts"),
        F.coalesce("final.status", "last.status").alias("status"),
        "final.body",
    )


def _next_cursors(answers: DataFrame) -> DataFrame:
    """What each answered page says: its number of records and, by paging parameter, the next cursor."""
    page = F.from_json("body", _JSON_PAGE)
    read = answers.select("url", "attempts", "status", F.when(F.col("status") == 200, F.col("body")).alias("body"))
    read = read.withColumns({"xml": F.coalesce(F.ltrim("body").startswith("<"), F.lit(False)), "page": page})
    number = F.regexp_extract("url", r"[?&]page=(\d+)", 1).try_cast("bigint")
    found, start = F.col("page.response.numFound"), F.coalesce("page.response.start", F.lit(0))
    more = F.when(F.col("page.photos").isNotNull(), F.col("page.photos.page") < F.col("page.photos.pages")).otherwise(
        (F.size("page.response.docs") > 0) & (start + F.size("page.response.docs") < found)
    )
    items = F.coalesce("page.response.docs", "page.photos.photo", "page.items")
    token = resumption_token("body")
    cursors = F.create_map(
        F.lit("resumptionToken"), F.when(F.col("xml") & (token != ""), token),
        F.lit("cursorMark"), F.col("page.nextCursorMark"),
        F.lit("pageToken"), F.col("page.nextPageToken"),
        F.lit("page"), F.when(more, (F.coalesce(number, F.lit(1)) + 1).cast("string")),
    )
    return read.select(
        "url", "attempts", "status", cursors.alias("cursors"),
        (F.col("xml") | items.isNotNull()).alias("readable"),
        F.when(F.col("xml"), record_element_count("body")).otherwise(F.size(items)).cast("bigint").alias("records"),
    )


def _with_parameter(endpoint: Column, query: Column) -> Column:
    """URL of an endpoint with further query text, which may be null."""
    joint = F.when(F.instr(endpoint, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    return F.when(query.isNull() | (query == ""), endpoint).otherwise(F.concat(endpoint, joint, query))


def _other_parameters(first_params: Column, parameter: Column, harvest_type: Column) -> Column:
    """First-request parameters that later requests repeat; an OAI-PMH token stands for all of them."""
    kept = F.filter(F.split(first_params, "&"), lambda p: F.substring_index(p, "=", 1) != parameter)
    return F.when(harvest_type != "oai", F.array_join(kept, "&"))


def answered(asked: DataFrame, links: DataFrame) -> DataFrame:
    """Open requests with what their answers say.

    Joined by a shuffle at any size: sent to every task, all answers would pass through the driver again for each page.
    """
    return asked.join(links.hint("merge"), "url", "left")


def fetch_pages(jobs: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """All pages of every job, or the pages before a failure and one row with its ``error``.

    ``jobs``: job_id, collection_id, harvest_type, endpoint, first_params.
    ``responses``: url, attempt, status, body.  Returns job_id, collection_id,
    harvest_type, page_no (from 0), url, attempts, status, records (null for
    XML exports, whose record elements vary), body, error.

    A job ends with a page that names no further one or only itself.  It fails,
    with null body and records, where a URL has no answer, where all tries or a final status fail,
    where an answer cannot be read, and where a cursor leads back to an earlier page of
    the job.  A page without records is still a page.
    """
    spark = jobs.sparkSession
    folder = run_dir(spark, "fetched_pages")
    answers = stored(final_answers(responses, retries), f"{folder}/answers")
    links = stored(_next_cursors(answers), f"{folder}/links")
    parameter = F.element_at(F.create_map(*[F.lit(x) for kv in PAGING_PARAMETERS.items() for x in kv]), F.col("harvest_type"))
    first = _with_parameter(F.col("endpoint"), F.col("first_params"))
    asked = jobs.select(
        "job_id", "collection_id", "harvest_type", "endpoint", parameter.alias("parameter"),
        _other_parameters(F.col("first_params"), parameter, F.col("harvest_type")).alias("others"),
        F.lit(0).alias("page_no"), first.alias("url"), F.array().cast("array<string>").alias("seen"),
    )
    outcome = (
        F.when(F.array_contains("seen", F.col("url")), "cursor leads back to an earlier page")
        .when(F.col("status").isNull(), "no answer")
        .when(F.col("status") != 200, F.concat(F.lit("status "), "status", F.lit(" after "), "attempts", F.lit(" tries")))
        .when(~F.col("readable"), "unreadable answer")
    )
    rounds: list[DataFrame] = []
    while not asked.isEmpty():
        rounds.append(stored(answered(asked, links).withColumn("error", outcome), f"{folder}/round{len(rounds)}"))
        cursor = F.element_at("cursors", F.col("parameter"))
        query = F.concat_ws("&", F.when(F.col("others") != "", F.col("others")), F.concat("parameter", F.lit("="), F.url_encode(cursor)))
        further = rounds[-1].filter(F.col("error").isNull() & cursor.isNotNull() & (cursor != ""))
        following = further.withColumn("next", _with_parameter(F.col("endpoint"), query)).filter("next <> url")
        asked = following.select(
            "job_id", "collection_id", "harvest_type", "endpoint", "parameter", "others",
            (F.col("page_no") + 1).alias("page_no"), F.col("next").alias("url"),
            F.concat("seen", F.array("url")).alias("seen"),
        )
    columns = ["job_id", "collection_id", "harvest_type", "page_no", "url", "attempts", "status", "records"]
    if not rounds:
        rounds = [answered(asked, links).withColumn("error", outcome)]
    pages = rounds[0].select(*columns, "error")
    for more in rounds[1:]:
        pages = pages.union(more.select(*columns, "error"))
    bodies = answers.filter("status = 200").select(F.col("url").alias("_url"), "body")
    good = F.col("error").isNull()
    return pages.join(bodies, good & (F.col("url") == F.col("_url")), "left").select(
        *columns[:-1], F.when(good & (F.col("harvest_type") != "xml_file"), F.col("records")).alias("records"), "body", "error"
    )
