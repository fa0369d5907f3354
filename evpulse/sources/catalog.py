"""Stored dataset-catalogue search responses: flattening and de-duplication.

Responses of three catalogue services are stored as JSON text, one layout per
service. ``catalog_normalize`` parses each body once with a schema that covers all
three layouts and takes the item array of the response's own service, so the
whole table is flattened in one map-only pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES: tuple[str, ...] = ("figshare", "zenodo", "mendeley")

# Item arrays of the three layouts. Ids are read as text (numbers keep their digits),
# pass-through file lists are kept as JSON text, and file sizes as they are, numbers or text.
BODY_SCHEMA = (
    "struct<"
    "items: array<struct<id: string, title: string, doi: string, url: string, published_date: string,"
    " files: string>>,"
    "hits: struct<hits: array<struct<id: string, doi: string, links: struct<self: string>,"
    " metadata: struct<title: string, publication_date: string>,"
    " files: array<struct<key: string, size: variant, type: string>>>>>,"
    "data: array<struct<id: string, name: string, href: string, created: string, files: string>>"
    ">"
)

LISTING_COLUMNS: tuple[str, ...] = (
    "response_id", "pos", "source", "id", "title", "doi", "url", "files", "published_date",
)


def _items(source: Column, body: Column) -> Column:
    fig = F.transform(body["items"], lambda i: F.struct(
        i["id"].alias("id"), i["title"].alias("title"), i["doi"].alias("doi"), i["url"].alias("url"),
        F.coalesce(i["files"], F.lit("[]")).alias("files"), i["published_date"].alias("published_date")))
    zen = F.transform(body["hits"]["hits"], lambda i: F.struct(
        i["id"].alias("id"), i["metadata"]["title"].alias("title"), i["doi"].alias("doi"),
        i["links"]["self"].alias("url"),
        F.coalesce(F.to_json(i["files"]), F.lit("[]")).alias("files"),
        i["metadata"]["publication_date"].alias("published_date")))
    men = F.transform(body["data"], lambda i: F.struct(
        i["id"].alias("id"), i["name"].alias("title"), F.lit(None).cast("string").alias("doi"),
        i["href"].alias("url"), F.coalesce(i["files"], F.lit("[]")).alias("files"),
        i["created"].alias("published_date")))
    return F.when(source == "figshare", fig).when(source == "zenodo", zen).when(source == "mendeley", men)


def parse_body(body: str | Column) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, BODY_SCHEMA, {"mode": "PERMISSIVE"})


def is_listable(source: str | Column = "source", body: str | Column = "body") -> Column:
    """True when the response is of a known service and its body parses as JSON."""
    s = F.col(source) if isinstance(source, str) else source
    b = F.col(body) if isinstance(body, str) else body
    return s.isin(*SOURCES) & F.get_json_object(b, "$").isNotNull()


def catalog_normalize(responses: DataFrame) -> DataFrame:
    """One listing row per item of each response; bad bodies and unknown services give none."""
    ok = responses.where(is_listable())
    parsed = ok.select("response_id", "source", _items(F.col("source"), parse_body("body")).alias("_items"))
    flat = parsed.select("response_id", "source", F.posexplode("_items").alias("pos", "_i"))
    return flat.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "source",
        F.col("_i.id").alias("id"), F.col("_i.title").alias("title"), F.col("_i.doi").alias("doi"),
        F.col("_i.url").alias("url"), F.col("_i.files").alias("files"),
        F.col("_i.published_date").alias("published_date"),
    )


def catalog_dedup(listings: DataFrame, with_copies: bool = True) -> DataFrame:
    """First listing (smallest ``response_id``, then ``pos``) of each ``(source, id)``.

    ``min_by`` is reduced by partial aggregation, so an id repeated across a large
    share of responses never gathers its copies in one task.
    """
    keep = F.min_by(F.struct("response_id", "pos", "title", "doi", "url", "published_date"),
                    F.struct("response_id", "pos"))
    aggs = [keep.alias("_k")] + ([F.count("*").alias("copies")] if with_copies else [])
    out = listings.groupBy("source", "id").agg(*aggs)
    cols = ["source", "id", "_k.response_id", "_k.pos", "_k.title", "_k.doi", "_k.url", "_k.published_date"]
    return out.select(*cols, *(["copies"] if with_copies else []))
