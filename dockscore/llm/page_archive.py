"""Archive web pages as WARC records, deduplicating large payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)

from dockscore.llm.warc_source import read_warc, write_warc
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import ScratchSpace, materialize

_PAGE_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a ``response``,
    and its duplicates become ``revisit`` records that refer to it and have no payload. Smaller ones are always stored.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts lowest. Rows with the
    same id and payload get the same record type and record id.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    scratch = ScratchSpace(pages.sparkSession)
    revisits = _find_revisits(
        hashed_pages.filter(octet_length("payload") >= min_revisit_bytes), scratch
    )
    is_revisit = col("original").isNotNull()
    extra_headers = [
        _PAGE_HEADER,
        col("page_id").cast("string"),
        "WARC-Profile",
        when(is_revisit, _REVISIT_PROFILE),
    ]
    records = join_lookup(hashed_pages, revisits, ["page_id", "digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id")).alias("record_id"),
        lit(
            f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(*map(lit, extra_headers)).alias("headers"),
        concat(lit(_HTTP_HEAD), octet_length("payload").cast("string")).alias(
            "http_head"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, folder)
    scratch.release()


def read_archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page id, payload size and payload SHA-1 of each record written by :func:`archive_pages`.

    Size and digest are computed from the stored bytes. For a revisit they come from the page that it ``refers_to``,
    and are null if that response is missing.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark,
            folder,
            ["record_type", "headers", *columns],
            col("record_type") == record_type,
        )
        page_id = col("headers")[_PAGE_HEADER.lower()].cast("long").alias("page_id")
        return records.select(page_id, "record_type", *columns)

    payload_stats = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(payload_stats)
        .drop("payload")
    )
    revisits = materialize(
        read_records("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    response_lookup = responses.select(
        "record_id", *payload_stats, col("page_id").alias("refers_to")
    ).distinct()
    referenced_responses = materialize(
        revisits.groupBy("record_id").count().join(response_lookup, "record_id")
    )
    resolved = salted_lookup(
        revisits, referenced_responses, ["record_id"], "count", col("page_id"), "left"
    )
    return union_by_name(responses, resolved).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def _find_revisits(large_pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map duplicate pages to their ``original``, the highest page id with the same digest. No payloads are shuffled."""
    digests = scratch.keep(large_pages.select("page_id", "digest").distinct())
    groups = digests.groupBy("digest").agg(
        count("*").alias("copies"), F.max("page_id").alias("original")
    )
    duplicate_groups = scratch.keep(groups.filter(col("copies") > 1))
    duplicate_pages = salted_lookup(
        digests, duplicate_groups, ["digest"], "copies", col("page_id")
    )
    return scratch.keep(
        duplicate_pages.filter(~col("page_id").eqNullSafe(col("original"))).drop(
            "copies"
        )
    )


def _record_id(page_id: Column) -> Column:
    """Derive a deterministic UUID from the page id and digest, so a revisit can reference a record without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
