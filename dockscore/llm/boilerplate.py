"""Remove boilerplate lines that repeat across many pages of a website."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from dockscore.llm.frames import pack_rows, unpack_rows
from dockscore.llm.tasks import make_text_udf
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import materialize

_CLEANED_TEXT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without userinfo, port, leading ``www.`` or trailing dot; null if there is no host."""
    return nullif(
        regexp_replace(lower(regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.|\.$", ""),
        lit(""),
    )


def drop_boilerplate(
    pages: DataFrame,
    site: Column,
    *,
    max_share: float = 0.01,
    min_pages: int = 3,
    text: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_share`` of the pages of the same ``site``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text. Lines
    are counted once per page, ignoring surrounding whitespace. The same line may be boilerplate on one site and
    content on another. Blank lines and line order are preserved. Adds ``n_lines`` and ``n_dropped``, which count
    non-blank lines.

    Every row counts as a page, including duplicates and rows with null text, which stays null. Pages with a null
    site belong to no site and keep all their lines.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    packed = pack_rows(pages, site=site, text=col(text).cast("string"))
    boilerplate = materialize(
        _find_boilerplate_by_site(
            packed.where(col("site").isNotNull()), max_share, min_pages
        )
    )
    joined = salted_lookup(
        packed, boilerplate, ["site"], "site_pages", col("text"), "left"
    )
    clean_udf = arrow_udf(
        _remove_boilerplate_lines, from_arrow_type(_CLEANED_TEXT_TYPE)
    )
    cleaned = joined.withColumn(
        "cleaned", clean_udf(col("text").cast("binary"), "lines")
    )
    body = when(col("text").isNotNull(), col("cleaned.text").cast("string"))
    return unpack_rows(
        cleaned,
        **{text: body},
        n_lines=col("cleaned.n_lines"),
        n_dropped=col("cleaned.n_dropped"),
    )


def _find_boilerplate_by_site(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Collect each site's boilerplate line hashes. List size is bounded by its mean lines per page / ``max_share``."""
    sites = materialize(pages.groupBy("site").agg(count("*").alias("site_pages")))
    line_hashes_udf = make_text_udf(
        pages.sparkSession, _distinct_line_hashes, pa.list_(pa.int64())
    )
    line_hashes = pages.select("site", line_hashes_udf(col("text")).alias("lines"))
    counts = (
        line_hashes.select("site", explode("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    repeated = salted_lookup(
        counts.where(col("count") >= min_pages),
        sites,
        ["site"],
        "site_pages",
        col("line"),
    )
    frequent = repeated.where(col("count") / col("site_pages") > max_share)
    return frequent.groupBy("site", "site_pages").agg(
        collect_list("line").alias("lines")
    )


def _hash_lines(lines: list[bytes]) -> list[int | None]:
    """Return a signed 64-bit hash of each stripped line, or None for blank lines."""
    return [
        xxh3_64_intdigest(line) - 2**63 if line else None
        for line in map(bytes.strip, lines)
    ]


def _distinct_line_hashes(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [list(set(_hash_lines(text.split(b"\n"))) - {None}) for text in texts],
        pa.list_(pa.int64()),
    )


def _remove_boilerplate_lines(texts: pa.Array, boilerplate: pa.Array) -> pa.Array:
    cleaned = []
    for text, boilerplate_hashes in zip(texts, boilerplate, strict=True):
        lines, hashes_to_drop = (text.as_py() or b"").split(b"\n"), set(
            boilerplate_hashes.as_py() or ()
        )
        hashes = _hash_lines(lines)
        body_lines = [
            line
            for line, line_hash in zip(lines, hashes, strict=True)
            if line_hash not in hashes_to_drop
        ]
        cleaned.append(
            (
                b"\n".join(body_lines),
                len(lines) - hashes.count(None),
                len(lines) - len(body_lines),
            )
        )
    return pa.array(cleaned, _CLEANED_TEXT_TYPE)
