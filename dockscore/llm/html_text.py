"""Extract visible text from HTML pages, one line per block element."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from dockscore.llm.tasks import make_text_udf

# HTML elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<hidden>script|style|template)\b.*?(?:</(?P=hidden)\s*>|\Z)
      | /?(?P<tag>[a-z][a-z0-9-]*+)(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|=|[^>=]++)*+>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)


def with_page_text(
    pages: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add each page's visible text using :func:`extract_visible_text`. Null HTML produces null text."""
    extract_udf = make_text_udf(pages.sparkSession, _extract_visible_texts, pa.string())
    return pages.withColumn(text, when(col(html).isNotNull(), extract_udf(col(html))))


def extract_visible_text(html: str) -> str:
    """Strip tags, comments, scripts and styles, decode entities and collapse whitespace.

    Unterminated markup hides the rest of the page, as it does in a browser.
    """
    blocks: list[list[str]] = [[]]
    fragments = _MARKUP_PATTERN.split(html)
    for fragment, tag in zip(fragments[::3], [*fragments[2::3], None], strict=True):
        blocks[-1].append(fragment)
        if tag and tag.lower() in _BLOCK_TAGS:
            blocks.append([])
    lines = (
        " ".join(unescape(block).split()) for block in map("".join, blocks) if block
    )
    return "\n".join(filter(None, lines))


def _extract_visible_texts(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [extract_visible_text(page.decode(errors="replace")) for page in pages],
        pa.string(),
    )
