from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from dockscore.llm.boilerplate import drop_boilerplate, extract_host
from dockscore.llm.html_text import extract_visible_text, with_page_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    keeps_clashes,
    collect_sorted,
    generate_words,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "doc_id long, host string, text string"


def test_drop_boilerplate_matches_brute_force(spark, many_tasks):
    rng = Random(10)
    hosts = ["hot"] * 200 + ["mid"] * 30 + ["tiny"] * 2 + [None] * 10
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join([*generate_words(rng, 8, 300), "", " w1\r"]) for _ in hosts),
    ]
    rows = [
        (doc_id, *page) for doc_id, page in enumerate(zip(hosts, texts, strict=False))
    ]
    rows.append(rows[-1])
    page_counts = Counter(host for _, host, _ in rows)
    doc_freq = Counter(
        (host, line)
        for _, host, text in rows
        for line in {*map(str.strip, (text or "").split("\n"))}
    )

    def should_keep(host: str | None, line: str) -> bool:
        return (
            not host
            or not line
            or doc_freq[host, line] < 3
            or doc_freq[host, line] * 10 <= page_counts[host]
        )

    result = collect_sorted(
        drop_boilerplate(
            with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)),
            col("host"),
            max_share=0.1,
        )
    )
    for (_, host, text), row in zip(rows, result, strict=True):
        lines = (text or "").split("\n")
        expected_lines = [line for line in lines if should_keep(host, line.strip())]
        assert row["text"] == (text and "\n".join(expected_lines)) and keeps_clashes(
            row
        )
        assert (row["n_lines"], row["n_dropped"]) == (
            sum(bool(line.strip()) for line in lines),
            len(lines) - len(expected_lines),
        )


def test_drops_only_lines_exceeding_max_share_per_host(spark):
    texts = ["three\nfour\nthree"] * 3 + ["four"] + [None] * 6
    rows = [
        *[(doc_id, "a", text) for doc_id, text in enumerate(texts)],
        (10, "b", "four"),
    ]
    result = collect_sorted(
        drop_boilerplate(table(spark, PAGE_SCHEMA, rows), col("host"), max_share=0.3)
    )
    assert [row["text"] for row in result] == ["three\nthree"] * 3 + [""] + [
        None
    ] * 6 + ["four"]


def test_drops_rotating_ads_from_large_site(spark):
    # Synthetic pages: each ad appears on 1/60 of the pages, and each story on five pages.
    rows = [
        (doc_id, "a", f"ad {doc_id % 60}\nstory {doc_id // 5}")
        for doc_id in range(1200)
    ]
    result = collect_sorted(
        drop_boilerplate(table(spark, PAGE_SCHEMA, rows), col("host"))
    )
    assert [row["text"] for row in result] == [
        f"story {doc_id // 5}" for doc_id in range(1200)
    ]


def test_extract_host(spark):
    expected_hosts = {
        "HTTPS://me:x@WWW.Example.org.:8080/a?b=//c": "example.org",
        "//blog.example.org#top": "blog.example.org",
        "http://[::1]:80/": "[::1]",
        "no address": None,
        None: None,
    }
    assert (
        dict(
            table(spark, "url string", zip(expected_hosts))
            .select("url", extract_host(col("url")))
            .collect()
        )
        == expected_hosts
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<!DOCTYPE html><script>s = "</p>"</script><P>a <b>b</b>c<br>d &amp;&nbsp;&lt;e&gt;',
            "a bc\nd & <e>",
        ),
        (
            '<a title="x > y">1 < 2</a>\n <!-- <p>no --> three<style>never closed',
            "1 < 2 three",
        ),
        pytest.param("<a " * 100_000 + "<!--" * 100_000, "", id="hostile"),
    ],
)
def test_extract_visible_text(html, text):
    assert extract_visible_text(html) == text


def test_null_html_has_null_text(spark):
    pages = table(spark, "doc_id long, html string", [(0, None), (1, ""), (2, "<p>é")])
    assert [row["text"] for row in collect_sorted(with_page_text(pages))] == [
        None,
        "",
        "é",
    ]
