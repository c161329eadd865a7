import re
from itertools import pairwise, product
from random import Random

import pytest

from dockscore.llm.license_templates import LicenseTemplate, build_default_templates
from dockscore.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clashes,
    collect_sorted,
    generate_words,
)

FULL_TEXTS = {
    template.license: template.text
    for template in build_default_templates()
    if not template.name
}
LONG_LICENSES = (
    "AGPL-3.0 Apache-2.0 BSL-1.0 CC0-1.0 EPL-1.0 EPL-2.0 GFDL-1.2 GFDL-1.3 "
    "GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0"
).split()


def dice_coefficient(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        set(pairwise(re.findall(r"\w+", text.lower()))) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_size_pruning_does_not_drop_matches(spark):
    rng = Random(1)
    templates = [
        LicenseTemplate(f"T{n:02}", " ".join(generate_words(rng, 5 + 3 * n, 40)))
        for n in range(30)
    ]
    texts = []
    for _ in range(400):
        words = rng.choice(templates).text.split()
        texts.append(
            " ".join(
                words[rng.randrange(len(words) // 2) :]
                + generate_words(rng, rng.randrange(25), 40)
            )
        )
    actual = collect_sorted(scan_licenses(make_documents(spark, texts), templates))
    for text, row in zip(texts, actual, strict=True):
        best = max(
            templates, key=lambda template: dice_coefficient(text, template.text)
        )
        expected = (
            (best.license, dice_coefficient(text, best.text))
            if dice_coefficient(text, best.text) >= 0.8
            else (None, None)
        )
        assert (row["license"], row["dice"]) == expected
    assert 50 < sum(row["license"] is not None for row in actual) < 350


def test_each_template_matches_its_own_license(spark):
    templates = build_default_templates()
    actual = collect_sorted(
        scan_licenses(make_documents(spark, [template.text for template in templates]))
    )
    assert [(row["license"], row["dice"]) for row in actual] == [
        (template.license, 1) for template in templates
    ]


def test_detects_licenses_inside_long_documents(spark):
    filler = "Grüße " + " ".join(generate_words(Random(2), 20_000))
    notice = "RELEASED under the “MIT” Licence"
    header = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Acme")
        .replace("\n", "\n * ")
    )
    texts = [
        f"{filler}. {notice}. {filler}",
        f"/* Copyright 2020 Acme\n{header} */\n{filler}",
        f"All rights reserved.\n{filler}\nLicensed under CC BY-NC 4.0.",
        "This project is licensed under the terms of the Imaginary License",
    ]
    inline_row, comment_row, multi_license_row, unknown_row = collect_sorted(
        scan_licenses(make_documents(spark, texts))
    )
    (match,) = inline_row["license_matches"]
    assert (
        match["license"],
        match["dice"],
        texts[0][match["start"] : match["end"]],
    ) == ("MIT", 1, notice)
    assert [match["license"] for match in comment_row["license_matches"]] == [
        "BSD-3-Clause"
    ]
    assert comment_row["dice"] == pytest.approx(0.98, abs=0.015)
    assert [m["license"] for m in multi_license_row["license_matches"]] == [
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]
    assert unknown_row["license"] is None


def test_detects_long_license_by_heading(spark):
    terms = " ".join(generate_words(Random(3), 2000))
    headings = {
        "LGPL-3.0": "   GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007",
        "GPL-3.0": "   GNU GENERAL PUBLIC LICENSE\r\n      Version 3, 29 June 2007",
        "MPL-1.1": "MOZILLA PUBLIC LICENSE\nVersion 1.1",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
        None: "We talked at length about the Mozilla Public License Version 1.1 and why few still use it.",
    }
    actual = collect_sorted(
        scan_licenses(
            make_documents(
                spark, [f"{heading}\n\n{terms}" for heading in headings.values()]
            )
        )
    )
    assert [row["license"] for row in actual] == list(headings)


@pytest.mark.parametrize(
    "copy",
    [
        pytest.param(lambda text: " ".join(text.split()), id="no line breaks"),
        pytest.param(lambda text: text.split("\n", 3)[3], id="no title"),
        pytest.param(
            lambda text: " ".join(text.split()[20:]).split("END OF TERMS")[0],
            id="bare terms",
        ),
    ],
)
def test_detects_long_license_by_body(spark, copy):
    actual = collect_sorted(
        scan_licenses(
            make_documents(spark, [copy(FULL_TEXTS[spdx]) for spdx in LONG_LICENSES])
        )
    )
    assert [[m["license"] for m in row["license_matches"]] for row in actual] == [
        [spdx] for spdx in LONG_LICENSES
    ]


def test_detects_two_long_licenses_on_one_line(spark):
    filler = " ".join(generate_words(Random(4), 3000))
    bodies = {
        spdx: " ".join(re.findall(r"[^\W_]+", FULL_TEXTS[spdx]))
        for spdx in LONG_LICENSES
    }
    pairs = list(
        product(
            [spdx for spdx, body in bodies.items() if body.count(" ") > 1000], repeat=2
        )
    )
    texts = [
        f"{filler} {bodies[first]} w1 {bodies[second]} {filler}"
        for first, second in pairs
    ]
    for pair, text, row in zip(
        pairs,
        texts,
        collect_sorted(scan_licenses(make_documents(spark, texts))),
        strict=True,
    ):
        matches = [
            (m["license"], m["dice"], text[m["start"] : m["end"]])
            for m in row["license_matches"]
        ]
        assert matches == [(spdx, 1, bodies[spdx]) for spdx in pair]


def test_long_license_does_not_suppress_adjacent_match(spark):
    pairs = [
        ("LGPL-3.0", "GPL-3.0"),
        ("Apache-2.0", "MIT"),
        ("ISC", "GPL-2.0"),
        ("MIT", "BSL-1.0"),
    ]
    texts = [
        "\n\n".join(" ".join(FULL_TEXTS[spdx].split()) for spdx in pair)
        for pair in pairs
    ]
    actual = collect_sorted(scan_licenses(make_documents(spark, texts)))
    assert [
        tuple(m["license"] for m in row["license_matches"]) for row in actual
    ] == pairs


def test_match_does_not_span_two_adjacent_licenses(spark):
    altered = FULL_TEXTS["BSD-3-Clause"].replace("COPYRIGHT HOLDER", "AUTHOR")
    (row,) = collect_sorted(
        scan_licenses(
            make_documents(spark, [f"{FULL_TEXTS['BSD-2-Clause']}\n{altered}"])
        )
    )
    assert [m["license"] for m in row["license_matches"]] == [
        "BSD-2-Clause",
        "BSD-3-Clause",
    ]


def test_edge_case_rows(spark):
    templates = [
        LicenseTemplate("B", "free for all"),
        LicenseTemplate("A", "Free, for all!"),
        LicenseTemplate("C", ""),
    ]
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "free for all"])
    *edge_case_rows, first, second = collect_sorted(
        scan_licenses(docs.union(docs).withColumn("dice", docs.text), templates)
    )
    assert all(
        row["license_matches"] == [] and row["dice"] is None and keeps_clashes(row)
        for row in edge_case_rows
    )
    assert first == second and first["license"] == "A"
    assert scan_licenses(docs, []).filter("license IS NOT NULL").count() == 0
    assert scan_licenses(make_documents(spark, [])).collect() == []
