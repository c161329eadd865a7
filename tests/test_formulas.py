"""Test the scoring formulas against manually calculated values and exact rational arithmetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from dockscore import Settings
from dockscore.functions.dates import parse_business_date
from dockscore.functions.numbers import line_value, rounded_ratio
from dockscore.functions.scores import PASS_RATE_TYPE, receipt_score, stored_lead_score
from dockscore.functions.text import fold, id_stem, lot_label, name_key, product_family
from dockscore.operators.price import price_scores
from dockscore.operators.quality import quality_scores
from tests.by_hand import round_half_up, price_score, expected_quality_score

RECEIPT_SCHEMA = "lead_days int, received long, ordered long, standard_days int"
PRICE_CASES = [
    ("10", "5"),
    ("8 12", "7 3"),
    ("9 10 11", "6 5 4"),
    ("10 10 16", "6.667 6.667 1.667"),
    ("10 11 12 100", "10 10 10 0"),
    ("1 100", "10 0"),
    ("0 0", "0 0"),
    ("-8 -12", "7 3"),
    ("null 4", "null 5"),
    ("null null 4", "0 0 0"),
]
RATE_CASES = [
    ("1", "5"),
    ("0.8 1", "4.44444 10"),
    ("0.9 0.95 1", "4.73684 5 10"),
    ("0 1", "0 10"),
    ("0 0", "5 5"),
    ("0.5 0.6 0.9 1", "3.33333 4 8 10"),
    ("1.2 1.3 1.4", "4.61538 5 3.33333"),
    ("0.9 1 1.1", "4.5 5 null"),
    ("null 0.5", "null 5"),
]


def parse_decimals(text):
    return [None if token == "null" else Decimal(token) for token in text.split()]


def evaluate(spark, function, values, schema="value string"):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def score_items(spark, scorer, items, value_schema, score_col):
    rows = [
        (item_id, supplier, value)
        for item_id, values in enumerate(items)
        for supplier, value in enumerate(values)
    ]
    scored_rows = scorer(
        spark.createDataFrame(rows, f"item_id int, supl_id int, {value_schema}")
    ).collect()
    scores = {(row.item_id, row.supl_id): row[score_col] for row in scored_rows}
    return [
        [scores[item_id, supplier] for supplier in range(len(values))]
        for item_id, values in enumerate(items)
    ]


def generate_random_items(scale, upper_bound):
    rng = Random(scale)
    limits = [10, 10**scale, 10**scale, upper_bound * 10**scale - 1]

    def generate_value(limit):
        return (
            None
            if rng.random() < 0.1
            else Decimal(rng.randint(-limit // 8, limit)).scaleb(-scale)
        )

    return [
        [generate_value(limit) for _ in range(rng.randint(1, 6))]
        for limit in rng.choices(limits, k=1500)
    ]


def test_price_scores_match_expected_values(spark):
    prices, scores = (
        [parse_decimals(text) for text in column]
        for column in zip(*PRICE_CASES, strict=True)
    )
    assert (
        score_items(spark, price_scores, prices, "price decimal(12,3)", "price_score")
        == scores
    )


def test_quality_scores_match_expected_values(spark):
    rates, scores = (
        [parse_decimals(text) for text in column]
        for column in zip(*RATE_CASES, strict=True)
    )
    assert (
        score_items(
            spark, quality_scores, rates, "pass_rate decimal(10,5)", "stored_score"
        )
        == scores
    )


def test_quality_report_uses_sentinel_for_undefined_rates_and_null_for_division_by_zero(
    spark,
):
    rates = [
        parse_decimals("null 0.5"),
        parse_decimals("null null 1"),
        parse_decimals("0.9 1 1.1"),
    ]
    scores = score_items(
        spark, quality_scores, rates, "pass_rate decimal(10,5)", "pass_rate_score"
    )
    assert scores == [[9999999, 5], [9999999] * 3, [4.5, 5, None]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scores_are_exact_across_full_decimal_range(spark, set_options, ansi):
    set_options({"spark.sql.ansi.enabled": ansi})
    prices = generate_random_items(3, 10**9)
    rates = generate_random_items(5, 10**5)
    assert score_items(
        spark, price_scores, prices, "price decimal(12,3)", "price_score"
    ) == [[price_score(price, values) for price in values] for values in prices]
    assert score_items(
        spark, quality_scores, rates, "pass_rate decimal(10,5)", "stored_score"
    ) == [[expected_quality_score(rate, values) for rate in values] for values in rates]


def test_receipt_score_by_lead_days(spark):
    points = {
        -3: 5,
        0: 5,
        8: 5,
        9: 5.5,
        10: 6,
        17: 9.5,
        18: 10,
        19: 9.5,
        20: 9,
        28: 5,
        37: 0.5,
        38: 0,
        39: 0,
        60: 0,
    }
    rows = [(days, 10, 10, 18) for days in points]
    assert evaluate(spark, receipt_score, rows, RECEIPT_SCHEMA) == list(points.values())


def test_receipt_score_depends_on_received_fraction_and_standard_days(spark):
    cases = {
        (18, 120, 100, 18): 12,
        (38, 5, 0, 18): None,
        (39, 5, 0, 18): 0,
        (39, None, 9, 18): 0,
        (24, 1, 1, 21): 9,
    }
    assert evaluate(spark, receipt_score, list(cases), RECEIPT_SCHEMA) == list(
        cases.values()
    )


def test_stored_lead_score_tolerates_float_error_and_is_null_on_overflow(spark):
    scores = [5.0004999999999997, 5.0004999, -5.0005, 1e9, None]
    assert evaluate(spark, stored_lead_score, scores, "score double") == parse_decimals(
        "5.001 5 -5.001 null null"
    )


def test_ratio_is_rounded_only_once(spark):
    pairs = [
        (1234549999, 10**10),
        (123455, 10**6),
        (-123455, 10**6),
        (1, -3),
        (1, 0),
        (10**5, 1),
        (10**20, 3 * 10**20),
    ]
    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    actual = evaluate(
        spark,
        lambda a, b: rounded_ratio(a, b, PASS_RATE_TYPE),
        rows,
        "a decimal(38,5), b decimal(38,5)",
    )
    assert actual == parse_decimals(
        "0.12345 0.12346 -0.12346 -0.33333 null null 0.33333"
    )
    assert round_half_up(Fraction(*pairs[0]), 5) == actual[0]


def test_line_value_preserves_full_precision(spark):
    pairs = (
        "0.00001 0.000001",
        "2.00001 99999999999999.000001",
        "9999999999999 99999999999999",
    )
    rows = [tuple(parse_decimals(pair)) for pair in pairs]
    actual = evaluate(spark, line_value, rows, "qty decimal(18,5), price decimal(20,6)")
    assert [Fraction(value) for value in actual] == [
        Fraction(qty) * Fraction(price) for qty, price in rows
    ]


def test_parse_business_date_accepts_only_valid_ascii_yyyymmdd(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "17530101": date(1753, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "20230229",
        "2024-2-3",
        "240203",
        "20240203\n",
        "２０２４０２０３",
        "17521231",
        "2024020 ",
        "20241301",
    ]
    invalid += [
        "20240001",
        "20240100",
        "20240431",
        "19000229",
        "+2024020",
        "020240203",
        "2024020.",
        "2.024e07",
    ]
    assert evaluate(
        spark, lambda _: parse_business_date("value"), [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda text: lot_label(text, "|"),
            {"a|b": "a", "|b": "", "ab": "ab", "a|b|c": "a", "": "", None: None},
        ),
        (
            product_family,
            {
                "PINEAPPLE": "APPLE",
                "APPLE ": "PPLE ",
                "a😀": "a😀",
                "": None,
                None: None,
            },
        ),
        (fold, {" aé ß  ": " Aé ß", "a\t": "A\t"}),
        (id_stem, {"AA01-OLD": "AA01", "AA-01": "AA-01", "ACME-EAST": "ACME-EAST"}),
        (
            name_key,
            {"Möller Précision, Inc. ": "MOLLERPRECISION", "COINCO Co": "COINCO"},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    ("as_of", "first_day"),
    [
        (datetime(2024, 4, 1), date(2024, 1, 2)),
        (datetime(2024, 4, 1, 10), date(2024, 1, 3)),
        (
            datetime(2024, 4, 1, 2, tzinfo=timezone(timedelta(hours=2))),
            date(2024, 1, 2),
        ),
    ],
)
def test_lookback_window_excludes_partial_first_day(as_of, first_day):
    assert Settings(as_of=as_of).first_day == first_day
