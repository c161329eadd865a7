"""Test operators that split large groups across tasks against brute-force results on skewed data."""

from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when, xxhash64

from dockscore.jobs import JOBS
from dockscore.operators import ordering
from dockscore.operators.graph import with_connected_component
from dockscore.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from dockscore.operators.price import price_scores
from dockscore.operators.quantiles import compute_medians, compute_order_statistics
from dockscore.operators.ranking import compute_pareto_dominance
from dockscore.operators.selection import filter_by_items
from dockscore.sources.scratch import materialize
from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan
from tests.hostile import generate_adversarial_tables

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_KEYS = ["hot"] * 12 + [None, None, "a", "b", "x", "y"]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("size", [3, 2000])
def test_running_aggregates_match_window_functions(spark, keys, size):
    rng = Random(size)
    values = [rng.choice([None, rng.randint(-9, i)]) for i in range(size)]
    data = [
        (rng.choice([*SKEWED_KEYS, str(i // 30)]), i, value)
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(data, "key string, turn int, value long")
    value = col("value")
    window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_running_aggregates(
            df, keys, ["turn"], total=running_sum(value), top=running_max(value)
        ),
        df.select(
            "*", coalesce(F.sum(value).over(window), lit(0)), F.max(value).over(window)
        ),
    )


@pytest.mark.parametrize("groups", [2, 60])
def test_running_aggregates_evaluate_input_once(spark, groups):
    eval_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(range(60), 2).map(
        lambda i: eval_count.add(1) or (i % groups, i)
    )
    df = spark.createDataFrame(rdd, "key int, turn int")
    actual = with_running_aggregates(
        df, ["key"], ["turn"], before=running_sum(lit(1))
    ).collect()
    assert {row.turn: row.before for row in actual} == {
        i: i // groups for i in range(60)
    }
    assert eval_count.value == 60


def test_order_statistics_match_full_sort(spark):
    rng, groups = Random(1), defaultdict(list)
    for _ in range(3000):
        value = rng.choice(
            [None, 0, 5000, rng.randint(4990, 5010), rng.randint(-(10**17), 10**17)]
        )
        groups[rng.choice([*SKEWED_KEYS, str(rng.randrange(60))])].append(value)
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v long",
    )
    ranks = {
        "third": lit(3),
        "middle": expr("size div 2 + 1"),
        "first_known": col("nulls") + 1,
    }

    expected = {}
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        size = len(values)
        nulls = len(values) - len(non_null)
        value_at = dict(enumerate(non_null, nulls + 1)).get
        expected[key] = (
            size,
            nulls,
            value_at(nulls + 1),
            value_at(size),
            value_at(3),
            value_at(size // 2 + 1),
            value_at(nulls + 1),
        )
    assert {
        row.key: tuple(row[1:])
        for row in compute_order_statistics(df, ["key"], "v", ranks).collect()
    } == expected


def test_skewed_value_bucket_is_sorted_across_multiple_tasks(
    spark, set_options, monkeypatch
):
    set_options({"spark.dockscore.maxGroupRows": "50000"})
    materialized = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    prices = spark.range(1_000_000).selectExpr(
        "'A' AS key", "CAST(1000 + id * 0.000001 AS DECIMAL(20, 6)) AS price"
    )
    assert compute_medians(prices, ["key"], "price").first().median == Decimal(
        "1000.4999995"
    )
    assert (
        materialized[-1].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 200_000
    )


def test_restatements_match_sql_when_windows_require_multiple_passes(spark, hostile):
    restatements = JOBS["score_restatements"](spark, hostile, months=33).filter(
        "as_of >= '2023-07-01'"
    )
    assert_matches_sql(restatements, "score_restatements", hostile)


def test_pareto_dominance_matches_pairwise_comparison(spark):
    rng = Random(2)
    profiles = {
        (rng.choice("abcdefg"), *[rng.randrange(4) for _ in range(3)])
        for _ in range(60)
    }
    # Use anti-correlated scores so that many profiles lie on the Pareto frontier.
    for price, lead in ((rng.randrange(70), rng.randrange(70)) for _ in range(700)):
        profiles.add(("hot", price, lead, rng.randrange(5) - price - lead))
    profiles.add(("sole", 1, 1, 1))
    schema = "item_id string, price_score int, lead_time_score int, pass_rate_score int"
    scorecards = spark.createDataFrame(2 * [*profiles], schema)
    actual = {
        tuple(row[:4]): row.is_dominated
        for row in compute_pareto_dominance(scorecards).collect()
    }

    def dominates(left, right):
        return (
            left != right
            and left[0] == right[0]
            and all(a >= b for a, b in zip(left, right, strict=True))
        )

    assert actual == {
        profile: any(dominates(other, profile) for other in profiles)
        for profile in profiles
    }


def test_connected_components_handle_long_chains(spark):
    rng = Random(3)
    nodes = rng.sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    ring = nodes[800:890]
    isolated = nodes[890:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *pairwise(ring + ring),
    ]
    components = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "id int"),
        "id",
        spark.createDataFrame(edges, "node int, other int"),
        "component",
    )
    expected = {
        node: min(group)
        for group in (chain, star, ring, *[[node] for node in isolated])
        for node in group
    }
    assert dict(components.collect()) == expected


def test_aqe_splits_skewed_item_partition_in_each_join(spark, set_options):
    set_options(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    row_id = col("id")
    prices = spark.range(0, 60_000, 1, 8).select(
        when(row_id % 3 == 0, row_id % 1000).otherwise(0).alias("item_id"),
        row_id.alias("supl_id"),
        # Skew is measured in compressed bytes, so the prices must not follow a pattern.
        (xxhash64(row_id) % 1000).cast("decimal(12,3)").alias("price"),
    )
    scores = price_scores(filter_by_items(prices, spark.range(900).toDF("item_id")))
    plan = get_final_plan(
        scores.groupBy("item_id").agg(max_by("supl_id", "price_score"))
    )
    joins_by_item = [
        line
        for line in plan.splitlines()
        if "SortMergeJoin" in line and "_band" not in line
    ]
    assert len(joins_by_item) >= 2 and all(
        "skew=true" in line for line in joins_by_item
    )


@pytest.mark.parametrize(
    "job",
    [
        "receipt_line_allocation",
        "double_posted_receipts",
        "po_revision_audit",
        "faulty_lot_streaks",
        "item_spend_classes",
        "item_supplier_ranking",
        "supplier_price_index",
        "scorecard_monthly_backfill",
    ],
)
def test_jobs_match_sql_when_groups_span_tasks(spark, tmp_path, job):
    tables = generate_adversarial_tables(seed=2, orders=200)
    hot_keys = {"xvar_po_id": "PMS7", "item_id": "HOT", "xvar_supl_id": "S0"}
    tables["inventory_log"] = [
        row | hot_keys if row["entry_id"] % 3 == 0 else row
        for row in tables["inventory_log"]
    ]
    tables["po_headers"] += [
        tables["po_headers"][3] | {"poh_id": "PMS7", "poh_rev": f"9{n:02}"}
        for n in range(100)
    ]
    tables["po_lines"] += [
        row
        | {
            "poh_id": "PMS7",
            "poh_rev": f"9{min(n, 99):02}",
            "pod_id": n,
            "item_id": "HOT",
        }
        for n, row in enumerate(tables["po_lines"][:250])
    ]
    folder = write_tables(tmp_path, **tables)
    assert_matches_sql(JOBS[job](spark, folder), job, folder)
