"""Tests comparing the iterative models with dense, single-machine reference solutions."""

from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from dockscore.models.awards import allocate_awards
from dockscore.models.segments import segment_suppliers
from dockscore.models.strength import fit_strength_ratings
from dockscore.operators.scorecard import SCORE_COLUMNS
from tests.compare import assert_same_rows, records, run_sql
from tests.traffic import traffic

SOLVERS = [
    "supplier_strength_ratings",
    "supplier_lead_effects",
    "order_award_plan",
    "supplier_segments",
]


@pytest.fixture(scope="module", params=["sample", "hostile"])
def folder(request, results):
    source = request.getfixturevalue(request.param)
    results.compute((job, source) for job in SOLVERS)
    return source


def label_encode(rows, column):
    return np.unique([row[column] for row in rows], return_inverse=True)


def assert_bradley_terry(ratings, scorecards):
    supplier_ids, supplier_codes = label_encode(scorecards, "supl_id")
    item_codes = label_encode(scorecards, "item_id")[1]
    score_ranks = label_encode(scorecards, "total_score")[1]
    is_contest = (item_codes[:, None] == item_codes) & (
        supplier_codes[:, None] != supplier_codes
    )
    one_hot = np.eye(len(supplier_ids))[supplier_codes]
    contests = one_hot.T @ is_contest @ one_hot
    wins = one_hot.T @ (
        is_contest * (1 + np.sign(score_ranks[:, None] - score_ranks)) / 2
    ).sum(1)
    log_strength = np.zeros(len(supplier_ids))
    for _ in range(50):
        win_prob = 1 / (1 + np.exp(log_strength - log_strength[:, None]))
        prior_win_prob = 1 / (1 + np.exp(-log_strength))
        pair_weights = contests * win_prob * (1 - win_prob)
        hessian = (
            np.diag(pair_weights.sum(1) + 10 * prior_win_prob * (1 - prior_win_prob))
            - pair_weights
        )
        log_strength += np.linalg.solve(
            hessian, wins + 5 - (contests * win_prob).sum(1) - 10 * prior_win_prob
        )
    assert {
        row["supl_id"]: (row["contests"], row["wins"], row["strength"])
        for row in ratings
    } == {
        supplier_id: (
            contests[i].sum(),
            wins[i],
            pytest.approx(np.exp(log_strength[i]), rel=0.01),
        )
        for i, supplier_id in enumerate(supplier_ids)
    }


def test_strengths_match_dense_bradley_terry_solution(results, folder):
    assert_bradley_terry(
        records(results("supplier_strength_ratings", folder)),
        records(run_sql("rated_cards", folder)),
    )


def test_strengths_handle_skewed_item_and_dominant_supplier(spark):
    skewed_rows = [("hot", f"S{i}", i // 2) for i in range(200)]
    head_to_head_rows = [
        (f"I{i}", supplier_id, int(supplier_id == "A" and i > 3))
        for i in range(400)
        for supplier_id in "AB"
    ]
    scorecards_df = spark.createDataFrame(
        [*skewed_rows, *head_to_head_rows, ("sole", "C", 1)],
        ["item_id", "supl_id", "total_score"],
    )
    assert_bradley_terry(
        records(fit_strength_ratings(scorecards_df, 10)), records(scorecards_df)
    )


def test_lead_effects_match_ridge_solution(results, folder):
    rows = [
        row
        for row in records(run_sql("order_fulfilment", folder))
        if row["supl_id"] is not None and row["first_date"] and row["lead_days"] >= 0
        if row["first_date"].isoformat() < "2024-04-01"
    ]
    (supplier_ids, supplier_codes), (item_ids, item_codes) = label_encode(
        rows, "supl_id"
    ), label_encode(rows, "item_id")
    lead_days = np.array([row["lead_days"] for row in rows], float)
    design = np.hstack(
        [np.eye(len(supplier_ids))[supplier_codes], np.eye(len(item_ids))[item_codes]]
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (lead_days - lead_days.mean()),
    )
    actual = {
        row.pop("supl_id"): tuple(row.values())
        for row in records(results("supplier_lead_effects", folder))
    }
    assert actual == {
        supplier_id: (
            sum(mask),
            pytest.approx(lead_days[mask].mean()),
            pytest.approx(lead_days.mean() + effects[i], rel=1e-3),
        )
        for i, supplier_id in enumerate(supplier_ids)
        for mask in [supplier_codes == i]
    }


def solve_optimal_total(plan):
    """Return the transportation problem's optimal objective value, using the simplex method from a zero allocation."""
    constraints = [
        np.eye(len(keys))[codes].T
        for keys, codes in (
            label_encode(plan, "item_id"),
            label_encode(plan, "supl_id"),
        )
    ]
    past_qty, score = (
        np.array([float(row[column]) for row in plan])
        for column in ("past_qty", "score")
    )
    bounds = np.concatenate(
        [constraints[0] @ past_qty, 1.25 * constraints[1] @ past_qty]
    )
    # A big-M reward per unit prioritizes meeting all demand over maximizing the score.
    big_m = 10.0 * len(bounds)
    tableau = np.block(
        [
            [np.vstack(constraints), np.eye(len(bounds)), bounds[:, None]],
            [-(score + big_m), np.zeros(len(bounds) + 1)],
        ]
    )
    while tableau[-1, (pivot_col := tableau[-1, :-1].argmin())] < -1e-9:
        candidate_rows = np.flatnonzero(tableau[:-1, pivot_col] > 0.5)
        pivot_row = candidate_rows[tableau[candidate_rows, -1].argmin()]
        other_rows = [
            i for i in np.flatnonzero(tableau[:, pivot_col]) if i != pivot_row
        ]
        tableau[other_rows] -= np.outer(
            tableau[other_rows, pivot_col], tableau[pivot_row]
        )
    return tableau[-1, -1] - big_m * past_qty.sum()


def assert_near_optimal_plan(plan):
    def sum_by_key(key, qty_column):
        totals = Counter()
        for row in plan:
            totals[row[key]] += float(row[qty_column])
        return totals

    assert min(row["awarded_qty"] for row in plan) >= 0
    assert sum_by_key("item_id", "awarded_qty") == pytest.approx(
        sum_by_key("item_id", "past_qty"), rel=1e-6
    )
    past_qty = sum_by_key("supl_id", "past_qty")
    assert all(
        qty <= 1.250001 * past_qty[supplier_id]
        for supplier_id, qty in sum_by_key("supl_id", "awarded_qty").items()
    )
    assert (
        0.99
        <= sum(row["awarded_qty"] * float(row["score"]) for row in plan)
        / solve_optimal_total(plan)
        <= 1.000001
    )


def test_award_plan_is_feasible_and_near_optimal(results, folder):
    plan = records(results("order_award_plan", folder))
    past_qty = Counter()
    for row in records(run_sql("order_fulfilment", folder)):
        if row["ord_date"].isoformat() >= "2024-01-02":
            past_qty[row["item_id"], row["supl_id"]] += row["ordered_qty"]
    scorecards = records(run_sql("rated_cards", folder))
    total_scores = {
        (scorecard["item_id"], scorecard["supl_id"]): scorecard["total_score"]
        for scorecard in scorecards
    }
    assert {
        (row["item_id"], row["supl_id"]): (row["score"], row["past_qty"])
        for row in plan
    } == {
        pair: (min(max(score, 0), 10), past_qty[pair])
        for pair, score in total_scores.items()
        if pair in past_qty
    }
    assert_near_optimal_plan(plan)


def test_award_plan_when_all_items_compete_for_same_suppliers(spark):
    rng = Random(4)
    offers = [
        (item, supplier, supplier + 2 * rng.random(), Decimal(rng.choice([1, 30, 900])))
        for item in range(30)
        for supplier in rng.sample(range(9), 3)
    ]
    schema = "item_id int, supl_id int, score double, past_qty decimal(38,5)"
    assert_near_optimal_plan(
        records(allocate_awards(spark.createDataFrame(offers, schema), 1.25, 0.01))
    )


def test_award_iterations_avoid_reshuffling_pairs_without_changing_plan(
    spark, set_options, caplog
):
    rng = Random(6)
    rows = [
        (
            item,
            supplier,
            supplier / 6 + 3 * rng.random(),
            Decimal(rng.choice([1, 30, 900])),
        )
        for item in range(1000)
        for supplier in rng.sample(range(9), 3)
    ]
    offers_df = spark.createDataFrame(
        rows, "item_id int, supl_id int, score double, past_qty decimal(38,5)"
    )
    with caplog.at_level("INFO", "dockscore.models.awards"), traffic(spark) as metrics:
        default_plan_df = allocate_awards(offers_df, 1.25, 0.01)
    iterations = len(caplog.records)
    assert iterations > 6 and 0 < metrics["shuffled"] + metrics["written"] < (
        4 + iterations / 2
    ) * len(rows)
    set_options({"spark.dockscore.maxGroupRows": "2"})
    assert_same_rows(default_plan_df, allocate_awards(offers_df, 1.25, 0.01))


def test_award_solver_converges_quickly_with_many_small_suppliers_of_large_item(
    spark, caplog
):
    rng = Random(3)
    large_offers = [
        (0, supplier, 4 + 0.6 * supplier, Decimal(15_000)) for supplier in range(6)
    ]
    small_offers = [
        (item, supplier, 3 + 5 * rng.random(), Decimal(rng.choice([1, 3, 10])))
        for supplier in range(6, 150)
        for item in (0, *rng.sample(range(1, 150), 2))
    ]
    offers_df = spark.createDataFrame(
        large_offers + small_offers,
        "item_id int, supl_id int, score double, past_qty decimal(38,5)",
    )
    with caplog.at_level("INFO", "dockscore.models.awards"):
        plan = records(allocate_awards(offers_df, 1.25, 0.01))
    iterations, _, upper_bound = caplog.records[-1].args
    assert iterations < 30 and upper_bound >= solve_optimal_total(plan)
    assert_near_optimal_plan(plan)


def test_segments_are_converged_k_means_clusters(results, folder):
    actual = results("supplier_segments", folder).sort_by("supl_id")
    columns = ["supl_id", *SCORE_COLUMNS]
    assert_same_rows(
        actual.select(columns), run_sql("supplier_score_rollup", folder).select(columns)
    )
    scores = np.column_stack([actual[column] for column in SCORE_COLUMNS])
    labels = actual["segment"].to_numpy()
    points = (scores - scores.mean(0)) / scores.std(0)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]
    distances = np.column_stack(
        [
            np.linalg.norm(points - points[labels == label].mean(0), axis=1)
            for label in range(5)
        ]
    )
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distances.argmin(1) == labels).mean() >= 0.98
    assert (distances.min(1) ** 2).sum() <= 0.55 * (points**2).sum()


def test_segments_are_independent_of_input_partitioning(spark, sample):
    rollup_df = spark.createDataFrame(run_sql("supplier_score_rollup", sample))
    assert_same_rows(
        segment_suppliers(rollup_df.coalesce(1), 5, 7),
        segment_suppliers(rollup_df.repartition(7), 5, 7),
    )


def test_fewer_distinct_profiles_give_fewer_segments(spark):
    profiles = [("c", 5.0, 1.0, 0.1), ("a", 5.0, 2.0, 0.1), ("b", 5.0, 1.0, 0.1)]
    profiles_df = spark.createDataFrame(profiles, ["supl_id", *SCORE_COLUMNS])
    actual = {
        row.supl_id: (row.segment, row.distance)
        for row in segment_suppliers(profiles_df, 5, 0).collect()
    }
    assert actual == {"a": (0, 0), "b": (1, 0), "c": (1, 0)}
