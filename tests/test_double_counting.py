"""Compare the double-counting impact report with a scorecard built from tables deduplicated in plain Python."""

from dockscore.operators.scorecard import SCORE_COLUMNS
from tests.builders import write_tables
from tests.compare import records, run_sql
from tests.hostile import generate_adversarial_tables


def index_by_pair(table):
    return {(row.pop("item_id"), row.pop("supl_id")): row for row in records(table)}


def test_impact_equals_difference_from_deduplicated_scorecard(
    results, hostile, tmp_path
):
    tables = generate_adversarial_tables(seed=1)
    duplicate_ids = set(
        run_sql("double_posted_receipts", hostile)["entry_id"].to_pylist()
    )
    entries = {
        row["entry_id"]: row
        for row in tables["inventory_log"]
        if row["entry_id"] not in duplicate_ids
    }
    orders = {
        row["poh_id"]: row
        for row in sorted(tables["po_headers"], key=lambda row: row["poh_rev"])
    }
    deduplicated = tables | {
        "inventory_log": [*entries.values()],
        "po_headers": [*orders.values()],
    }
    reported = index_by_pair(run_sql("scorecard_full", hostile))
    corrected = index_by_pair(
        run_sql("scorecard_full", write_tables(tmp_path, **deduplicated))
    )

    impact = index_by_pair(results("double_counting_impact", hostile))
    assert (
        set(impact)
        == {
            pair
            for pair in reported | corrected
            if reported.get(pair) != corrected.get(pair)
        }
        != set()
    )
    for pair, row in impact.items():
        before = reported.get(pair, {})
        after = corrected.get(pair, {})
        assert (row["reported_total"], row["corrected_total"]) == (
            before.get("total_score"),
            after.get("total_score"),
        )
        for score in SCORE_COLUMNS:
            both_non_null = None not in (before.get(score), after.get(score))
            assert row[f"{score}_excess"] == (
                before[score] - after[score] if both_non_null else None
            )
