"""Tests for entity resolution of supplier IDs to firms. All firm names are fictional."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

from dockscore import ErpTables, Scoring
from dockscore.plans.sourcing.suppliers import supplier_identity_matching
from tests.builders import make_header, make_line, make_receipt, write_tables
from tests.compare import assert_same_rows, records


def test_merges_supplier_ids_only_with_sufficient_evidence(spark, tmp_path):
    suppliers = [
        ("AA1", "Möller Optics, Inc.", "abcd"),
        ("aa1 ", None, "a"),
        ("AA1-OLD", "MOLLER OPTICS", "z"),
        ("AA1-X", None, "ab"),
        ("BB7", "Möller Optics Ltd", "abc"),
        ("CC3", "Möller Optics, Inc.", "apqr"),
        ("CC3-EU", "Brandt Cables", "apq"),
        ("CC3-Y", None, "xyz"),
        (None, "Möller Optics, Inc.", "abc"),
    ]
    orders = [
        (supl_id, name, item_id)
        for supl_id, name, items in suppliers
        for item_id in items
    ]
    source = write_tables(
        tmp_path,
        po_headers=[
            make_header(f"PMS{n}", supl_id, "20240101", supl_name=name)
            for n, (supl_id, name, _) in enumerate(orders)
        ],
        po_lines=[
            make_line(f"PMS{n}", item_id) for n, (_, _, item_id) in enumerate(orders)
        ],
        inventory_log=[make_receipt("20240102", "p", 1, "RCV1", "cc3", "PMS0")],
    )
    matches = supplier_identity_matching(spark, source).collect()
    assert {
        row.supl_id: (row.firm_id, row.firm_ids, row.evidence) for row in matches
    } == {
        "AA1": (
            "AA1",
            5,
            "id_suffix_and_items,id_suffix_and_name,name_and_items,retyped_id",
        ),
        "aa1 ": (
            "AA1",
            5,
            "id_suffix_and_items,id_suffix_and_name,name_and_items,retyped_id",
        ),
        "AA1-OLD": ("AA1", 5, "id_suffix_and_name"),
        "AA1-X": ("AA1", 5, "id_suffix_and_items"),
        "BB7": ("AA1", 5, "name_and_items"),
        "CC3": ("CC3", 2, "retyped_id"),
        "cc3": ("CC3", 2, "retyped_id"),
        "CC3-EU": ("CC3-EU", 1, None),
        "CC3-Y": ("CC3-Y", 1, None),
    }
    assert {row.firm_name for row in matches if row.firm_id == "AA1"} == {
        "Möller Optics, Inc."
    }


def test_same_name_clusters_match_pairwise_comparison(spark, tmp_path):
    rng = Random(16)
    suppliers = {
        "AA1": ("Acme", set("abwxyz")),
        "BB1": ("Acme", set("abcd")),
        "CC1": ("Acme", set("abcd")),
    }
    for i in range(100, 250):
        items = rng.sample(ascii_lowercase, rng.choice([2, 3, 4, 5, 6, 7, 9]))
        suppliers[f"ZZ{i}"] = (f"Firm {'ABCDEFGHIJKL'[i % 12] * 3}", set(items))
    firms = {supl_id: {supl_id} for supl_id in suppliers}
    for (id_a, (name_a, items_a)), (id_b, (name_b, items_b)) in combinations(
        suppliers.items(), 2
    ):
        if name_a == name_b and len(items_a & items_b) >= max(
            3, min(len(items_a), len(items_b)) / 2
        ):
            merged = firms[id_a] | firms[id_b]
            firms |= dict.fromkeys(merged, merged)
    source = write_tables(
        tmp_path,
        po_headers=[
            make_header(f"PMS{supl_id}", supl_id, "20240101", supl_name=name)
            for supl_id, (name, _) in suppliers.items()
        ],
        po_lines=[
            make_line(f"PMS{supl_id}", item_id, pod_id=ord(item_id))
            for supl_id, (_, items) in suppliers.items()
            for item_id in items
        ],
    )
    actual = {
        row.supl_id: row.firm_id
        for row in supplier_identity_matching(spark, source).collect()
    }
    assert actual == {supl_id: min(firm) for supl_id, firm in firms.items()}
    assert (actual["AA1"], actual["CC1"]) == ("AA1", "BB1") and 40 < len(
        set(actual.values())
    ) < 130


def test_resolves_sample_firms_without_false_matches(results, sample):
    results.compute(
        [("supplier_identity_matching", sample), ("scorecard_by_firm", sample)]
    )
    matches = records(results("supplier_identity_matching", sample))
    # In the sample data, the first six characters of a supplier ID identify the firm.
    variants = [row for row in matches if row["supl_id"] != row["supl_id"][:6].upper()]
    assert all(
        row["firm_id"][:6].upper() == row["supl_id"][:6].upper() for row in matches
    )
    assert (
        sum(row["firm_id"] == row["supl_id"][:6].upper() for row in variants)
        >= 0.95 * len(variants)
        > 0
    )


def test_scorecard_by_firm_matches_scorecard_with_canonical_ids(spark, results, sample):
    firms = {
        row["supl_id"]: row["firm_id"]
        for row in records(results("supplier_identity_matching", sample))
    }
    tables = ErpTables.from_folder(spark, sample)
    corrected = tables.replace(
        po_headers=tables.headers.replace(firms, subset="supl_id"),
        inventory_log=tables.log.replace(firms, subset="xvar_supl_id"),
    )
    assert_same_rows(results("scorecard_by_firm", sample), Scoring(corrected).card)
