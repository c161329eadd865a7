"""Tests for physical plan properties that affect performance on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, nullif, when

from dockscore.jobs import JOBS
from dockscore.operators import selection
from dockscore.plans.scoring import Scoring
from dockscore.plans.sourcing.decisions import _get_recent_order_lines
from dockscore.settings import DEFAULTS
from dockscore.sources.schemas import SCHEMAS
from dockscore.sources.tables import ErpTables
from tests.builders import make_header, make_line
from tests.compare import assert_same_rows, get_final_plan
from tests.traffic import traffic


@pytest.fixture(autouse=True)
def whole_plan_text(set_options):
    set_options({"spark.sql.maxMetadataStringLength": "10000"})


def parse_file_scans(plan):
    return re.findall(
        r"FileScan parquet .*?/(\w+)\.parquet\].*PushedFilters: (.*), ReadSchema: (.*)",
        plan,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("job", "log_scans", "line_scans"),
    [
        ("price_report", 0, 1),
        ("lead_time_report", 1, 1),
        ("quality_report", 2, 0),
        ("scorecard_full", 3, 2),
        ("item_supply_concentration", 0, 1),
    ],
)
def test_scores_and_standards_share_scans(
    spark, sample, set_options, broadcast_limit, job, log_scans, line_scans
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan = get_final_plan(JOBS[job](spark, sample))
    scan_counts = Counter(table for table, _, _ in parse_file_scans(plan))
    assert (scan_counts["inventory_log"], scan_counts["po_lines"]) == (
        log_scans,
        line_scans,
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )
    assert broadcast_limit != "-1" or "Broadcast" not in plan


def test_items_are_broadcast_only_below_size_limit(
    spark, sample, set_options, monkeypatch
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": "1"})
    under_limit_df = JOBS["lead_time_report"](spark, sample)
    monkeypatch.setattr(selection, "MAX_ITEM_BROADCAST_BYTES", 1000)
    over_limit_df = JOBS["lead_time_report"](spark, sample)
    assert [
        get_final_plan(df).count("BroadcastHashJoin")
        for df in (under_limit_df, over_limit_df)
    ] == [2, 0]
    assert_same_rows(under_limit_df, over_limit_df)


@pytest.mark.parametrize(
    "recent_lines",
    [lambda *args: Scoring(*args).order_lines, _get_recent_order_lines],
    ids=["scored", "on_order"],
)
def test_old_order_lines_are_filtered_before_shuffle(spark, set_options, recent_lines):
    def make_df(table_name, num_rows, template_row):
        columns = [
            lit(template_row.get(field.name)).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[table_name]
        ]
        return spark.range(num_rows).select(*columns)

    # Every header appears twice, one order has a null ID, and 10% of the orders are recent.
    order_number = col("id") % 2000
    poh_id = concat(lit("PMS"), nullif(order_number, lit(0)))
    ord_date = when(order_number % 10 == 0, "20240102").otherwise("20240101")
    tables = ErpTables.from_frames(
        po_headers=make_df("po_headers", 4000, make_header(poh_id, "S1", ord_date)),
        po_lines=make_df(
            "po_lines", 200_000, make_line(poh_id, "A1", pod_id=col("id"))
        ),
    )
    set_options({"spark.sql.autoBroadcastJoinThreshold": "1"})
    with traffic(spark) as metrics:
        actual = recent_lines(tables, DEFAULTS).toArrow()
    assert actual.num_rows >= 19_900 and 0 < metrics["shuffled"] < 40_000
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(actual, recent_lines(tables, DEFAULTS))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    expected_filters = {
        "inventory_log": (
            "GreaterThanOrEqual(tran_date,20240102)",
            "EqualTo(tran_type,",
        ),
        "po_headers": (
            "GreaterThanOrEqual(ord_date,20240102)",
            "StringStartsWith(poh_id,PMS)",
            "In(po_status",
        ),
        "po_lines": ("EqualTo(d_type,0)", "In(d_status"),
        "item_master": ("StringEndsWith(xdesc,APPLE)", "In(item_type"),
    }
    scans = parse_file_scans(get_final_plan(JOBS["scorecard_full"](spark, sample)))
    assert {table for table, _, _ in scans} == set(expected_filters)
    for table, pushed_filters, read_schema in scans:
        assert all(
            condition in pushed_filters for condition in expected_filters[table]
        ), pushed_filters
        assert not re.search(
            "job_id|posted_at|entry_id|supl_name|received", read_schema
        )
