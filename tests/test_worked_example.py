"""End-to-end scorecard tests on a small set of orders with hand-calculated expected results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from dockscore import ErpTables, Scoring, Settings
from dockscore.plans.scorecard import audit, drilldown, reports
from dockscore.sources.schemas import SchemaError
from dockscore.sources.tables import SNAPSHOT_TABLES
from tests.builders import (
    make_pass_move,
    make_header,
    make_inspection_move,
    make_item,
    make_line,
    make_receipt,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        item_master=[
            make_item("A1"),
            make_item("A2", item_type=2),
            make_item("A3", item_type=1),
            make_item("B1", "CASE PEAR"),
        ],
        po_headers=[
            make_header("PMS001", "S1", "20240110"),
            make_header("PMS002", "S2", "20240115", po_status=2),
            make_header("PMS003", "S1", "20240120"),
            make_header("PMS004", "S2", "20240101"),
            make_header("SLV005", "S2", "20240201"),
            make_header("PMS006", "S2", "20240202", po_status=3),
        ],
        po_lines=[
            make_line("PMS001", "A1", 100, 8),
            make_line("PMS001", "B1", 5, 3, pod_id=2),
            make_line("PMS002", "A1", 50, 12),
            make_line("PMS002", "A1", 999, 99, pod_id=2, d_type=1),
            make_line("PMS003", "A2", 10, 4),
            *[
                make_line(order, "A1", 10, 1)
                for order in ("PMS004", "SLV005", "PMS006")
            ],
        ],
        inventory_log=[
            make_receipt("20240120", "A1", 60, "RCV-1", "S1", "PMS001"),
            make_receipt("20240209", "A1", 40, "RCV-1", "S1", "PMS001"),
            make_receipt("20240202", "A1", 50, "RCV-2", "S2", "PMS002"),
            make_receipt("20240125", "A2", 10, "RCV-3", "S1", "PMS003"),
            make_receipt("20240126", "A2", -2, "RCV-3", "S1", "PMS003"),
            make_receipt("20240121", "B1", 5, "RCV-4", "S1", "PMS001"),
            make_inspection_move("20240121", "A1", 60, "RCV-1|a"),
            make_inspection_move("20240210", "A1", 40, "RCV-1|b"),
            make_inspection_move("20240203", "A1", 50, "RCV-2"),
            make_inspection_move("20240127", "A2", 8, "RCV-3"),
            make_pass_move("20240122", "A1", 80, "RCV-1"),
            make_pass_move("20240204", "A1", 50, "RCV-2"),
            make_pass_move("20240204", "A1", 5, "RCV-2|x"),
            make_pass_move("20240128", "A2", 8, "RCV-3"),
        ],
    )


def rows(df):
    return sorted(
        tuple(
            round(float(value), 7) if isinstance(value, Decimal | float) else value
            for value in row
        )
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.price_report, [("A1", "S1", 7), ("A1", "S2", 3), ("A2", "S1", 5)]),
        (reports.lead_time_report, [("S1", "A1", 5.2), ("S2", "A1", 10)]),
        (
            reports.quality_report,
            [("A1", "S1", 4.4444444), ("A1", "S2", 10), ("A2", "S1", 5)],
        ),
        (
            reports.scorecard_full,
            [
                ("A1", "S1", 7, 5.2, 4.44444, 5.5481467),
                ("A1", "S2", 3, 10, 10, 7.6666667),
            ],
        ),
        (
            reports.scorecard_price_lead,
            [("A1", "S1", 7, 5.2, 6.1), ("A1", "S2", 3, 10, 6.5)],
        ),
        (
            drilldown.supplier_pass_rates,
            [
                ("A1", "S1", 200, 160, 0.8),
                ("A1", "S2", 50, 50, 1),
                ("A2", "S1", 16, 16, 1),
            ],
        ),
        (audit.scorecard_coverage_gaps, [("A2", "S1", None, "returned", None)]),
        (audit.unreasonable_scores, []),
    ],
)
def test_job_matches_hand_calculated_result(spark, example, job, expected):
    assert rows(job(spark, example)) == expected


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(family="PEAR"), [("S1", "B1", 6.5)]),
        (Settings(lead_standard_days=10), [("S1", "A1", 6), ("S2", "A1", 2)]),
        (Settings(lookback_days=80), [("S2", "A1", 10)]),
        (Settings(as_of=datetime(2024, 4, 9)), [("S1", "A1", 5.2), ("S2", "A1", 10)]),
        (Settings(as_of=datetime(2024, 4, 9, 0, 1)), [("S2", "A1", 10)]),
        (Settings(order_statuses=(2,)), [("S2", "A1", 10)]),
    ],
)
def test_lead_time_report_respects_settings(spark, example, settings, expected):
    assert rows(reports.lead_time_report(spark, example, settings)) == expected


def test_location_names_are_configurable(spark, example):
    tables = ErpTables.from_folder(spark, example)
    renamed_tables = tables.replace(
        inventory_log=tables.log.replace({"RCV": "DOCK", "IQC": "QA", "IQC_P": "OK"})
    )
    settings = Settings(
        dock_location="DOCK", inspection_location="QA", passed_location="OK"
    )
    assert_same_rows(
        Scoring(renamed_tables, settings).pass_rates, Scoring(tables).pass_rates
    )


def test_loads_tables_from_catalog_or_orc(spark, example, tmp_path):
    tables = ErpTables.from_folder(spark, example)
    for name in SNAPSHOT_TABLES:
        tables[name].createOrReplaceGlobalTempView(name)
        tables[name].write.orc(str(tmp_path / f"{name}.orc"))
    for source in (
        ErpTables.from_catalog(spark, "global_temp"),
        ErpTables.from_folder(spark, str(tmp_path), "orc"),
    ):
        assert rows(reports.lead_time_report(spark, source)) == [
            ("S1", "A1", 5.2),
            ("S2", "A1", 10),
        ]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, example):
    tables = ErpTables.from_folder(spark, example)
    invalid = tables.replace(
        po_lines=tables.lines.drop("d_type").withColumn(
            "price", col("price").cast("double")
        )
    )
    with pytest.raises(
        SchemaError,
        match=r"po_lines: d_type is missing; price is double, expected decimal\(20,6\)",
    ):
        reports.price_report(spark, invalid)


def test_casts_numeric_widths_and_timestamp_ntz_to_expected_schema(spark, example):
    log_df = ErpTables.from_folder(spark, example).log
    raw_df = log_df.withColumns(
        {
            "tran_type": col("tran_type").cast("long"),
            "qty": col("qty").cast("decimal(12,2)"),
            "posted_at": lit("2024-02-01 00:00:00").cast("timestamp_ntz"),
            "extract_id": lit(7),
        }
    )
    converted_df = ErpTables.from_frames(inventory_log=raw_df).log
    assert converted_df.dtypes == log_df.dtypes
    assert_same_rows(converted_df, log_df)
