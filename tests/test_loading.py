"""Tests for loading text exports and validating source tables."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, size

from dockscore import ErpTables, StoredTable
from dockscore.operators import validation
from dockscore.plans.loading.feeds import log_export_load
from dockscore.plans.loading.validation import (
    read_clean_tables,
    read_quarantine,
    source_validation,
)
from dockscore.settings import DEFAULTS
from dockscore.sources.exports import HEADER_LINE
from dockscore.sources.schemas import INVENTORY_LOG
from dockscore.sources.tables import SNAPSHOT_TABLES
from tests.builders import make_entry, make_header, make_item, make_line, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan, records
from tests.traffic import traffic


def make_export_line(**fields):
    values = {"entry_id": "1", "posted_at": "2024-04-07 02:30:00"} | fields
    return ",".join(values.get(name, "") for name in INVENTORY_LOG.names)


# Synthetic, deliberately malformed lines, mapped to their expected rejection reasons.
REJECTION_CASES = {
    "-- export restarted --": "wrong_field_count",
    make_export_line() + ",": "wrong_field_count",
    make_export_line()[:-1]: "wrong_field_count",
    make_export_line(lot_comment='"cut off'): "bad_quoting",
    make_export_line(lot_comment='5" disc'): "bad_quoting",
    make_export_line(xvar_po_rev='"a" '): "bad_quoting",
    make_export_line() + ',"': "bad_quoting",
    **{
        make_export_line(entry_id=text): "bad_entry_id"
        for text in ("", " 1", "+1", "1.0", "١", "9223372036854775808")
    },
    **{
        make_export_line(tran_type=text): "bad_tran_type"
        for text in ("x", "12 ", "2147483648")
    },
    **{
        make_export_line(qty=text): "bad_qty"
        for text in ('"1,5"', "1.", ".5", "1.123456", "1e3", "10000000000000")
    },
    **{
        make_export_line(posted_at=text): "bad_posted_at"
        for text in (
            "",
            "2024-04-02",
            "2023-02-29 10:00:00",
            "2024-04-02 24:00:00",
            "2024-04-02 23:59:60",
        )
    },
}


def test_export_load_parses_strictly_and_is_idempotent(spark, tmp_path):
    long_comment = '"' + 'a,""' * 20_000 + '"'
    min_qty = "-9999999999999.99999"
    valid_lines = [
        make_export_line(qty="5", item_id=" A "),
        make_export_line(entry_id='"001"', qty="5.00000", item_id='" A "', job_id='""'),
        make_export_line(
            entry_id="-2", tran_type="-0", lot_comment=long_comment, xvar_po_rev="1\r"
        ),
        make_export_line(
            entry_id="-2", tran_date="TBD", qty=min_qty, lot_comment='""""'
        ),
    ]
    exports_dir = tmp_path / "exports"
    output = str(tmp_path / "output")
    exports_dir.mkdir()
    (exports_dir / "monday.csv").write_bytes(
        "\n".join([HEADER_LINE, *valid_lines, "", *REJECTION_CASES]).encode()
    )
    (exports_dir / "tuesday.csv").write_bytes(
        "\n".join([HEADER_LINE, *valid_lines, ""]).encode()
    )
    source = write_tables(
        tmp_path / "source",
        inventory_log=[make_entry(12, "20240101", "A", 1, entry_id=1)] * 2,
    )

    for _ in range(2):
        loaded_rows = records(
            log_export_load(spark, source, output, str(exports_dir)).orderBy(
                "entry_id", "qty"
            )
        )
        assert {row.pop("posted_at") for row in loaded_rows} == {
            datetime(2024, 4, 7, 2, 30)
        }
        assert [
            {name: value for name, value in row.items() if value is not None}
            for row in loaded_rows
        ] == [
            {
                "entry_id": -2,
                "tran_type": 0,
                "lot_comment": 'a,"' * 20_000,
                "xvar_po_rev": "1\r",
                "is_new": True,
            },
            {
                "entry_id": -2,
                "tran_date": "TBD",
                "qty": Decimal(min_qty),
                "lot_comment": '"',
                "is_new": True,
            },
            {"entry_id": 1, "item_id": " A ", "qty": 5, "is_new": False},
        ]
        rejected_rows = (
            StoredTable(spark, f"{output}/rejected_lines")
            .read()
            .select("raw_line", "reason")
            .collect()
        )
        assert sorted(rejected_rows) == sorted(REJECTION_CASES.items())
        stored_df = StoredTable(spark, f"{output}/inventory_log").read()
        assert sorted(row.entry_id for row in stored_df.collect()) == [-2, -2, 1, 1]


def test_embedded_newline_does_not_split_raw_line(spark, tmp_path):
    lines = [
        {
            "line_id": 1,
            "file_name": "a.csv",
            "raw_line": make_export_line(lot_comment='"two\nlines"'),
        }
    ]
    loaded_df = log_export_load(spark, write_tables(tmp_path, log_export_lines=lines))
    assert [row.lot_comment for row in loaded_df.collect()] == ["two\nlines"]


def test_export_load_is_independent_of_file_name_and_line_position(spark, tmp_path):
    raw_lines = [
        "\ufeff" + make_export_line(entry_id="1"),
        "\ufeff" + make_export_line(entry_id="2"),
        make_export_line(entry_id="3"),
    ]
    lines = [
        {"line_id": i, "file_name": "库存" * 100 + "/..", "raw_line": text}
        for i, text in enumerate(raw_lines)
    ]
    loaded_df = log_export_load(
        spark, write_tables(tmp_path, log_export_lines=lines), str(tmp_path / "output")
    )
    assert [row.entry_id for row in loaded_df.collect()] == [3]
    rejected_df = StoredTable(spark, f"{tmp_path}/output/rejected_lines").read()
    assert sorted(row.raw_line for row in rejected_df.collect()) == raw_lines[:2]


def test_clean_and_quarantined_rows_reconcile_with_input(spark, hostile, tmp_path):
    source_validation(spark, hostile, output=str(tmp_path))
    source_tables = ErpTables.from_folder(spark, hostile)
    clean_tables = read_clean_tables(spark, str(tmp_path))
    for name in SNAPSHOT_TABLES:
        quarantine_df = read_quarantine(spark, str(tmp_path), name)
        assert quarantine_df.agg(F.min(size("broken_rules"))).first()[0] >= 1
        assert_same_rows(
            clean_tables[name].unionByName(quarantine_df.drop("broken_rules")),
            source_tables[name],
        )
    assert (
        clean_tables.log.count()
        == clean_tables.log.select("entry_id").distinct().count()
    )


def test_validation_keeps_one_of_many_duplicates(spark, tmp_path):
    log = [make_entry(12, "20240101", "A", 1)] * 25_001 + [
        make_entry(12, "TBD", None, None)
    ] * 2
    source = write_tables(
        tmp_path / "source", inventory_log=log, item_master=[make_item("A")]
    )
    output = str(tmp_path / "output")
    assert_matches_sql(
        source_validation(spark, source, output=output), "source_validation", source
    )
    assert read_clean_tables(spark, output).log.count() == 1
    rule_counts_df = (
        read_quarantine(spark, output, "inventory_log")
        .groupBy(concat_ws(" ", "broken_rules"))
        .count()
    )
    assert dict(rule_counts_df.collect()) == {
        "repeated": 25_000,
        "bad_date unknown_item no_quantity": 1,
        "bad_date unknown_item no_quantity repeated": 1,
    }


def test_no_task_buffers_an_entire_log_partition(spark, tmp_path):
    source = write_tables(
        tmp_path,
        inventory_log=[make_entry(12, "20240101", "A", 1)],
        item_master=[make_item("A")],
    )
    tables = ErpTables.from_folder(spark, source)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    single_partition_df = spark.range(0, 2_000_000, 1, 1).select(
        (col("id") % 1_999_000).alias("entry_id")
    )
    log_df = single_partition_df.crossJoin(broadcast(tables.log.drop("entry_id")))
    original_value = spark.conf.get(conf_key)
    with traffic(spark) as metrics:
        violations = (
            source_validation(spark, tables.replace(inventory_log=log_df))
            .filter("bad_rows > 0")
            .collect()
        )
    assert violations == [("inventory_log", "repeated", 1000, 2_000_000)]
    assert (
        0 < metrics["task_bytes"] < 250e6 and spark.conf.get(conf_key) == original_value
    )


def test_header_keys_are_not_broadcast(spark, tmp_path, monkeypatch):
    rows = {
        "po_headers": [make_header("PMS1", "S", "20240101")],
        "po_lines": [make_line("PMS1", "A"), make_line("PMS2", "A")],
    }
    tables = ErpTables.from_folder(
        spark, write_tables(tmp_path, item_master=[make_item("A")], **rows)
    )
    materialized_dfs = []
    monkeypatch.setattr(
        validation, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    result = validation.check_lines(
        tables.lines, tables.headers, tables.items, DEFAULTS
    )
    assert dict(result.rows.select("poh_id", "broken_rules").collect()) == {
        "PMS1": [],
        "PMS2": ["no_header"],
    }
    assert materialized_dfs and all(
        "Broadcast" not in get_final_plan(df) for df in materialized_dfs
    )
