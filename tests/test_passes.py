"""Tests for scan counts and edge-case rows in the streaming jobs and the daily run. All data is synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from dockscore import Scoring, StoredTable
from dockscore.plans.loading.feeds import scorecard_from_feeds
from dockscore.sources.schemas import INVENTORY_LOG
from dockscore.streaming.delays import stream_inspection_delays
from dockscore.streaming.landing import stream_log_landing
from dockscore.streaming.runner import Feed
from tests.builders import (
    make_pass_move,
    make_entry,
    make_header,
    make_inspection_move,
    make_item,
    make_line,
    make_receipt,
    write_table,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.traffic import count_rows_read


def run_stream(spark, job, base_dir, *batches):
    """Write each batch of log entries to the inbox, running the job after each one, and return the last result."""
    for batch_id, rows in enumerate(batches):
        write_table(base_dir / "inbox" / f"{batch_id}.parquet", "inventory_log", rows)
        result = job(
            spark,
            str(base_dir),
            output=str(base_dir),
            feed=Feed(inbox=str(base_dir / "inbox")),
        )
    return result


def with_posted_hour(hour, row):
    """Return the entry with `posted_at` set `hour` hours after the start of a 72-hour bucket, or null if `hour` is None."""
    return row | {
        "posted_at": (
            None
            if hour is None
            else datetime(2024, 2, 2, tzinfo=UTC) + timedelta(hours=hour)
        )
    }


def make_receipt_at(hour, lot, **overrides):
    return with_posted_hour(
        hour, make_receipt("20240202", "A", 1, lot, None, "PO1", **overrides)
    )


def make_move_at(hour, lot):
    return with_posted_hour(hour, make_inspection_move("20240202", "A", 1, lot))


def test_landing_does_not_scan_dated_entries_for_quarantine(spark, tmp_path):
    batches = [
        [make_entry(12, "20240201" if i else "never", "A", 1) for i in range(1000)]
        for _ in range(2)
    ]
    # Each batch is scanned twice, and the second needs two extra scans to look up its IDs.
    assert (
        2000
        <= count_rows_read(
            spark, lambda: run_stream(spark, stream_log_landing, tmp_path, *batches)
        )
        < 6100
    )


def test_landing_deduplicates_ids_per_table_across_sparse_batches(spark, tmp_path):
    dated = make_entry(12, "20240131", "A", 2)
    undated = make_entry(None, None, None, None)
    without_id = make_entry(24, "20240301", "A", 5, entry_id=None)
    invalid_date_copy = dated | {"tran_date": "20240231"}
    batches = (
        [undated, undated],
        [],
        [dated, dated, without_id, without_id],
        [invalid_date_copy, undated, dated, without_id],
    )
    assert set(run_stream(spark, stream_log_landing, tmp_path, *batches).collect()) == {
        (date(2024, 1, 1), 12, 1, 2, 1),
        (date(2024, 3, 1), 24, 2, 10, 0),
        (None, 12, 1, 2, 0),
        (None, None, 1, 0, 0),
    }
    for table_name, extra_columns in (("landed", ["tran_month"]), ("quarantine", [])):
        table = StoredTable(spark, f"{tmp_path}/stream_log_landing/{table_name}")
        assert table.read().columns == INVENTORY_LOG.names + extra_columns


def test_delay_stream_does_not_rescan_entries_that_only_advance_event_time(
    spark, tmp_path
):
    def make_batch(hour):
        unrelated_entries = [
            with_posted_hour(hour + 80, make_entry(30, "20240202", "A", 1))
            for _ in range(1000)
        ]
        return [
            make_receipt_at(hour, "RCV1"),
            make_receipt_at(hour, "RCV2"),
            make_move_at(hour, "RCV2"),
            *unrelated_entries,
        ]

    def run():
        assert (
            run_stream(
                spark,
                stream_inspection_delays,
                tmp_path,
                make_batch(0),
                make_batch(200),
            ).count()
            == 2
        )

    assert 2000 <= count_rows_read(spark, run) < 2100
    assert spark.read.parquet(
        f"{tmp_path}/stream_inspection_delays/alerts/stale"
    ).isEmpty()


def test_alerts_at_event_time_boundaries_are_retracted_and_never_duplicated(
    spark, tmp_path
):
    no_timestamp = make_receipt_at(None, "RCV0")
    resent = make_receipt_at(71, "RCV1")
    relabelled = make_receipt_at(71, "RCV4")
    batches = (
        [no_timestamp],
        [
            no_timestamp,
            resent,
            relabelled,
            make_receipt_at(71, "RCV2"),
            make_receipt_at(71, "RCV3"),
            make_receipt_at(-500, "RCV6"),
        ],
        [
            resent,
            resent,
            relabelled | {"lot_comment": "RCV2"},
            make_move_at(143, "RCV2"),
        ],
        [
            no_timestamp,
            make_move_at(None, "RCV0"),
            make_move_at(-428, "RCV6"),
            make_move_at(144, "RCV3"),
            make_receipt_at(100, None),
        ],
        [make_receipt_at(150, "RCV5")],
        [with_posted_hour(300, make_entry(None, None, None, None))],
    )
    alerts_df = run_stream(spark, stream_inspection_delays, tmp_path, *batches)
    assert sorted(row.lot_label for row in alerts_df.collect()) == [
        "RCV1",
        "RCV3",
        "RCV5",
    ]
    stored_df = StoredTable(spark, f"{tmp_path}/stream_inspection_delays/alerts").read()
    assert sorted(row.lot_label for row in stored_df.collect()) == [
        "RCV0",
        "RCV1",
        "RCV3",
        "RCV5",
    ]


def test_daily_scorecard_scans_stored_log_and_lines_once(spark, tmp_path):
    def make_lot_entries(item_id):
        receipt = make_receipt("20240219", item_id, 100, "RCV1", "S", "PMS1")
        return [
            receipt,
            make_inspection_move("20240219", item_id, 100, "RCV1"),
            make_pass_move("20240220", item_id, 90, "RCV1"),
        ]

    log = [
        row
        for item_id in ["A", *["unscored"] * 999]
        for row in make_lot_entries(item_id)
    ]
    lines = [make_line("PMS1", "unscored" if i else "A", pod_id=i) for i in range(1000)]
    headers = [make_header("PMS1", "S", "20240201")]
    source = write_tables(
        tmp_path,
        item_master=[make_item("A")],
        po_headers=headers,
        po_lines=lines,
        inventory_log=log,
    )

    def run():
        assert (
            scorecard_from_feeds(spark, source, output=str(tmp_path / "output")).count()
            == 1
        )

    run()
    assert 4000 <= count_rows_read(spark, run) < 4100


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("tables", ["hostile", "empty"])
def test_read_once_does_not_change_scorecard(
    spark, request, set_options, tables, broadcast_limit
):
    set_options({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source = request.getfixturevalue(tables)
    assert_matches_sql(
        Scoring.open(spark, source).read_once().card, "scorecard_full", source
    )
