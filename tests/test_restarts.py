"""Tests for failure recovery and idempotent reruns of the jobs that write tables."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from dockscore import ErpTables, Settings, StoredTable
from dockscore.plans.delivery.fulfilment import order_fulfilment, overdue_order_aging
from dockscore.plans.inspection.outcomes import lot_failure_control_chart, lot_outcomes
from dockscore.plans.loading.feeds import po_lines_merge, scorecard_from_feeds
from dockscore.plans.scorecard import publishing
from dockscore.plans.scorecard.history import scorecard_monthly_backfill
from dockscore.sources.schemas import SchemaError
from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.hostile import generate_adversarial_tables
from tests.interruptions import stopped_before_publishing
from tests.ledger import LedgerBuilder


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_batch_run_skips_completed_tables_on_restart(spark, hostile, output):
    with stopped_before_publishing("supplier_pass_rates"):
        publishing.scorecard_batch_run(spark, hostile, output=output)
    assert not StoredTable(spark, f"{output}/supplier_pass_rates").exists
    assert not StoredTable(spark, f"{output}/scorecard_full").exists

    assert_matches_sql(
        publishing.scorecard_batch_run(spark, hostile, output=output),
        "scorecard_batch_run",
        hostile,
    )
    tables = {
        name: StoredTable(spark, f"{output}/{name}") for name in publishing.RUN_TABLES
    }
    assert {(table.version, table.note["as_of"]) for table in tables.values()} == {
        (1, "2024-04-01T00:00:00+00:00")
    }
    for name in set(tables) - {"lead_time_report", "quality_report"}:
        assert_matches_sql(tables[name].read(), name, hostile)

    publishing.scorecard_batch_run(
        spark, hostile, Settings(as_of=datetime(2024, 4, 8)), output
    )
    assert {StoredTable(spark, f"{output}/{name}").version for name in tables} == {2}


def test_batch_run_recomputes_when_input_changes(spark, tmp_path, output):
    def run_and_count_receipts(source, **options):
        summary_df = publishing.scorecard_batch_run(
            spark, source, output=output, **options
        )
        return summary_df.filter("table_name = 'po_receipt_track'").first().row_count

    ledger = LedgerBuilder()
    ledger.scored()
    source_dir = ledger.write(tmp_path / "source")
    assert run_and_count_receipts(source_dir) == 1
    ledger.scored()
    assert run_and_count_receipts(ledger.write(tmp_path / "source")) == 2

    tables = ErpTables.from_folder(spark, source_dir)
    assert (
        run_and_count_receipts(
            tables.replace(inventory_log=tables.log.limit(0)), run_id="monday"
        )
        == 0
    )
    assert run_and_count_receipts(tables, run_id="monday") == 0
    assert {
        StoredTable(spark, f"{output}/{name}").version for name in publishing.RUN_TABLES
    } == {3}


def test_batch_run_fails_before_writing_on_schema_mismatch(
    spark, hostile, tmp_path, output
):
    tables = ErpTables.from_folder(spark, hostile)
    invalid_tables = tables.replace(
        inventory_log=tables.log.withColumn("qty", col("qty").cast("string"))
    )
    with pytest.raises(SchemaError, match="qty is string"):
        publishing.scorecard_batch_run(spark, invalid_tables, output=output)
    assert not any(tmp_path.iterdir())


def test_batch_run_can_fail_on_undefined_scores(spark, hostile, tmp_path, output):
    with pytest.raises(
        publishing.UnreasonableScores, match=r"^price_missing: \d+ pairs$"
    ):
        publishing.scorecard_batch_run(
            spark, hostile, output=output, fail_on=("price_missing",)
        )
    with pytest.raises(ValueError, match="unknown findings"):
        publishing.scorecard_batch_run(
            spark, hostile, output=output, fail_on=("price_mising",)
        )
    assert not any(tmp_path.iterdir())


def test_scorecard_refresh_is_atomic_and_idempotent(spark, hostile, output):
    def open_scorecard_table():
        return StoredTable(spark, f"{output}/current_scorecard")

    expected = run_sql("scorecard_refresh_merge", hostile)
    with stopped_before_publishing("current_scorecard", version=2):
        publishing.scorecard_refresh_merge(spark, hostile, output=output)
    old_scorecard_df = (
        spark.createDataFrame(expected)
        .filter("merge_action != 'insert'")
        .drop("merge_action", "new_total")
    )
    assert_same_rows(
        open_scorecard_table().read().select("item_id", "supl_id", "total_score"),
        old_scorecard_df,
    )

    for _ in range(2):
        assert_same_rows(
            publishing.scorecard_refresh_merge(spark, hostile, output=output), expected
        )
        assert_matches_sql(open_scorecard_table().read(), "scorecard_full", hostile)
        assert open_scorecard_table().version == 2


def test_scorecards_are_read_by_family_and_overwritten_on_rerun(spark, hostile, output):
    scorecards_df = publishing.scorecard_all_families(spark, hostile, output=output)
    assert_matches_sql(
        publishing.read_family_scorecards(spark, output, "APPLE").drop("family"),
        "scorecard_full",
        hostile,
    )
    for family, row_count in scorecards_df.groupBy("family").count().collect():
        assert (
            publishing.read_family_scorecards(spark, output, family).count()
            == row_count
        )

    tables = ErpTables.from_folder(spark, hostile)
    single_family_tables = tables.replace(
        item_master=tables.items.withColumn("xdesc", lit("PEAR"))
    )
    publishing.scorecard_all_families(spark, single_family_tables, output=output)
    assert publishing.read_family_scorecards(spark, output, "APPLE").isEmpty()
    assert (
        publishing.read_family_scorecards(spark, output, "PEAR").count()
        == scorecards_df.count()
    )


def test_backfill_resumes_missing_months_and_reruns_single_month(
    spark, hostile, output
):
    def get_history_files():
        return set(
            StoredTable(spark, f"{output}/scorecard_history").read().inputFiles()
        )

    with stopped_before_publishing("scorecard_history", version=2):
        scorecard_monthly_backfill(spark, hostile, output=output)
    partial_run_files = get_history_files()
    assert_matches_sql(
        scorecard_monthly_backfill(spark, hostile, output=output),
        "scorecard_monthly_backfill",
        hostile,
    )
    full_run_files = get_history_files()
    assert partial_run_files < full_run_files

    rerun_df = scorecard_monthly_backfill(
        spark, hostile, output=output, rerun=(date(2024, 2, 1),)
    )
    assert_matches_sql(rerun_df, "scorecard_monthly_backfill", hostile)
    assert {
        file.split("/")[-2]
        for file in full_run_files ^ get_history_files()
        if "/data/" in file
    } == {"as_of=2024-02-01"}
    with pytest.raises(ValueError, match="other settings"):
        scorecard_monthly_backfill(spark, hostile, Settings(family="PEAR"), output)


def test_line_merge_handles_out_of_order_and_replayed_batches(
    spark, hostile, tmp_path, output
):
    tables = generate_adversarial_tables(seed=1)
    feed = Random(5).sample(tables["po_line_changes"], len(tables["po_line_changes"]))
    with stopped_before_publishing("po_lines", version=2):
        po_lines_merge(spark, hostile, output)
    assert StoredTable(spark, f"{output}/po_lines").read().count() == len(
        tables["po_lines"]
    )

    for batch_id, changes in enumerate([feed[::3], feed[1::3], feed[::3], feed[2::3]]):
        source = write_tables(
            tmp_path / str(batch_id),
            po_lines=tables["po_lines"],
            po_line_changes=changes,
        )
        merged_df = po_lines_merge(spark, source, output)
    assert_matches_sql(merged_df, "po_lines_merge", hostile)
    assert StoredTable(spark, f"{output}/po_lines").version == 4


def test_daily_run_publishes_only_after_both_feeds(spark, hostile, output):
    for table, version in (
        ("inventory_log", 2),
        ("po_lines", 2),
        ("daily_scorecard", 1),
    ):
        with stopped_before_publishing(table, version):
            scorecard_from_feeds(spark, hostile, output=output)
        assert not StoredTable(spark, f"{output}/daily_scorecard").exists
    assert_matches_sql(
        scorecard_from_feeds(spark, hostile, output=output),
        "scorecard_from_feeds",
        hostile,
    )
    assert StoredTable(spark, f"{output}/inventory_log").read().count() == len(
        run_sql("log_with_exports", hostile)
    )


def test_downstream_jobs_read_stored_history_tables(spark, hostile, empty, output):
    order_fulfilment(spark, hostile, output=output)
    lot_outcomes(spark, hostile, output=output)
    for job in (overdue_order_aging, lot_failure_control_chart):
        assert_matches_sql(job(spark, empty, history=output), job.__name__, hostile)
        job(
            spark,
            empty,
            Settings(as_of=datetime(2024, 5, 1), family=None),
            history=output,
        )
        with pytest.raises(ValueError, match="other settings: order_prefixes"):
            job(spark, empty, Settings(order_prefixes=("SLV",)), history=output)
