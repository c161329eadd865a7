"""Streaming job tests with out-of-order input and a failure injected mid-batch."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dockscore import Settings
from dockscore.jobs import JOBS
from dockscore.sources.schemas import SchemaError
from dockscore.streaming.returns import STATE_STORE_OPTIONS
from dockscore.streaming.runner import Feed
from tests.builders import write_table, write_tables
from tests.compare import assert_matches_sql
from tests.hostile import generate_adversarial_tables
from tests.interruptions import STOP_MESSAGE, inject_publish_failure

STREAMED_TABLES = ("inventory_log", "po_line_changes")

# Stream name -> (source table, last table published by its second batch, version of that table).
STREAMS = {
    "stream_log_landing": ("inventory_log", "quarantine", 2),
    "stream_lead_time_report": ("inventory_log", "order_tallies", 2),
    "stream_quality_report": ("inventory_log", "lot_tallies", 2),
    "stream_price_report": ("po_line_changes", "lines", 3),
    "stream_return_rates": ("inventory_log", "windows", 2),
    "stream_inspection_delays": ("inventory_log", "alerts", 2),
    "stream_delivery_sessions": ("inventory_log", "deliveries", 2),
}


@pytest.fixture(scope="module")
def starts(spark, hostile, tmp_path_factory):
    """Run each stream three times: on a third of the rows, on the rest with a mid-batch failure, then to recover."""
    base_dir = tmp_path_factory.mktemp("streams")
    tables = generate_adversarial_tables(seed=1)

    def write_input_chunk(chunk_index):
        for source in STREAMED_TABLES:
            write_table(
                base_dir / source / f"{chunk_index}.parquet",
                source,
                tables[source][chunk_index::3],
            )

    def run_stream(name):
        feed = Feed(inbox=str(base_dir / STREAMS[name][0]), files_per_batch=1)
        return JOBS[name](
            spark, hostile, output=str(base_dir / "output"), feed=feed
        ).toArrow()

    def run_all_streams():
        with ThreadPoolExecutor() as pool:
            return {name: pool.submit(run_stream, name) for name in STREAMS}

    write_input_chunk(0)
    initial_runs = run_all_streams()
    write_input_chunk(1)
    write_input_chunk(2)
    with inject_publish_failure(
        {f"{name}/{table}": version for name, (_, table, version) in STREAMS.items()}
    ):
        failed_runs = run_all_streams()
    return {"first": initial_runs, "stopped": failed_runs, "resumed": run_all_streams()}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_matches_sql_on_partial_input(starts, tmp_path, name):
    tables = generate_adversarial_tables(seed=1)
    partial_input = write_tables(
        tmp_path,
        **(tables | {source: tables[source][::3] for source in STREAMED_TABLES}),
    )
    assert_matches_sql(starts["first"][name].result(), name, partial_input)


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_batch_is_applied_exactly_once(starts, hostile, name):
    assert STOP_MESSAGE in str(starts["stopped"][name].exception())
    assert_matches_sql(starts["resumed"][name].result(), name, hostile)


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, hostile, tmp_path):
    job = JOBS["stream_lead_time_report"]
    for _ in range(2):
        assert_matches_sql(
            job(spark, hostile, output=str(tmp_path)), job.__name__, hostile
        )
        assert (
            len(
                list(
                    (tmp_path / job.__name__ / "checkpoint" / "commits").glob("[0-9]*")
                )
            )
            == 3
        )
    with pytest.raises(ValueError, match="other settings"):
        job(spark, hostile, Settings(lookback_days=30), str(tmp_path))


def test_missing_input_column_raises_schema_error_on_start(spark, hostile, tmp_path):
    spark.read.parquet(f"{hostile}/inventory_log.parquet").drop("qty").write.parquet(
        str(tmp_path / "inbox")
    )
    with pytest.raises(SchemaError, match="qty is missing"):
        JOBS["stream_log_landing"](
            spark, hostile, feed=Feed(inbox=str(tmp_path / "inbox"))
        )


def test_empty_inbox_returns_initial_state_and_leaves_session_unchanged(
    spark, hostile, tmp_path
):
    prices_df = JOBS["stream_price_report"](
        spark, hostile, feed=Feed(inbox=str(tmp_path))
    )
    assert_matches_sql(prices_df.drop("price"), "price_report", hostile)
    assert all(spark.conf.get(option, None) is None for option in STATE_STORE_OPTIONS)
    assert not spark.streams.active
