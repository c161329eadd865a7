"""Monitor return rates per supplier."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from dockscore.functions.dates import utc_day
from dockscore.functions.numbers import sum_where
from dockscore.operators.selection import is_receipt
from dockscore.settings import DEFAULTS, Settings
from dockscore.streaming.runner import REPLAY, MicroBatch, Feed, StreamJob

# Without a watermark, state grows with the log, so store it on disk unless the session config overrides this.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Windows are aligned to the Unix epoch, a Thursday, so offset them to start on Monday.
_EPOCH_TO_MONDAY = "4 days"


def stream_return_rates(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
    window_weeks: int = 4,
    alert_percent: int = 5,
) -> DataFrame:
    """Aggregate supplier receipts and returns over sliding windows starting each Monday, and flag high return rates."""
    job = StreamJob(
        spark,
        "stream_return_rates",
        settings,
        output,
        feed,
        window_weeks=window_weeks,
        alert_percent=alert_percent,
    )
    windows_table = job.table("windows")
    qty = col("qty")
    entries_df = (
        job.follow(source, "inventory_log")
        .filter(is_receipt(settings) & col("xvar_supl_id").isNotNull() & (qty != 0))
        .select("entry_id", "posted_at", col("xvar_supl_id").alias("supl_id"), qty)
        .dropDuplicates(["entry_id"])
    )
    window = F.window("posted_at", f"{window_weeks} weeks", "1 week", _EPOCH_TO_MONDAY)
    metrics_df = entries_df.groupBy("supl_id", window.alias("window_start")).agg(
        count_if(qty > 0).alias("receipts"),
        sum_where(qty > 0, qty).alias("received_qty"),
        count_if(qty < 0).alias("return_count"),
        sum_where(qty < 0, -qty).alias("returned_qty"),
    )
    flagged_df = metrics_df.withColumns(
        {
            "window_start": utc_day(unix_micros("window_start.start")),
            "alert": col("returned_qty") * 100 > col("received_qty") * alert_percent,
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(
            windows_table, batch.rows, batch.rows.select("supl_id", "window_start")
        )

    with _use_rocksdb_state_store(spark):
        job.run(flagged_df, process_batch, output_mode="update")
    return windows_table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_options = [
        option for option in STATE_STORE_OPTIONS if spark.conf.get(option, None) is None
    ]
    for option in unset_options:
        spark.conf.set(option, STATE_STORE_OPTIONS[option])
    try:
        yield
    finally:
        for option in unset_options:
            spark.conf.unset(option)
