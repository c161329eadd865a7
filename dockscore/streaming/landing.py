"""Streaming ingestion of the transaction log into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from dockscore.functions.dates import parse_business_date, month_start, utc_day
from dockscore.functions.numbers import zero_if_null
from dockscore.operators.joins import union_by_name
from dockscore.settings import DEFAULTS, Settings
from dockscore.streaming.runner import REPLAY, MicroBatch, Feed, StreamJob


def stream_log_landing(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Ingest each log entry exactly once into a table partitioned by month, quarantining those without a valid date.

    Returns control totals per month and transaction type. Quarantined entries have a null month.
    """
    job = StreamJob(spark, "stream_log_landing", settings, output, feed)
    landing_table = job.table("landed", partition_by="tran_month", order_by="entry_id")
    quarantine_table = job.table("quarantine", order_by="entry_id")
    business_date = parse_business_date("tran_date")
    has_date = col("is_dated")

    def process_batch(batch: MicroBatch) -> None:
        df = batch.arriving.withColumns(
            {
                "tran_month": month_start(business_date),
                "is_dated": business_date.isNotNull(),
            }
        )
        entries_df, granularity = batch.divide(df, ["is_dated"], "entry_id")
        batch.append_new_entries(
            landing_table, entries_df.filter(has_date).drop("is_dated"), granularity
        )
        batch.append_new_entries(
            quarantine_table,
            entries_df.filter(~has_date).drop("is_dated", "tran_month"),
            granularity,
        )

    job.run(job.follow(source, "inventory_log"), process_batch)
    return (
        union_by_name(landing_table.read(), quarantine_table.read())
        .groupBy("tran_month", "tran_type")
        .agg(
            count("*").alias("entries"),
            zero_if_null(F.sum("qty")).alias("total_qty"),
            count_if(business_date < utc_day(unix_micros("posted_at"))).alias(
                "backdated"
            ),
        )
    )
