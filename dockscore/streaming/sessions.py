"""Sessionize each supplier's receipts into dock deliveries.

Receipts are bucketed into time slots as wide as the session gap, so all of a supplier's receipts in a slot belong to
one delivery. Only the slots are sorted per supplier, so the window partition size is bounded by the time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from dockscore.functions.dates import MICROS_PER_MINUTE, time_slot
from dockscore.functions.numbers import QUANTITY_SUM_TYPE
from dockscore.operators.joins import join_lookup, semi_join, union_by_name
from dockscore.operators.ranges import any_of, compute_key_ranges
from dockscore.operators.selection import is_receipt
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.stored import StoredTable
from dockscore.streaming.runner import REPLAY, MicroBatch, Feed, StreamJob


def stream_delivery_sessions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of deliveries: sessions of a supplier's consecutive receipts posted at most ``gap_minutes`` apart.

    Each micro-batch recomputes only the deliveries that overlap or adjoin its time slots. A late entry may merge them.
    """
    job = StreamJob(
        spark,
        "stream_delivery_sessions",
        settings,
        output,
        feed,
        gap_minutes=gap_minutes,
    )
    arrivals = job.table("arrivals", order_by="slot")
    deliveries = job.table("deliveries", order_by="started_at")
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(batch: MicroBatch) -> None:
        batch.append_new_entries(arrivals, batch.rows)
        slots = batch.rows.select("supl_id", "slot")
        superseded_keys = None
        if deliveries.exists:
            adjacent_deliveries = batch.keep(
                _filter_adjacent_deliveries(deliveries, slots, gap_micros)
            )
            slots = union_by_name(
                slots,
                _explode_slots(adjacent_deliveries, gap_micros).select(*slots.columns),
            )
            superseded_keys = adjacent_deliveries.select(
                "supl_id", "started_at", "ended_at"
            )
        batch.upsert(
            deliveries,
            sessionize_receipts(batch.keep(arrivals.look_up(slots)), gap_micros),
            superseded_keys,
        )

    receipts = (
        job.follow(source, "inventory_log")
        .filter(
            is_receipt(settings) & (col("qty") > 0) & col("xvar_supl_id").isNotNull()
        )
        .select(
            "entry_id",
            "xvar_supl_id",
            "xvar_po_id",
            "qty",
            unix_micros("posted_at").alias("micros"),
        )
        .withColumnRenamed("xvar_supl_id", "supl_id")
        .withColumn("slot", time_slot(col("micros"), gap_micros))
    )
    job.run(receipts, process_batch)
    return deliveries.read()


def sessionize_receipts(receipts: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate receipts into one row per delivery. Requires ``micros`` (event time) and ``slot`` columns."""
    micros = col("micros")
    first = col("first")
    last = col("last")
    slots = receipts.groupBy("supl_id", "slot").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    supplier_window = Window.partitionBy("supl_id").orderBy("slot")
    session_start = when(
        first - lag(last).over(supplier_window) <= gap_micros, None
    ).otherwise(first)
    slot_sessions = slots.withColumn("opening", session_start).select(
        "supl_id",
        "slot",
        timestamp_micros(F.max("opening").over(supplier_window)).alias("started_at"),
    )
    return (
        join_lookup(receipts, slot_sessions, ["supl_id", "slot"])
        .groupBy("supl_id", "started_at")
        .agg(
            timestamp_micros(F.max(micros)).alias("ended_at"),
            count("*").alias("receipts"),
            F.sum("qty").cast(QUANTITY_SUM_TYPE).alias("received_qty"),
            count_distinct("xvar_po_id").alias("order_count"),
        )
    )


def _explode_slots(
    deliveries: DataFrame, gap_micros: int, margin: int = 0
) -> DataFrame:
    """Explode each delivery into one row per ``slot`` it spans, plus ``margin`` slots on either side."""
    first_slot, last_slot = (
        time_slot(unix_micros(column), gap_micros)
        for column in ("started_at", "ended_at")
    )
    return deliveries.withColumn(
        "slot", explode(sequence(first_slot - margin, last_slot + margin))
    )


def _filter_adjacent_deliveries(
    deliveries: StoredTable, slots: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the deliveries that overlap or are adjacent to any of ``slots`` for the same supplier."""
    overlap_filter = any_of(
        (col("ended_at") >= timestamp_micros(lit((low - 1) * gap_micros)))
        & (col("started_at") < timestamp_micros(lit((high + 2) * gap_micros)))
        for low, high in compute_key_ranges(slots, "slot")
    )
    return (
        semi_join(
            _explode_slots(deliveries.read(overlap_filter), gap_micros, margin=1),
            slots.distinct(),
        )
        .drop("slot")
        .distinct()
    )
