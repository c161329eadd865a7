"""Alerts for dock receipts that are not moved to inspection within the deadline.

Event time is bucketed into slots the length of the deadline. A receipt is on time if and only if its lot's last move
in the same slot is at or after the receipt, or the first move in the next slot is within the deadline. Each lot
therefore needs only two timestamps per slot, which avoids a many-to-many join of receipts and moves sharing a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    unix_micros,
    when,
)

from dockscore.functions.dates import MICROS_PER_HOUR, time_slot
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.ranges import build_key_range_filter
from dockscore.operators.selection import (
    LOT_KEY,
    extract_lot_label,
    is_dock_receipt,
    is_inspection_move,
    has_lot_key,
)
from dockscore.settings import DEFAULTS, Settings
from dockscore.streaming.runner import REPLAY, MicroBatch, Feed, StreamJob

ALERT_COLUMNS = ["entry_id", "item_id", "lot_label", "supl_id", "qty", "posted_at"]


def stream_inspection_delays(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
    deadline_hours: int = 72,
) -> DataFrame:
    """Alert on receipts with no inspection move within the deadline.

    A late-arriving move that was posted within the deadline clears the alert. The ``alerts`` table has one row per
    unmatched receipt. Its ``is_raised`` flag is set once the log's latest posting time passes the receipt's deadline.
    """
    job = StreamJob(
        spark,
        "stream_inspection_delays",
        settings,
        output,
        feed,
        deadline_hours=deadline_hours,
    )
    moves = job.table("move_slots", order_by="slot", fold=_aggregate_by_slot)
    alerts = job.table("alerts", order_by="slot")
    deadline = deadline_hours * MICROS_PER_HOUR
    posted_micros = unix_micros("posted_at")
    slot = col("slot")

    def process_batch(batch: MicroBatch) -> None:
        prev_max_event_time = lit(alerts.note.get("clock")).cast("long")
        observation = Observation()
        input_df = batch.arriving.observe(
            observation,
            greatest(F.max(posted_micros), prev_max_event_time).alias("clock"),
        )
        events_df, granularity = batch.divide(
            input_df.filter("is_receipt OR is_move"), ["is_receipt", "is_move"], "slot"
        )
        max_event_time = observation.get["clock"]
        new_moves_df = events_df.filter("is_move")
        batch.append(moves, _build_move_slots(new_moves_df))
        is_overdue = posted_micros + deadline < max_event_time
        pending_df = events_df.filter("is_receipt").select(*ALERT_COLUMNS, slot)
        stale_keys_df = None
        if alerts.exists:
            # No stored alert is later than the previous max event time, so lookups and deletes can skip later slots.
            last_slot = time_slot(prev_max_event_time, deadline)
            # An alert can change only if its lot has a new move in the same or next slot, or its deadline just passed.
            move_keys_df = _build_move_slots(
                new_moves_df.filter(slot <= last_slot + 1)
            ).select(*LOT_KEY, slot)
            overdue_df = alerts.read(slot >= last_slot - 1).filter(
                ~col("is_raised") & is_overdue
            )
            affected_df = batch.keep(
                union_by_name(
                    alerts.look_up(move_keys_df, granularity), overdue_df
                ).drop("is_raised")
            )
            pending_df = union_by_name(pending_df, affected_df)
            stale_keys_df = (
                pending_df.filter((slot <= last_slot) | slot.isNull())
                .select("entry_id", slot)
                .distinct()
            )
        unmatched_df = _find_overdue_receipts(
            pending_df.distinct(),
            moves.read(build_key_range_filter(pending_df, "slot", granularity)),
            deadline,
        )
        batch.upsert(
            alerts,
            unmatched_df.withColumn("is_raised", is_overdue),
            stale_keys_df,
            clock=max_event_time,
        )

    job.run(
        _extract_dock_events(job.follow(source, "inventory_log"), settings, deadline),
        process_batch,
    )
    return alerts.read().filter("is_raised").select(*ALERT_COLUMNS)


def _extract_dock_events(
    log_df: DataFrame, settings: Settings, deadline: int
) -> DataFrame:
    """Extract receipt and inspection move details. Other entries are retained only to advance the max event time."""
    is_eligible = has_lot_key(settings) & (col("qty") > 0)
    is_receipt = is_eligible & is_dock_receipt(settings)
    is_move = is_eligible & is_inspection_move(settings)
    return log_df.select(
        "posted_at",
        time_slot(unix_micros("posted_at"), deadline).alias("slot"),
        is_receipt.alias("is_receipt"),
        is_move.alias("is_move"),
        when(is_receipt | is_move, col("item_id")).alias("item_id"),
        when(is_receipt | is_move, extract_lot_label(settings)).alias("lot_label"),
        when(is_receipt, col("entry_id")).alias("entry_id"),
        when(is_receipt, col("xvar_supl_id")).alias("supl_id"),
        when(is_receipt, col("qty")).alias("qty"),
    )


def _aggregate_by_slot(times: DataFrame) -> DataFrame:
    return times.groupBy(*LOT_KEY, "slot").agg(
        F.max("last_move").alias("last_move"), F.min("next_move").alias("next_move")
    )


def _build_move_slots(moves_df: DataFrame) -> DataFrame:
    """Compute ``last_move`` (latest in the slot) and ``next_move`` (earliest in the next slot) per lot and slot."""
    posted_micros = unix_micros("posted_at")
    slot_offset = col("ahead")
    move_times_df = moves_df.withColumn("ahead", explode(lit([0, 1]))).select(
        *LOT_KEY,
        (col("slot") - slot_offset).alias("slot"),
        when(slot_offset == 0, posted_micros).alias("last_move"),
        when(slot_offset == 1, posted_micros).alias("next_move"),
    )
    return _aggregate_by_slot(move_times_df)


def _find_overdue_receipts(
    receipts_df: DataFrame, move_slots_df: DataFrame, deadline: int
) -> DataFrame:
    posted_micros = unix_micros("posted_at")
    is_on_time = (col("last_move") >= posted_micros) | (
        col("next_move") <= posted_micros + deadline
    )
    joined_df = join_lookup(
        receipts_df, _aggregate_by_slot(move_slots_df), [*LOT_KEY, "slot"], "left"
    )
    return joined_df.filter(~coalesce(is_on_time, lit(False))).select(
        *receipts_df.columns
    )
