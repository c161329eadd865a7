"""Streaming versions of the lead-time, quality and price reports, updated incrementally per micro-batch.

They reuse the batch report operators, and after each micro-batch their ``scores`` table equals the batch report over
the rows seen so far. Each micro-batch looks up only the orders, lots or lines it references, and rescores only the
affected item-supplier pairs or items. The scoring window is fixed by the settings, and static tables are read once,
on the first run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, try_divide
from pyspark.sql.types import DecimalType

from dockscore.operators import lead_time, price, quality
from dockscore.operators.joins import semi_join, union_by_name, anti_join
from dockscore.operators.line_changes import (
    exclude_deleted_lines,
    get_newer_versions,
    with_initial_version,
)
from dockscore.operators.ranges import build_key_range_filter
from dockscore.operators.selection import (
    LINE_KEY,
    LOT_KEY,
    ITEM_SUPPLIER_KEY,
    REVISION_KEY,
    filter_eligible_headers,
    filter_eligible_lines,
    has_lot_key,
    filter_by_items,
)
from dockscore.operators.windows import ScoreWindow
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.streaming.runner import REPLAY, MicroBatch, Feed, StreamJob

# Store order scores as decimals so they can be retracted from an item-supplier sum without rounding error.
_EXACT_SCORE_TYPE = DecimalType(38, 18)
_PAIR_SUM_COLUMNS = ["score_sum", "known_scores", "scored_orders"]
_LOT_AMOUNT_COLUMNS = [
    "receipt_rows",
    *quality.MOVE_COUNT_COLUMNS,
    *quality.MOVE_SUM_COLUMNS,
]


def stream_lead_time_report(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Update lead-time scores incrementally from receipts, retracting an order's score when a return arrives."""
    scoring = Scoring.open(spark, source, settings)
    job = StreamJob(spark, "stream_lead_time_report", settings, output, feed)
    totals_table = job.table("order_totals", order_by="poh_id")
    totals = totals_table.ensure(
        lambda: filter_by_items(scoring.order_totals, scoring.items), {}
    )
    sum_columns = ["order_score", "return_rows"]
    sum_by_order = partial(
        _sum_by_key, keys=lead_time.SCORED_ORDER_KEYS, amounts=sum_columns
    )
    tallies = job.table("order_tallies", order_by="poh_id", fold=sum_by_order)
    scores = job.table("scores", order_by="item_id")

    def process_batch(batch: MicroBatch) -> None:
        deliveries = lead_time.build_daily_deliveries(
            totals.filter(build_key_range_filter(batch.rows, "poh_id")), batch.rows
        )
        new_tallies = lead_time.order_tallies(deliveries, settings.lead_standard_days)
        new_tallies = batch.keep(
            sum_by_order(
                new_tallies.withColumn(
                    "order_score", col("order_score").cast(_EXACT_SCORE_TYPE)
                )
            )
        )
        stored_tallies = batch.stored(
            tallies, new_tallies.select(*lead_time.SCORED_ORDER_KEYS)
        )
        deltas = [
            _compute_pair_deltas(
                sum_by_order(union_by_name(new_tallies, *stored_tallies)), 1
            )
        ]
        deltas += [_compute_pair_deltas(sum_by_order(df), -1) for df in stored_tallies]
        affected_pairs = new_tallies.select(*ITEM_SUPPLIER_KEY).distinct()
        sums = _sum_by_key(
            union_by_name(*deltas, *batch.stored(scores, affected_pairs)),
            ["supl_id", "item_id"],
            _PAIR_SUM_COLUMNS,
        )
        mean_score = try_divide(col("score_sum").cast("double"), "known_scores")
        batch.upsert(
            scores,
            sums.filter(col("scored_orders") > 0).withColumn(
                "lead_time_score", mean_score
            ),
            affected_pairs,
        )
        batch.append(tallies, new_tallies)

    log = job.follow(source, "inventory_log").filter(
        ScoreWindow.recent(settings).holds_entry()
    )
    job.run(lead_time.select_whole_unit_receipts(log, settings), process_batch)
    return scores.read().select(
        "supl_id", "item_id", "lead_time_score", "scored_orders"
    )


def _compute_pair_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its item-supplier sums, negated if ``sign`` is -1. Skip orders with returns."""
    score = col("order_score")
    deltas = (
        (score if sign > 0 else -score),
        score.isNotNull().cast("long") * sign,
        lit(sign).cast("long"),
    )
    return (
        lead_time.exclude_returned(orders)
        .select(*ITEM_SUPPLIER_KEY, *deltas)
        .toDF(*ITEM_SUPPLIER_KEY, *_PAIR_SUM_COLUMNS)
    )


def stream_quality_report(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Update pass rates and quality scores incrementally from receipts and moves, which may arrive out of order."""
    job = StreamJob(spark, "stream_quality_report", settings, output, feed)
    items = job.table("items").ensure(
        lambda: Scoring.open(spark, source, settings).items.select("item_id"), {}
    )
    sum_by_lot = partial(
        _sum_by_key,
        keys=[*LOT_KEY, "supl_id", "is_receipt"],
        amounts=_LOT_AMOUNT_COLUMNS,
    )
    tallies = job.table("lot_tallies", order_by="lot_label", fold=sum_by_lot)
    scores = job.table("scores", order_by="item_id")
    score_columns = [
        *ITEM_SUPPLIER_KEY,
        *quality.MOVE_SUM_COLUMNS,
        "pass_rate",
        "pass_rate_score",
    ]

    def process_batch(batch: MicroBatch) -> None:
        new_tallies = union_by_name(
            quality.lot_receipts(batch.rows, settings),
            quality.lot_moves(batch.rows, settings),
        )
        new_tallies = batch.keep(
            sum_by_lot(
                filter_by_items(new_tallies, items).withColumn(
                    "is_receipt", isnotnull("receipt_rows")
                )
            )
        )
        lot_deltas = _compute_lot_deltas(
            new_tallies, batch.stored(tallies, new_tallies.select(*LOT_KEY))
        )
        pair_deltas = batch.keep(quality.pass_rates(lot_deltas))
        affected_items = pair_deltas.select("item_id").distinct()
        totals = union_by_name(pair_deltas, *batch.stored(scores, affected_items))
        rates = quality.pass_rates(totals.withColumn("receipt_rows", lit(1)))
        batch.upsert(
            scores, quality.quality_scores(rates).select(*score_columns), affected_items
        )
        batch.append(tallies, new_tallies)

    log = job.follow(source, "inventory_log").filter(
        ScoreWindow.recent(settings).holds_entry() & has_lot_key(settings)
    )
    job.run(log.select(*quality.LOG_COLUMNS), process_batch)
    return scores.read().select(*ITEM_SUPPLIER_KEY, "pass_rate", "pass_rate_score")


def _compute_lot_deltas(
    new_tallies: DataFrame, stored_tallies: list[DataFrame]
) -> DataFrame:
    """Return each affected lot's updated state with positive weight and its previous state with negative weight.

    Quantities are exact decimals, so adding these deltas to the item-supplier totals matches a full recomputation.
    """
    extra_keys = ["sign"]
    is_receipt = col("is_receipt")
    stored_signed = [
        df.withColumn("sign", explode(lit([1, -1]))) for df in stored_tallies
    ]
    signed = union_by_name(new_tallies.withColumn("sign", lit(1)), *stored_signed)
    receipts = _sum_by_key(
        signed.filter(is_receipt), [*extra_keys, *LOT_KEY, "supl_id"], ["receipt_rows"]
    )
    moves = _sum_by_key(
        signed.filter(~is_receipt),
        [*extra_keys, *LOT_KEY],
        quality.MOVE_COUNT_COLUMNS + quality.MOVE_SUM_COLUMNS,
    )
    return quality.get_inspected_lots(receipts, moves, extra_keys).withColumn(
        "receipt_rows", col("receipt_rows") * col("sign")
    )


def stream_price_report(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Update latest prices and price scores incrementally from the order line change feed."""
    scoring = Scoring.open(spark, source, settings)
    job = StreamJob(spark, "stream_price_report", settings, output, feed)
    items = job.table("items").ensure(lambda: scoring.items.select("item_id"), {})
    headers = job.table("headers", order_by="poh_id").ensure(
        lambda: filter_eligible_headers(scoring.headers, settings).select(
            *REVISION_KEY, "supl_id", "ord_date"
        ),
        {},
    )
    lines = job.table("lines", order_by="poh_id")
    offers = job.table("offers", order_by="item_id")
    scores = job.table("scores", order_by="item_id")

    def build_offers(versions: DataFrame, order_headers: DataFrame) -> DataFrame:
        return filter_by_items(
            filter_eligible_lines(exclude_deleted_lines(versions), settings), items
        ).join(order_headers, REVISION_KEY)

    if not lines.exists:
        lines.replace(
            semi_join(
                with_initial_version(scoring.tables.lines),
                headers.select(*REVISION_KEY),
            )
        )
    if not offers.exists:
        offers.replace(build_offers(lines.read(), headers))

    def process_batch(batch: MicroBatch) -> None:
        batch_headers = headers.filter(build_key_range_filter(batch.rows, "poh_id"))
        stored_lines = batch.keep(lines.look_up(batch.rows.select(*LINE_KEY)))
        versions = batch.keep(
            get_newer_versions(
                semi_join(batch.rows, batch_headers.select(*REVISION_KEY)), stored_lines
            )
        )
        changed_keys = versions.select(*LINE_KEY)
        new_offers = batch.keep(build_offers(versions, batch_headers))
        # A change can reassign a line to another item, so rescore both items. The first batch scores all items.
        superseded_keys = semi_join(stored_lines, changed_keys).select(
            "item_id", *LINE_KEY
        )
        affected_items = (
            union_by_name(new_offers, superseded_keys).select("item_id").distinct()
        )
        items_to_score = (
            batch.keep(filter_by_items(affected_items, items))
            if scores.exists
            else items
        )
        prices = price.latest_prices(
            union_by_name(
                anti_join(offers.look_up(items_to_score), changed_keys), new_offers
            )
        )
        batch.upsert(
            scores,
            price.price_scores(batch.keep(prices)).select(
                *ITEM_SUPPLIER_KEY, "price", "price_score"
            ),
            items_to_score,
        )
        batch.upsert(offers, new_offers, superseded_keys)
        batch.upsert(lines, versions, changed_keys)

    job.run(job.follow(source, "po_line_changes"), process_batch)
    return scores.read()


def _sum_by_key(tallies: DataFrame, keys: list[str], amounts: list[str]) -> DataFrame:
    return tallies.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in amounts])
