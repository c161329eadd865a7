"""Bootstrap a scorecard by resampling orders and lots with replacement.

Each item-supplier pair stores its replicates (``replays``) in arrays. One row per replicate would make every shuffle
hundreds of times larger than the scorecard, yet compress so well that Spark would consider it small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.numbers import QUANTITY_TYPE, zero_if_null
from dockscore.functions.scores import (
    LEAD_SCORE_TYPE,
    PASS_RATE_TYPE,
    PRICE_SCORE_TYPE,
    THREE_SCORE_TOTAL_TYPE,
)
from dockscore.models import replays as arrays
from dockscore.operators import lead_time, quality, scorecard
from dockscore.operators.joins import join_lookup, semi_join, union_by_name, anti_join
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.operators.skew import (
    get_group_limit,
    salted_lookup,
    get_shuffle_partitions,
)
from dockscore.sources.scratch import materialize
from dockscore.sources.workers import ship_library

_ROWS_PER_BUCKET = 2000
_TAIL_PERCENT = 5
_REPLICATE_KEYS = ["replay"]
# Number of array elements that count as one row towards the group size limit.
_VALUES_PER_ROW = 20
# Values of the ``part`` column. Each pair has up to three rows: scorecard, orders and lots.
_CARD, _ORDERS, _LOTS = range(3)
_RESAMPLED_SCHEMA = "item_id string, supl_id string, part int, price long, total long, width int, drawn array<double>"
_TOTALS_SCHEMA = (
    "item_id string, supl_id string, total long, extremes array<long>, wins double"
)


def compute_bootstrap_totals(
    scorecard_df: DataFrame, orders: DataFrame, lots: DataFrame, replays: int, seed: int
) -> DataFrame:
    """Compute ``wins`` and ``extremes`` for each scorecard pair and each block of replicates.

    ``extremes`` holds as many of the lowest and highest replicate totals as the quantiles need, as unscaled integers.
    A null total falls back to the scorecard total. ``orders`` and ``lots`` must include the items' other suppliers,
    since they affect the standard pass rate.

    A regular item is resampled and scored in one pass, as a single block. The pairs of a large item are resampled
    across tasks, then regrouped into blocks that hold fewer replicates as the number of suppliers grows.
    """
    if replays < 1:
        raise ValueError("replays must be at least 1")
    spark = scorecard_df.sparkSession
    ship_library(spark)
    num_partitions = get_shuffle_partitions(spark)
    max_group_values = get_group_limit(spark) * _VALUES_PER_ROW
    resample_batch = partial(_resample_partition, replays=replays)
    score_batch = partial(_score_partition, tail=_tail_size(replays))
    scorecard_inputs = scorecard_df.select(
        *ITEM_SUPPLIER_KEY,
        lit(_CARD).alias("part"),
        _to_unscaled(col("price_score"), PRICE_SCORE_TYPE).cast("long").alias("price"),
        _to_unscaled(col("total_score"), THREE_SCORE_TOTAL_TYPE)
        .cast("long")
        .alias("total"),
    )
    parts = materialize(
        union_by_name(
            scorecard_inputs,
            _build_order_inputs(orders, replays, seed),
            _build_lot_inputs(lots, replays, seed),
        )
    )
    item_sizes = parts.groupBy("item_id").agg(
        F.sum(replays + zero_if_null(array_size("held"))).alias("numbers"),
        least(F.ceil(max_group_values / count("*")), lit(replays))
        .cast("int")
        .alias("width"),
    )
    large_items = materialize(
        item_sizes.filter(col("numbers") > max_group_values).drop("numbers")
    )
    num_batches = max(
        num_partitions,
        ceil(
            item_sizes.agg(zero_if_null(F.sum("numbers"))).first()[0] / max_group_values
        ),
    )
    parts_with_width = join_lookup(parts, large_items, ["item_id"], "left")
    block_width = col("width")
    regular_item_totals = (
        parts_with_width.filter(block_width.isNull())
        .withColumn("batch", pmod(xxhash64("item_id"), lit(num_batches)))
        .repartition(num_partitions, "batch")
        .groupBy("batch")
        .applyInArrow(lambda batch: score_batch(resample_batch(batch)), _TOTALS_SCHEMA)
    )
    large_item_totals = (
        parts_with_width.filter(block_width.isNotNull())
        .repartition(num_partitions, *ITEM_SUPPLIER_KEY, "part")
        .mapInArrow(
            lambda batches: (
                resampled
                for batch in batches
                for resampled in resample_batch(pa.table(batch)).to_batches()
            ),
            _RESAMPLED_SCHEMA,
        )
        .withColumn("first", explode(sequence(lit(1), lit(replays), block_width)))
        .withColumn("drawn", F.slice("drawn", col("first"), block_width))
        .groupBy("item_id", "first")
        .applyInArrow(lambda block: score_batch(block), _TOTALS_SCHEMA)
    )
    return regular_item_totals.unionByName(large_item_totals)


def _to_unscaled(value: Column, decimal_type: DecimalType) -> Column:
    return value * 10**decimal_type.scale


def _bucket_id(key: str, bucket_index: Column, seed: int) -> Column:
    return xxhash64(lit(seed), lit(key), *ITEM_SUPPLIER_KEY, bucket_index)


def _tail_size(replays: int) -> int:
    return ceil(replays * _TAIL_PERCENT / 100)


def _build_order_inputs(orders: DataFrame, replays: int, seed: int) -> DataFrame:
    def bootstrap_lead_scores(large_pair_orders: DataFrame) -> DataFrame:
        lead_scores = lead_time.lead_scores(
            resample(large_pair_orders, "poh_id", ["order_score"], replays, seed),
            _REPLICATE_KEYS,
        )
        return scorecard.select_lead_time_component(
            lead_scores, _REPLICATE_KEYS
        ).withColumn("value", _to_unscaled(col("lead_time_score"), LEAD_SCORE_TYPE))

    parts = _build_resampling_inputs(
        orders,
        "poh_id",
        ["order_score"],
        lambda order: [order["order_score"]],
        lit(False),
        bootstrap_lead_scores,
        seed,
    )
    return parts.withColumn("part", lit(_ORDERS))


def _build_lot_inputs(lots: DataFrame, replays: int, seed: int) -> DataFrame:
    value_columns = ["receipt_rows", *quality.MOVE_SUM_COLUMNS]

    def bootstrap_pass_rates(large_pair_lots: DataFrame) -> DataFrame:
        pass_rates = quality.pass_rates(
            resample(large_pair_lots, "lot_label", value_columns, replays, seed),
            _REPLICATE_KEYS,
        )
        return pass_rates.withColumn(
            "value", _to_unscaled(col("pass_rate"), PASS_RATE_TYPE)
        )

    def get_weighted_quantities(lot: Column) -> list[Column]:
        return [
            _to_unscaled(lot[name], QUANTITY_TYPE).cast("double") * lot["receipt_rows"]
            for name in quality.MOVE_SUM_COLUMNS
        ]

    max_quantity = F.max(
        greatest(*map(F.abs, quality.MOVE_SUM_COLUMNS)).cast("double")
        * col("receipt_rows")
    )
    may_overflow = max_quantity * count("*") > arrays.MAX_QUANTITY
    return _build_resampling_inputs(
        lots,
        "lot_label",
        value_columns,
        get_weighted_quantities,
        may_overflow,
        bootstrap_pass_rates,
        seed,
    ).withColumn("part", lit(_LOTS))


def _build_resampling_inputs(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    amounts: Callable[[Column], list[Column]],
    may_overflow: Column,
    fallback_bootstrap: Callable[[DataFrame], DataFrame],
    seed: int,
) -> DataFrame:
    """Return each pair's bucket ID (``urn``) and flattened row ``amounts`` (``held``) for resampling in a task.

    Pairs that need multiple buckets, or whose sums may overflow 64 bits, use ``fallback_bootstrap`` instead.
    Their ``value`` for each replicate is precomputed in ``drawn``.
    """
    df = materialize(df.select(*ITEM_SUPPLIER_KEY, key, *value_columns))
    flagged_pairs = df.groupBy(*ITEM_SUPPLIER_KEY).agg(
        ((count("*") > _ROWS_PER_BUCKET) | may_overflow).alias("large")
    )
    large_pairs = materialize(flagged_pairs.filter("large").select(*ITEM_SUPPLIER_KEY))
    row_amounts = transform(
        sort_array(collect_list(struct(*value_columns))),
        lambda row: array(*amounts(row)),
    )
    bucket_id = xxhash64(_bucket_id(key, lit(0).cast("long"), seed))
    buckets = (
        anti_join(df, large_pairs)
        .groupBy(*ITEM_SUPPLIER_KEY)
        .agg(flatten(row_amounts).alias("held"))
        .withColumn("urn", bucket_id)
    )
    if large_pairs.isEmpty():
        return buckets.withColumn("drawn", lit(None).cast("array<double>"))
    sorted_replicates = sort_array(
        collect_list(
            struct(*_REPLICATE_KEYS, col("value").cast("double").alias("value"))
        )
    )
    return union_by_name(
        buckets,
        fallback_bootstrap(semi_join(df, large_pairs))
        .groupBy(*ITEM_SUPPLIER_KEY)
        .agg(sorted_replicates["value"].alias("drawn")),
    )


def resample(
    df: DataFrame, key: str, value_columns: Sequence[str], replays: int, seed: int
) -> DataFrame:
    """Draw a same-size sample of each pair's rows, with replacement, per replicate. ``key`` is unique within a pair.

    Samples are drawn from an array and should be aggregated before any shuffle. A pair with thousands of rows is
    hashed into multiple buckets that are resampled independently, which reduces the variance by at most 0.1%.
    """
    df = materialize(df.select(*ITEM_SUPPLIER_KEY, key, *value_columns))
    with_counts = salted_lookup(
        df, df.groupBy(*ITEM_SUPPLIER_KEY).count(), ITEM_SUPPLIER_KEY, "count", col(key)
    )
    bucket_index = pmod(
        xxhash64(lit(seed), key), F.ceil(col("count") / _ROWS_PER_BUCKET)
    )
    buckets = (
        with_counts.withColumn("urn", _bucket_id(key, bucket_index, seed))
        .repartition(get_shuffle_partitions(df.sparkSession), "urn")
        .groupBy(*ITEM_SUPPLIER_KEY, "urn")
        .agg(sort_array(collect_list(struct(*value_columns))).alias("held"))
    )
    draws = buckets.withColumn(
        "replay", explode(sequence(lit(1), lit(replays)))
    ).withColumn("draw", explode(sequence(lit(1), size("held"))))
    sampled_row = get(
        "held", pmod(xxhash64("urn", "replay", "draw"), size("held")).cast("int")
    )
    return draws.select(
        *_REPLICATE_KEYS,
        *ITEM_SUPPLIER_KEY,
        *[sampled_row[name].alias(name) for name in value_columns],
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _resample_partition(parts: pa.Table, replays: int) -> pa.Table:
    """Populate ``drawn`` with resampled lead-time scores for orders and pass rates for lots. Runs on executors."""
    statistic_by_part = {_ORDERS: arrays.lead_scores, _LOTS: arrays.pass_rates}
    replicates = np.zeros((len(parts), replays))
    columns = (
        parts["part"].to_pylist(),
        parts["urn"].to_pylist(),
        parts["held"],
        parts["drawn"],
    )
    for row, part, bucket_id, bucket_values, precomputed in zip(
        replicates, *columns, strict=True
    ):
        if precomputed.is_valid:
            row[:] = precomputed.values.to_numpy(zero_copy_only=False)
        elif bucket_values.is_valid:
            row[:] = statistic_by_part[part](
                bucket_id, bucket_values.values.to_numpy(zero_copy_only=False), replays
            )
    return parts.select(
        [*ITEM_SUPPLIER_KEY, "part", "price", "total", "width"]
    ).append_column("drawn", _to_list_array(replicates))


def _score_partition(parts: pa.Table, tail: int) -> pa.Table:
    """Score each item for the replicates in ``drawn``. Runs on executors and requires all parts of each item."""
    parts = parts.sort_by(
        [(name, "ascending") for name in (*ITEM_SUPPLIER_KEY, "part")]
    )
    item_ids = parts["item_id"].to_numpy()
    part_types = parts["part"].to_numpy()
    scores = np.array(parts["drawn"].combine_chunks().flatten()).reshape(len(parts), -1)
    price_scores, original_totals = (
        parts[name].fill_null(0).to_numpy()[:, None] for name in ("price", "total")
    )
    totals = np.zeros(scores.shape, np.int64)
    wins = np.zeros(len(parts))
    for start, end in pairwise(
        [0, *np.flatnonzero(item_ids[1:] != item_ids[:-1]) + 1, len(parts)]
    ):
        pair_indices, lot_indices = (
            start + np.flatnonzero(part_types[start:end] == part_type)
            for part_type in (_CARD, _LOTS)
        )
        if len(pair_indices):
            scores[lot_indices] = arrays.quality_scores(scores[lot_indices])
            # Every scorecard row is immediately followed by the same pair's orders row and lots row.
            totals[pair_indices] = arrays.compute_total_scores(
                price_scores[pair_indices],
                scores[pair_indices + _ORDERS],
                scores[pair_indices + _LOTS],
                original_totals[pair_indices],
            )
            is_best = totals[pair_indices] == totals[pair_indices].max(0)
            wins[pair_indices] = (is_best / is_best.sum(0)).sum(1)
    is_scorecard_row = part_types == _CARD
    extremes = np.delete(np.sort(totals[is_scorecard_row]), slice(tail, -tail), 1)
    scorecard_rows = parts.select([*ITEM_SUPPLIER_KEY, "total"]).filter(
        is_scorecard_row
    )
    return scorecard_rows.append_column(
        "extremes", _to_list_array(extremes)
    ).append_column("wins", pa.array(wins[is_scorecard_row]))


def summarize_bootstrap(totals: DataFrame, replays: int) -> DataFrame:
    """Return each pair's bootstrap percentile interval for the total score and its probability of ranking first."""

    def to_total_score(unscaled: Column) -> Column:
        return (
            unscaled.cast(DecimalType(THREE_SCORE_TOTAL_TYPE.precision))
            / 10**THREE_SCORE_TOTAL_TYPE.scale
        ).cast(THREE_SCORE_TOTAL_TYPE)

    pairs = totals.groupBy(*ITEM_SUPPLIER_KEY, "total").agg(
        sort_array(flatten(collect_list("extremes"))).alias("ordered"),
        F.sum(col("wins").cast("decimal(28,17)")).alias("wins"),
    )
    return pairs.select(
        *ITEM_SUPPLIER_KEY,
        to_total_score(col("total")).alias("total_score"),
        to_total_score(element_at("ordered", _tail_size(replays))).alias("low_total"),
        to_total_score(element_at("ordered", -_tail_size(replays))).alias("high_total"),
        (col("wins").cast("double") / replays).alias("best_chance"),
    )
