"""Supplier rankings per item and company-wide, potential savings and score correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.numbers import QUANTITY_SUM_TYPE, zero_if_null
from dockscore.functions.scores import (
    PAR_SCORE,
    QUALITY_SCORE_TYPE,
    clamp_score,
    round_score,
)
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.ordering import (
    running_max,
    compute_rank_counts,
    with_running_aggregates,
    with_rank_counts,
)
from dockscore.operators.scorecard import (
    SCORE_COLUMNS,
    select_lead_time_component,
    select_quality_component,
)
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.sources.scratch import materialize

SCORE_PAIRS = {
    "price_lead": ("price_score", "lead_time_score"),
    "price_quality": ("price_score", "pass_rate_score"),
    "lead_quality": ("lead_time_score", "pass_rate_score"),
}


def rank_item_suppliers(scorecards: DataFrame) -> DataFrame:
    """Rank each item's suppliers by total score and flag those that are Pareto-dominated."""
    item_stats = scorecards.groupBy("item_id").agg(
        count("*").alias("suppliers"), F.max("total_score").alias("best")
    )
    ranked = join_lookup(
        with_rank_counts(scorecards, ["item_id"], "total_score"),
        item_stats,
        ["item_id"],
    )
    return join_lookup(
        ranked, compute_pareto_dominance(scorecards), ["item_id", *SCORE_COLUMNS]
    ).select(
        *ITEM_SUPPLIER_KEY,
        "total_score",
        (col("higher") + 1).cast("int").alias("item_rank"),
        (col("suppliers") - 1).alias("rivals"),
        (col("best") - col("total_score"))
        .cast(DecimalType(19, 7))
        .alias("gap_to_best"),
        "is_dominated",
    )


def compute_pareto_dominance(scorecards: DataFrame) -> DataFrame:
    """Flag each distinct score vector of an item as dominated if another is at least as high on all three scores.

    Avoids a self-join, producing O(n log n) rows instead of O(n^2). Each item's price scores are dense-ranked, and
    any two ranks are ordered by their highest differing bit. For each bit, vectors sharing the higher bits form a
    block, in which those with the bit set may dominate those without it. One extra block handles equal price
    scores. Each block is sorted by descending lead-time score, and dominance is checked against the running
    maximum quality score of the preceding potential dominators.
    """
    score_vectors = scorecards.select("item_id", *SCORE_COLUMNS).distinct()
    # A price score has at most 10,001 distinct values, which bounds the window partition size.
    price_window = Window.partitionBy("item_id").orderBy("price_score")
    price_count = count("*").over(
        price_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    price_ranks = (
        score_vectors.select("item_id", "price_score")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(price_window) - 1,
                "bits": length(ltrim(F.bin(price_count - 1), lit("0"))),
            }
        )
    )
    same_price = col("bit") < 0
    bit_set = expr("shiftright(number, greatest(bit, 0)) % 2 = 1")
    blocks = (
        join_lookup(score_vectors, price_ranks, ["item_id", "price_score"])
        .withColumn("bit", explode(sequence(lit(-1), col("bits") - 1)))
        .select(
            "item_id",
            *SCORE_COLUMNS,
            "bit",
            expr("shiftright(number, bit + 1)").alias("block"),
            (same_price | bit_set).alias("challenges"),
            (same_price | ~bit_set).alias("defends"),
        )
    )
    with_best_quality = with_running_aggregates(
        blocks,
        ["item_id", "bit", "block"],
        [desc("lead_time_score"), desc("pass_rate_score"), desc("price_score")],
        best_quality=running_max(when(col("challenges"), col("pass_rate_score"))),
    )
    is_dominated = col("defends") & (col("best_quality") >= col("pass_rate_score"))
    return with_best_quality.groupBy("item_id", *SCORE_COLUMNS).agg(
        (count_if(is_dominated) > 0).alias("is_dominated")
    )


def build_supplier_scorecards(scorecards: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build one scorecard per supplier from the spend-weighted means of its item scores, each clamped to 0..10."""
    weights = purchases.groupBy(*ITEM_SUPPLIER_KEY).agg(F.sum("spend").alias("weight"))
    weight = col("weight").cast("double")
    weighted_means = [
        _clamp_mean(
            F.sum(clamp_score(score) * weight) / F.sum(weight), clamp_score(score)
        ).alias(score)
        for score in SCORE_COLUMNS
    ]
    suppliers = (
        scorecards.join(weights, ITEM_SUPPLIER_KEY)
        .groupBy("supl_id")
        .agg(
            count("*").alias("scored_items"),
            F.sum("weight").cast("double").alias("spend"),
            *weighted_means,
        )
    )
    return suppliers.withColumn(
        "total_score", sum(map(col, SCORE_COLUMNS)) / len(SCORE_COLUMNS)
    )


def _clamp_mean(mean: Column, value: Column) -> Column:
    """Clamp a mean to its input range, so the mean of equal scores is exact despite floating-point error."""
    return least(greatest(mean, F.min(value)), F.max(value))


def rank_suppliers(suppliers: DataFrame) -> DataFrame:
    """Add ``league_rank``; suppliers whose total scores are equal to nine decimal places share a rank."""
    ranked = with_rank_counts(
        materialize(suppliers).withColumn("points", round_score(col("total_score"))),
        [],
        "points",
    )
    return ranked.select(
        *suppliers.columns, (col("higher") + 1).cast("int").alias("league_rank")
    )


def compute_savings(
    prices: DataFrame,
    lead_scores: DataFrame,
    quality_scores: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Compute savings from switching to each item's cheapest supplier with at least par lead time and quality."""
    meets_par = coalesce("lead_time_score", "pass_rate_score") >= PAR_SCORE
    scores = union_by_name(
        select_lead_time_component(lead_scores),
        select_quality_component(quality_scores),
    )
    qualified_suppliers = materialize(
        scores.groupBy(*ITEM_SUPPLIER_KEY)
        .agg(count_if(meets_par).alias("at_par"))
        .filter(col("at_par") == 2)
    )
    offers = prices.filter(col("supl_id").isNotNull() & (col("price") > 0))
    offer = struct(
        col("price").alias("best_price"), col("supl_id").alias("best_supl_id")
    )
    best_offers = (
        offers.join(qualified_suppliers, ITEM_SUPPLIER_KEY, "left_semi")
        .groupBy("item_id")
        .agg(F.min(offer).alias("best"))
    )
    higher_priced_offers = join_lookup(
        offers, best_offers.select("item_id", "best.*"), ["item_id"]
    ).filter(col("price") > col("best_price"))
    volumes = order_lines.groupBy(*ITEM_SUPPLIER_KEY).agg(
        F.sum("ordered").alias("ordered_qty")
    )
    quantity = zero_if_null("ordered_qty").cast(QUANTITY_SUM_TYPE)
    return higher_priced_offers.join(volumes, ITEM_SUPPLIER_KEY, "left").select(
        *ITEM_SUPPLIER_KEY,
        "price",
        "best_supl_id",
        "best_price",
        quantity.alias("ordered_qty"),
        (quantity.cast("double") * (col("price") - col("best_price"))).alias("saving"),
    )


def compute_score_correlations(scorecards: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between scores clamped to 0..10, per ``family`` and overall."""
    group_cols = ["scope", "family"]
    scores = (
        materialize(scorecards.select("family", *SCORE_COLUMNS))
        .select(
            explode(lit(["family", "all"])).alias("scope"),
            "family",
            *[
                clamp_score(score).cast(QUALITY_SCORE_TYPE).alias(score)
                for score in SCORE_COLUMNS
            ],
        )
        .withColumn("family", when(col("scope") == "family", col("family")))
    )
    rank_counts = compute_rank_counts(
        scores.unpivot(group_cols, SCORE_COLUMNS, "score", "value"),
        [*group_cols, "score"],
        "value",
    )
    ranks = materialize(
        rank_counts.select(
            "score",
            *group_cols,
            "value",
            (col("higher") + col("tied") / 2).alias("rank"),
        )
    )
    for score in SCORE_COLUMNS:
        score_ranks = (
            ranks.filter(col("score") == score)
            .drop("score")
            .toDF(*group_cols, score, f"{score}_rank")
        )
        scores = join_lookup(scores, score_ranks, [*group_cols, score])
    correlations = [
        struct(
            lit(name).alias("score_pair"),
            count("*").alias("pairs"),
            _safe_corr(x_col, y_col).alias("pearson"),
            _safe_corr(f"{x_col}_rank", f"{y_col}_rank").alias("spearman"),
        )
        for name, (x_col, y_col) in SCORE_PAIRS.items()
    ]
    return (
        scores.groupBy(*group_cols)
        .agg(array(*correlations).alias("measured"))
        .select(*group_cols, inline("measured"))
    )


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` would fail in ANSI mode."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return when(
        has_variance,
        try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)),
    )
