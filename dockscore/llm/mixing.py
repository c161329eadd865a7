"""Mix data sources according to target weights, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from dockscore.llm.frames import pack_rows, unpack_rows
from dockscore.operators.joins import join_lookup
from dockscore.operators.ordering import running_sum, with_running_aggregates
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import ScratchSpace, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. ``budget`` defaults to the total ``size`` and is allocated in proportion
    to the weights. Each source is capped at ``max_epochs`` epochs, and its shortfall is redistributed to the others.
    Any budget left once all sources are capped goes unused.

    For example, a source allocated 2.4 epochs contributes two copies of every document. Third copies are sampled in
    a random order determined by ``seed`` until the total is as close as possible to the target. The error is at most
    half a document, regardless of partitioning.

    Null is treated as a regular source. Null or negative sizes count as 0, and a source of size 0 contributes no
    copies. Rows with the same source and key, including a null key, are sampled together as one document.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or max_epochs <= 0
        or (budget or 0) < 0
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and positive max_epochs"
        )
    packed = pack_rows(
        docs,
        source=col(source).cast("string"),
        size=greatest(size.cast("long"), lit(0)),
        draw=shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53,
    )
    scratch = ScratchSpace(docs.sparkSession)
    draws = scratch.keep(packed.drop("row"))
    totals = scratch.keep(
        draws.groupBy("source").agg(
            count("*").alias("docs"), F.sum("size").alias("source_size")
        )
    )
    sources = scratch.keep(_with_weights(totals, weights))
    targets = sources.withColumn(
        "epochs", _water_filled_epochs(sources, budget, float(max_epochs))
    )
    plan = materialize(
        join_lookup(
            targets,
            _compute_sampling_cutoffs(draws, targets, scratch),
            ["source"],
            "left",
        )
    )
    scratch.release()
    return unpack_rows(
        salted_lookup(packed, plan, ["source"], "docs", col("draw")),
        source_size=col("source_size"),
        target=col("epochs") * col("source_size"),
        copies=(
            floor("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
        ).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    key: str = "doc_id",
    source: str = "source",
    **options,
) -> DataFrame:
    """Repeat each row of ``docs`` by the copy count from :func:`plan_mix`, which takes the same options."""
    packed = pack_rows(docs, doc_id=col(key), source=col(source), size=size)
    planned = plan_mix(packed, col("size"), weights, **options)
    return unpack_rows(planned.select("row", explode(array_repeat(lit(0), "copies"))))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            lit(x)
            for name, weight in weights.items()
            if name is not None
            for x in (name, float(weight))
        ]
        mapped_weight = try_element_at(
            create_map(*entries).cast("map<string,double>"), "source"
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], rank=running_sum(lit(1))
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("rank") % len(weights)).cast("int")]
    ).drop("rank")


def _water_filled_epochs(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> Column:
    """Compute epochs per source by water-filling, redistributing the shortfall of capped sources to uncapped ones."""
    weight = col("weight")
    size = col("source_size")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > size * max_epochs
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_size_per_weight = (
            (total_size if budget is None else budget) - capped_size * max_epochs
        ) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    return when(
        size > 0, least(weight * size_per_weight / size, lit(max_epochs))
    ).otherwise(0.0)


def _compute_sampling_cutoffs(
    draws: DataFrame, targets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute the highest random draw included in each source's final, partial epoch.

    A source's n documents are split by draw into about sqrt(n) buckets. Bucket totals identify the one where the
    target is reached, so only the documents in that bucket need sorting.
    """
    quota = (col("epochs") - floor("epochs")) * col("source_size")
    quotas = targets.select("source", "docs", quota.alias("due")).filter(col("due") > 0)
    bucketed = salted_lookup(draws, quotas, ["source"], "docs", col("draw")).withColumn(
        "range", floor(col("draw") * ceil(sqrt("docs")))
    )
    buckets = _compute_remaining_quota(bucketed, "range").filter(col("due") > 0)
    cutoff_buckets = buckets.groupBy("source").agg(
        F.max("range").alias("range"), F.min("due").alias("due")
    )
    candidates = _compute_remaining_quota(
        join_lookup(
            bucketed.drop("due"), scratch.keep(cutoff_buckets), ["source", "range"]
        ),
        "draw",
    )
    below_min_draw = F.min("draw") - 2.0**-53
    max_sampled_draw = F.max(when(2 * col("due") > col("size"), col("draw")))
    return candidates.groupBy("source").agg(
        coalesce(max_sampled_draw, below_min_draw).alias("last_draw")
    )


def _compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
    """Sum sizes by source and ``order_col``, and subtract the running total of preceding groups from ``due``."""
    totals = df.groupBy("source", order_col, "due").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return totals.withColumn("due", col("due") - preceding_size)
