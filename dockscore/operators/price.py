"""Price scoring. ``by`` lists additional grouping columns, used to score several runs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockscore.functions.scores import PRICE_TYPE, price_score
from dockscore.operators.ordering import get_max_row_per_key
from dockscore.operators.standards import with_standard


def get_latest_lines(order_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest order line per supplier and item."""
    return get_max_row_per_key(
        order_lines,
        [*by, "supl_id", "item_id"],
        ["ord_date", "poh_id", "poh_rev", "pod_id", "price"],
    )


def latest_prices(order_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest price per supplier and item, to three decimals. A null does not fall back to an older price."""
    price = col("price").try_cast(PRICE_TYPE).alias("price")
    return get_latest_lines(order_lines, by).select(
        *by, "supl_id", "item_id", "poh_id", "ord_date", price
    )


def price_scores(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``standard_sum`` and ``price_score`` to ``prices``, which has one row per supplier and item."""
    score = price_score(col("price"), col("standard_sum"))
    return with_standard(prices, "price", by).withColumn("price_score", score)
