"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÄÖ Ünï cödé 字 \x00 😀",
    "w" * 100_000,
    "ab Ab " * 50_000,
]
# Column names that could collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "draw",
    "order",
    "count",
    "size",
    "node",
    "found",
    "lines",
    "site",
    "_salt",
    "a.b",
)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).repartition(partitions)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs from 0, plus conflicting columns that must not affect results."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def keeps_clashes(row: dict) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def generate_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
