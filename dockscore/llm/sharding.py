"""Assign records to weighted shards using rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from dockscore.llm.frames import pack_rows, unpack_rows
from dockscore.operators.skew import get_shuffle_partitions

_SLICES_PER_TASK = 8


def rendezvous_shard(
    key: Column, shards: int | Sequence[float], seed: int = 0
) -> Column:
    """Return the highest-scoring shard for the key. ``shards`` is a shard count or a sequence of shard weights.

    The score is ``weight / -ln(u)``, where ``u`` is a uniform hash of the key and shard, so each shard receives keys
    in proportion to its weight. Scores are independent across shards: adding a shard only moves records into that
    shard, and setting a weight to 0 only moves that shard's records. Keys are hashed as strings, so the key column's
    type may change. All null keys map to the same shard.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not weights or min(weights) < 0 or not max(weights):
        raise ValueError(
            "at least one shard must have a positive weight, and none a negative one"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(transform(lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: int | Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (see :func:`rendezvous_shard`) and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key: rows with the same key share a shard, but identical texts may not. Slots are
    ordered by a hash of the whole row, which shuffles each shard deterministically; duplicate rows get consecutive
    slots. Each shard is split into slices that are numbered in parallel. ``df`` is read twice and must return the
    same rows both times.
    """
    num_shards = shards if isinstance(shards, int) else len(shards)
    packed_df = pack_rows(df, shard=rendezvous_shard(col(key), shards, seed))
    num_slices = ceil(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    hashable = (
        to_json("row") if "map<" in packed_df.schema.simpleString() else col("row")
    )
    sliced_df = packed_df.withColumn("order", xxhash64(lit(seed), hashable)).withColumn(
        "slice", pmod("order", num_slices)
    )

    slice_sizes_df = sliced_df.groupBy("shard", "slice").count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    # Safe to broadcast: there are a few slices per shuffle partition or one per shard, regardless of the row count.
    offsets_df = broadcast(
        slice_sizes_df.select("shard", "slice", first_slot.alias("first_slot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order")
    )
    assigned_df = sliced_df.join(offsets_df, ["shard", "slice"]).withColumn(
        "slot", col("first_slot") + row_number - 1
    )
    return unpack_rows(assigned_df, shard=col("shard"), slot=col("slot"))


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write :func:`assign_shards` output to a new folder, partitioned by ``shard`` with each file sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
