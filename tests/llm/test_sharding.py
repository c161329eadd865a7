from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id

from dockscore.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    keeps_clashes,
    collect_sorted,
    table,
    with_conflicting_columns,
)


def collect_shard_assignments(spark, *layouts) -> list[tuple]:
    return (
        spark.range(40_000)
        .select(*[rendezvous_shard(col("id"), shards) for shards in layouts])
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 2, 0, 5])
    )
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [5000, 10_000, 0, 25_000], rel=0.05
    )


def test_adding_or_removing_a_shard_reassigns_few_records(spark):
    rows = collect_shard_assignments(spark, 16, 17, [0, *[1] * 15])
    reassigned = [after_add for shard, after_add, _ in rows if after_add != shard]
    assert set(reassigned) == {16} and len(reassigned) == pytest.approx(
        40_000 / 17, rel=0.1
    )
    assert all(
        (shard == 0) == (after_remove != shard) for shard, _, after_remove in rows
    )


def test_slots_are_contiguous_and_deterministic_with_edge_case_rows(spark, many_tasks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, "a") for n in range(300)],
        *[(None, str(n)) for n in range(200)],
    ]
    rows += [(5, "b")] * 3

    def assign_and_collect(num_partitions: int) -> list[dict]:
        df = with_conflicting_columns(
            table(spark, "doc_id long, text string", rows, num_partitions)
        )
        edge_case_df = df.withColumns(
            {"slot": lit("old"), "tags": create_map(lit(1), "text")}
        )
        return collect_sorted(
            assign_shards(edge_case_df, 4).withColumn("task", spark_partition_id()),
            "slot",
        )

    actual = assign_and_collect(2)
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert len(actual) == len(rows) and all(map(keeps_clashes, actual))
    assert all(
        shard_slots == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    null_key_rows = [row for row in actual if row["doc_id"] is None]
    assert (
        len({row["shard"] for row in null_key_rows}) == 1
        and len({row["task"] for row in null_key_rows}) > 3
    )
    assert sorted(map(str, actual)) == sorted(map(str, assign_and_collect(5)))


def test_written_shards_contain_all_records_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 3, key="id"), str(tmp_path / "shards"))
    files = [pq.read_table(file) for file in tmp_path.glob("shards/shard=*/*.parquet")]
    assert sorted(
        record_id for file in files for record_id in file["id"].to_pylist()
    ) == list(range(500))
    assert all(file == file.sort_by("slot") for file in files)


def test_shard_assignment_is_independent_of_key_type(spark):
    shard_columns = [
        rendezvous_shard(col("id").cast(dtype), 16)
        for dtype in ("int", "long", "string")
    ]
    assert all(
        len(set(row)) == 1 for row in spark.range(100).select(*shard_columns).collect()
    )
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), 0)
