import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, spark_partition_id, sqrt

from dockscore.llm.arrays import label_components, stable_argsort
from dockscore.llm.frames import bounded_sample
from dockscore.llm.tasks import map_groups, batch_texts
from dockscore.llm.words import ALPHANUMERIC, TokenizedTexts
from dockscore.operators.skew import salted_lookup
from tests.llm.corpus import table, tokens

TEXTS_STRATEGY = st.lists(st.text("aAb1 .\n\x00é字", max_size=40), max_size=6)


@given(TEXTS_STRATEGY)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in tokens(text)]
    assert tokenized.counts.tolist() == [len(tokens(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(tokenized.hashes()))
        == len(set(zip(expected, tokenized.hashes(), strict=True)))
    )


@given(TEXTS_STRATEGY)
def test_spans_use_character_offsets(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], ALPHANUMERIC)
    token_indices = np.arange(len(tokenized.starts))
    expected = [match.span() for text in texts for match in re.finditer(r"\w+", text)]
    assert (
        list(
            zip(
                *tokenized.character_spans(token_indices, token_indices + 1),
                strict=True,
            )
        )
        == expected
    )


def test_batching_keeps_texts_intact_and_in_order():
    texts = [b"a" * size for size in (0, 500, 3, 90, 90, 0)]
    batches = list(batch_texts(pa.array([*texts, None]), chunk_bytes=100))
    assert len(batches) > 2 and sum(batches, []) == [*texts, b""]


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_argsort_is_stable_when_high_bits_are_equal(values):
    assert stable_argsort(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_shuffled_path_graph_is_one_connected_component():
    left, right = np.array(
        list(pairwise(1 + np.random.default_rng(0).permutation(200)))
    ).T
    assert label_components(202, left, right).tolist() == [0, *[1] * 200, 201]


def test_groups_stay_intact_across_arrow_batches(spark, set_options):
    set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).select(floor(sqrt("id")).alias("root"))
    schema = pa.schema({"root": pa.int64(), "size": pa.int64()})
    sizes_df = map_groups(
        df, ["root"], lambda group: (group["root"][:1], [len(group["root"])]), schema
    )
    assert sorted(sizes_df.collect()) == [(root, 2 * root + 1) for root in range(20)]


def test_salted_lookup_spreads_hot_key_across_partitions(spark, many_tasks):
    df = table(
        spark,
        "id long, name string",
        [(n, None if n < 300 else f"k{n}") for n in range(320)],
    )
    joined_df = salted_lookup(
        df, df.groupBy("name").count(), ["name"], "count", col("id")
    )
    actual = joined_df.select(
        "id", "count", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 300 if n < 300 else 1) for n in range(320)
    ]
    assert len({row.task for row in actual if row.id < 300}) > 3


def test_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 50, 1).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50
