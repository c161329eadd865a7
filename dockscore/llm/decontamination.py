"""Detect passages of benchmark questions and answers in documents using an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from dockscore.llm.arrays import lengths_to_offsets, run_bounds, explode_lengths
from dockscore.llm.automaton import AhoCorasickAutomaton
from dockscore.llm.frames import pack_rows, unpack_rows
from dockscore.llm.tasks import make_text_udf
from dockscore.llm.words import ALPHANUMERIC, TokenizedTexts
from dockscore.sources.scratch import ScratchSpace

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "stop_word", "start", "end"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_automaton_bytes: int = 12 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, describing each document's overlap with the benchmark.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each n-gram of ``window``
    words in an item's ``item_texts`` columns, such as its question or answer, is a search pattern; shorter texts are
    matched in full. ``n_hit`` counts the words covered by any match. ``spans`` lists the contiguous ranges of matched
    words, as word indices and as character offsets into the original text, both zero-based and end-exclusive.
    ``item_ids`` lists the IDs of the matched items as sorted strings.

    Each automaton covers about ``max_automaton_bytes`` of benchmark text and needs roughly 20 times that in worker
    memory. Larger benchmarks are split into chunks without affecting the result. Each chunk requires a scan of the
    documents, and each chunk after the first also writes a copy of them to scratch space.

    Null document and benchmark texts have no words. Benchmark rows with the same ID form one item; null IDs become "".
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        coalesce(col(item_key).cast("string"), lit("")).alias("item_id"),
        explode(
            array_compact(array(*[col(name).cast("string") for name in item_texts]))
        ).alias("text"),
    )
    num_chunks = max(
        1,
        ceil(
            (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0)
            / max_automaton_bytes
        ),
    )
    scratch = ScratchSpace(docs.sparkSession)
    packed_df = pack_rows(docs)
    for chunk_id in range(num_chunks):
        scan_result = _match_benchmark_items(
            items.filter(pmod(xxhash64("item_id", "text"), num_chunks) == chunk_id),
            col("row")[text],
            window,
        )
        if chunk_id:
            packed_df = scratch.keep(packed_df).withColumn("more", scan_result)
            scratch.release(keep_last=1)
            scan_result = _merge_scan_results(col("found"), col("more"))
        packed_df = packed_df.select("row", scan_result.alias("found"))
    hit_count = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop_word"] - span["first_word"],
    )
    return unpack_rows(
        packed_df,
        n_words=col("found.n_words"),
        n_hit=hit_count,
        item_ids=col("found.item_ids"),
        spans=col("found.spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark matches. Accepts the same options as :func:`find_contamination`."""
    scanned_df = find_contamination(
        pack_rows(docs, text=col(text)), benchmark, **options
    )
    return unpack_rows(scanned_df.filter(col("n_hit") == 0))


class _BenchmarkMatcher:
    """An automaton over all benchmark n-grams, with an inverted index from final states to benchmark items."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        words = TokenizedTexts([bytes(text) for _, text in items], ALPHANUMERIC)
        self._vocabulary = _words_to_arrow(words).unique()
        self._item_ids, text_to_item = np.unique(
            np.array([item_id for item_id, _ in items], object), return_inverse=True
        )
        widths = np.clip(words.counts, 1, window)
        text_idx, offsets = explode_lengths(words.counts - widths + 1)
        self._automaton = AhoCorasickAutomaton(
            self._numbers(words), words.bounds[text_idx] + offsets, widths[text_idx]
        )
        self._holders = np.unique(
            self._automaton.finals * len(self._item_ids) + text_to_item[text_idx]
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        # Insert a 0 separator after each text so that matches cannot cross text boundaries.
        positions, lengths, states = self._automaton.find(
            np.insert(self._numbers(words), words.bounds[1:], 0)
        )
        bounds = np.searchsorted(positions, words.bounds + np.arange(len(texts) + 1))
        stops = positions + 1 - explode_lengths(np.diff(bounds))[0]
        item_ids = [
            self._items_with(states[start:stop]) if start < stop else []
            for start, stop in pairwise(bounds)
        ]
        spans = _merge_hit_spans(words, stops - lengths, stops)
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(item_ids, _SCAN_RESULT_TYPE[1].type), spans],
            fields=_SCAN_RESULT_TYPE,
        )

    def _numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's one-based token ID, or 0 if it is not in the benchmark vocabulary."""
        return (
            pc.index_in(_words_to_arrow(words), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )

    def _items_with(self, states: np.ndarray) -> list[str]:
        base_keys = np.unique(states) * len(self._item_ids)
        starts, stops = np.searchsorted(
            self._holders, [base_keys, base_keys + len(self._item_ids)]
        )
        state_idx, offsets = explode_lengths(stops - starts)
        return self._item_ids[
            np.unique(self._holders[starts[state_idx] + offsets] - base_keys[state_idx])
        ].tolist()


def _match_benchmark_items(items: DataFrame, text: Column, window: int) -> Column:
    spark = items.sparkSession
    item_rows = items.select("item_id", col("text").cast("binary")).collect()
    matcher = spark.sparkContext.broadcast(_BenchmarkMatcher(item_rows, window))
    return make_text_udf(
        spark, lambda texts: matcher.value.scan(texts), _SCAN_RESULT_TYPE
    )(text)


def _words_to_arrow(words: TokenizedTexts) -> pa.Array:
    word_bytes = words.data[np.frombuffer(ALPHANUMERIC, bool)[words.data]]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.ends - words.starts)),
        pa.py_buffer(word_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)


def _merge_hit_spans(
    words: TokenizedTexts, match_starts: np.ndarray, match_stops: np.ndarray
) -> pa.Array:
    """Merge overlapping and adjacent matches into contiguous word spans for each text."""
    size = len(words.starts) + 1
    is_hit = (
        np.cumsum(
            np.bincount(match_starts, minlength=size)
            - np.bincount(match_stops, minlength=size)
        )[:-1]
        > 0
    )
    hit_idx = np.flatnonzero(is_hit)
    runs = run_bounds(hit_idx - np.arange(len(hit_idx)), words.text_of(hit_idx))
    span_starts = hit_idx[runs[:-1]]
    span_stops = hit_idx[runs[1:] - 1] + 1
    text_starts = words.bounds[words.text_of(span_starts)]
    fields = [
        span_starts - text_starts,
        span_stops - text_starts,
        *words.character_spans(span_starts, span_stops),
    ]
    offsets = np.searchsorted(span_starts, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, fields=_SPAN_TYPE)
    )


def _merge_scan_results(left: Column, right: Column) -> Column:
    """Merge the item IDs and spans from two scans of the same text."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("stop_word", span["stop_word"]).withField(
            "end", span["end"]
        )
        return (
            when(span["stop_word"] <= last["stop_word"], acc)
            .when(
                span["first_word"] <= last["stop_word"],
                array_append(array_remove(acc, last), extended),
            )
            .otherwise(array_append(acc, span))
        )

    spans = sort_array(concat(left["spans"], right["spans"]))
    item_ids = sort_array(array_union(left["item_ids"], right["item_ids"]))
    return left.withField("item_ids", item_ids).withField(
        "spans", aggregate(spans, F.slice(spans, 1, 0), merge_span)
    )
