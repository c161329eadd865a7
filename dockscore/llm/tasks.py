"""Run this package's NumPy code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from dockscore.llm.arrays import run_bounds
from dockscore.operators.skew import get_shuffle_partitions
from dockscore.sources.workers import ship_library

_ROWS_PER_OUTPUT_BATCH = 50_000


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the filesystem a Python worker uses to access ``path``, and the path within that filesystem."""
    if urlsplit(path).scheme in ("", "file"):
        return LocalFileSystem(), str(Path(path.removeprefix("file:")).absolute())
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file from a task and rename it on success, overwriting any earlier attempt's output."""
    fs, folder = resolve_filesystem(folder)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        yield sink
    fs.move(temp_path, f"{folder}/{name}")


def batch_texts(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in batches of about ``chunk_bytes``. Nulls become empty byte strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, dtype=np.int64
    )
    for start, stop in pairwise(run_bounds(end_offsets // chunk_bytes)):
        yield texts[start:stop].fill_null(b"").to_pylist()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which returns one ``return_type`` value per UTF-8 text in a batch."""
    ship_library(spark)

    @arrow_udf(from_arrow_type(return_type))
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], return_type), *map(func, batch_texts(texts, chunk_bytes))]
        )

    # The UDF is deterministic, but this flag stops the optimizer from duplicating the call in filters on its output.
    text_udf = process_texts.asNondeterministic()
    return lambda text: text_udf(text.cast("string").cast("binary"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[dict[str, np.ndarray]], Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group's columns to produce the columns of ``schema``. Callers must keep groups small.

    Many groups share one Arrow batch, which makes this cheaper than ``applyInArrow`` for millions of tiny groups.
    """
    ship_library(df.sparkSession)

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for group in _iter_groups(batches, keys):
            results.append(func(group))
            buffer_size += len(results[-1][0]) + 1
            if buffer_size >= _ROWS_PER_OUTPUT_BATCH:
                yield _to_record_batch(results, schema)
                results, buffer_size = [], 0
        if results:
            yield _to_record_batch(results, schema)

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned_df.mapInArrow(process_groups, from_arrow_schema(schema))


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    pending_group: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending_group:
            columns = {
                name: np.concatenate([pending_group[name], values])
                for name, values in columns.items()
            }
        starts = run_bounds(*[columns[key] for key in keys])[:-1]
        for start, stop in pairwise(starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending_group = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending_group:
        yield pending_group


def _to_record_batch(results: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(parts) for parts in zip(*results, strict=True)], schema=schema
    )
