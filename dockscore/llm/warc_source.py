"""Spark data source for web archives, registered as ``warc``.

Each row is one WARC record. ``headers`` maps lowercase header names to values; common headers also have columns.
HTTP content blocks are split into ``http_head`` and ``payload``; other blocks are stored entirely in ``payload``.
"""

from __future__ import annotations

import heapq
import operator
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader
from itertools import chain
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dockscore.llm.tasks import resolve_filesystem
from dockscore.llm.warc_records import (
    RecordReader,
    WarcError,
    encode_record,
    split_http,
)
from dockscore.sources.workers import qualify_path, ship_library

# Maps each header column to its header name in the WARC standard.
_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_FILTERABLE_COLUMNS = dict.fromkeys(_HEADER_COLUMNS, pa.string()) | {
    "content_length": pa.int64()
}
_BLOCK_COLUMNS = {"http_head": pa.string(), "payload": pa.binary()}
_COLUMNS = (
    _FILTERABLE_COLUMNS
    | {"headers": pa.map_(pa.string(), pa.string())}
    | _BLOCK_COLUMNS
)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_NULL_TESTS = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: operator.eq,
}
_BATCH_BYTES = 4 << 20
_DEFAULT_FILE_BYTES = 128 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read one file, or all plain or gzipped ``.warc``, ``.wet`` and ``.wat`` files under a directory.

    Predicates on header columns in ``where`` are applied before a block is decoded. Blocks are only decoded if
    ``columns`` includes ``http_head`` or ``payload``. Whole files are packed into partitions of about
    ``partition_bytes``. A corrupt file fails the job unless ``skip_damaged`` is true, in which case the records
    before the corruption are returned.
    """
    register_warc(spark)
    schema = from_arrow_schema(
        pa.schema({name: _COLUMNS[name] for name in columns or _COLUMNS})
    )
    options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(qualify_path(spark, path))
    )
    # Spark 4.1 applies the filters last pushed into a Python source to every query on the same load. An always-true,
    # nondeterministic predicate blocks pushdown of later filters, so the returned DataFrame is safe to reuse.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = _DEFAULT_FILE_BYTES
) -> None:
    """Append gzipped files of about ``file_bytes`` to a directory. Missing columns are null; extra ones are ignored."""
    register_warc(records.sparkSession)
    conformed_columns = [
        (col(field.name) if field.name in records.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in from_arrow_schema(pa.schema(_COLUMNS))
    ]
    writer = (
        records.select(*conformed_columns)
        .write.format("warc")
        .mode("append")
        .option("file_bytes", file_bytes)
    )
    writer.save(qualify_path(records.sparkSession, output_dir))


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format. Spark resolves the name in the calling thread's active session."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(pa.schema(_COLUMNS))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema.names,
            int(self.options.get("partition_bytes", _DEFAULT_FILE_BYTES)),
            int(self.options.get("min_partitions", 1)),
            self.options.get("skip_damaged", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added; write to a new folder instead of overwriting"
            )
        return WarcWriter(
            self.options["path"],
            int(self.options.get("file_bytes", _DEFAULT_FILE_BYTES)),
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    path: str
    columns: Sequence[str]
    partition_bytes: int = _DEFAULT_FILE_BYTES
    min_partitions: int = 1
    skip_damaged: bool = False
    conditions: Sequence[datasource.Filter] = ()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Balance partitions by assigning each file, largest first, to the currently smallest partition."""
        files = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        target_partitions = max(
            self.min_partitions,
            ceil(sum(file.size for file in files) / self.partition_bytes),
        )
        partition_heap: list[tuple[int, list[str]]] = [
            (0, []) for _ in range(max(1, min(target_partitions, len(files))))
        ]
        for file in files:
            size, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, paths))
        return [datasource.InputPartition(paths) for _, paths in partition_heap]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({name: _COLUMNS[name] for name in self.columns})
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += 1000 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[FileInfo]:
        fs, path = resolve_filesystem(self.path)
        if (info := fs.get_file_info(path)).type == FileType.File:
            return [info]
        files = (
            entry
            for entry in fs.get_file_info(FileSelector(path, recursive=True))
            if entry.type == FileType.File
        )
        return [
            file
            for file in files
            if file.base_name.removesuffix(".gz").endswith((".warc", ".wet", ".wat"))
        ]

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.keys().isdisjoint(self.columns)
        with BufferedReader(
            resolve_filesystem(self.path)[0].open_input_file(path), 1 << 20
        ) as file:
            records = RecordReader(file)
            try:
                for headers in records:
                    row = {
                        column: headers.get(name.lower())
                        for column, name in _HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                    }
                    if not all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        continue
                    if needs_block and (row["content_type"] or "").lower().startswith(
                        "application/http"
                    ):
                        row["http_head"], row["payload"] = split_http(records.block())
                    elif needs_block:
                        row["payload"] = records.block()
                    yield row
            except (WarcError, zlib.error) as error:
                if not self.skip_damaged:
                    raise WarcError(
                        f"{path}, near byte {file.tell()}: {error}"
                    ) from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes ``.draft`` staging files, which readers ignore, and renames only those from committed task attempts."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = resolve_filesystem(self.path)
        fs.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (_encode_row(row) for chunk in chunks for row in chunk.to_pylist())
        commit_message = _WarcCommitMessage([])
        for first_record in records:
            commit_message.paths.append(
                f"{output_dir}/part-{uuid4().hex}.warc.gz.draft"
            )
            with fs.open_output_stream(
                commit_message.paths[-1], buffer_size=1 << 20
            ) as sink:
                bytes_written = sink.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += sink.write(record)
        return commit_message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, output_dir = resolve_filesystem(self.path)
        fs.create_dir(output_dir)
        for staging_path in chain.from_iterable(message.paths for message in messages):
            fs.move(staging_path, staging_path.removesuffix(".draft"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, _ = resolve_filesystem(self.path)
        for staging_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            fs.delete_file(staging_path)


def _encode_row(row: dict) -> bytes:
    """Encode a row as a WARC record. Non-null header columns override the matching entries in ``headers``."""
    map_headers = {
        name.lower(): (name, value) for name, value in row.get("headers") or ()
    }
    column_headers = {
        name.lower(): (name, row[column])
        for column, name in _HEADER_COLUMNS.items()
        if row.get(column) is not None
    }
    fields = [
        field
        for name, field in (column_headers | map_headers | column_headers).items()
        if name != "content-length"
    ]
    http_head = (
        b"" if row.get("http_head") is None else f"{row['http_head']}\r\n\r\n".encode()
    )
    return encode_record(dict(fields), http_head + (row.get("payload") or b""))


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    return (
        type(condition) in _COMPARISONS | _NULL_TESTS
        and condition.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    operand = getattr(condition, "value", None)
    if type(condition) in _NULL_TESTS:
        return _NULL_TESTS[type(condition)](value, operand)
    return (
        None
        if value is None or operand is None
        else _COMPARISONS[type(condition)](value, operand)
    )
