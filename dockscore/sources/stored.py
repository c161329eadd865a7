"""Parquet tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64
from pyspark.sql.types import StructType

from dockscore.operators.joins import join_lookup, semi_join
from dockscore.operators.ranges import build_key_range_filter
from dockscore.sources.files import JsonRecordStore

_WRITES_PER_MERGE = 8
_OPEN_FILES_OPTION = "spark.sql.maxConcurrentOutputFileWriters"


class StoredTable:
    """A merge-on-read Parquet table with atomic commits whose cost is proportional to the size of the change.

    Each change writes its rows to a new folder under ``data`` and its deleted keys (tombstones) to one under ``stale``.
    A numbered record under ``commits`` then lists the writes that make up the table, with the writer's metadata in
    ``note``. Every eight writes at the same level are compacted into one, using ``fold`` if their rows can be
    aggregated, so the list grows logarithmically with the number of commits. Files are sorted by ``order_by``, which
    lets :meth:`look_up` skip most of them.

    Files are never overwritten or deleted, so an interrupted job leaves the previous version readable, and a
    DataFrame keeps reading the snapshot it was opened on. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str | None = None,
        order_by: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark, self._folder = spark, folder
        self._partition_by = partition_by
        self.order_by = order_by
        self._fold = fold
        self._commits = JsonRecordStore(spark, f"{folder}/commits")
        version = self._commits.last_number(_record_name)
        self._state = (
            self._commits.read(_record_name(version))
            if version
            else {"version": 0, "writes": [], "note": {}}
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def note(self) -> dict:
        """Metadata recorded with the latest commit, such as the writer's settings or batch number."""
        return self._state["note"]

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the tombstone key columns."""
        return self._live_rows(self._state["writes"], key_filter)

    def look_up(self, keys: DataFrame, granularity: int | None = None) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``, which must include ``order_by``.

        Pass that column's ``key_granularity`` to avoid an extra scan of the keys.
        """
        return semi_join(
            self.read(build_key_range_filter(keys, self.order_by, granularity)),
            keys.distinct(),
        )

    def replace(self, df: DataFrame, note: dict | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and read the new version back."""
        self._commit([self._write(df, None, level=None)], note)
        return self.read()

    def ensure(self, build: Callable[[], DataFrame], note: dict) -> DataFrame:
        """Read the table, building it first if it does not exist or its commit metadata differs from ``note``."""
        return (
            self.read()
            if self.exists and self.note == note
            else self.replace(build(), note)
        )

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        self.upsert(df, None, note)

    def upsert(
        self, df: DataFrame, stale: DataFrame | None, note: dict | None = None
    ) -> None:
        """Delete rows whose key is in ``stale`` and insert ``df``. The key columns must be the same on every call."""
        writes = [
            *self._state["writes"],
            self._write(df, stale if self.exists else None, level=0),
        ]
        while [write["level"] for write in writes[-_WRITES_PER_MERGE:]] == [
            writes[-1]["level"]
        ] * _WRITES_PER_MERGE:
            writes, to_merge = writes[:-_WRITES_PER_MERGE], writes[-_WRITES_PER_MERGE:]
            tombstones_df = self._scan("stale", to_merge) if writes else None
            deleted_keys_df = (
                None
                if tombstones_df is None
                else tombstones_df.drop("write").distinct()
            )
            writes.append(
                self._write(
                    self._fold(self._live_rows(to_merge)),
                    deleted_keys_df,
                    to_merge[0]["level"] + 1,
                )
            )
        self._commit(writes, note)

    def compact(self) -> list[str]:
        """Compact the table into a single write that can be read without a join, and return the obsolete folders.

        The caller is responsible for deleting them once no reader is using an older snapshot.
        """
        self.replace(self._fold(self.read()), self.note)
        folders = [
            JsonRecordStore(self._spark, f"{self._folder}/{kind}")
            for kind in ("data", "stale")
        ]
        current_path = self._state["writes"][0]["path"]
        return [
            f"{folder.path}/{name}"
            for folder in folders
            for name in folder.names()
            if name != current_path
        ]

    def _live_rows(
        self, writes: list[dict], key_filter: Column | str = "true"
    ) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"no finished table in {self._folder}")
        data_df = self._scan("data", writes).filter(key_filter)
        tombstones_df = self._scan("stale", writes[1:])
        if tombstones_df is None:
            return data_df.drop("write")
        join_keys = tombstones_df.drop("write").columns
        latest_deletes_df = (
            tombstones_df.filter(key_filter)
            .groupBy(*join_keys)
            .agg(F.max("write").alias("_taken_back"))
        )
        joined_df = join_lookup(data_df, latest_deletes_df, join_keys, "left")
        return joined_df.filter(col("write") >= coalesce("_taken_back", "write")).drop(
            "write", "_taken_back"
        )

    def _scan(self, kind: str, writes: list[dict]) -> DataFrame | None:
        """Read the ``data`` rows or ``stale`` keys of ``writes``, with a ``write`` column that sorts by version."""
        base_path = f"{self._folder}/{kind}"
        matching_writes = [write for write in writes if kind in write]
        if not matching_writes:
            return None
        schema = StructType.fromJson(matching_writes[-1][kind]).add("write", "string")
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/{write['path']}" for write in matching_writes]
        ).select(*schema.names)

    def _write(self, df: DataFrame, stale: DataFrame | None, level: int | None) -> dict:
        """Write rows and tombstones, and return their entry for the commit record.

        ``level`` is the compaction level. It is ``None`` for a full-table write, which only ``compact`` rewrites.
        """
        write = {
            "path": f"write=v{self.version + 1:012d}-{uuid4().hex}",
            "level": level,
        }
        if self.order_by:
            partitioned_df = (
                df
                if level == 0
                else df.repartitionByRange(self.order_by, xxhash64(*df.columns))
            )
            df = partitioned_df.sortWithinPartitions(
                *filter(None, [self._partition_by, self.order_by])
            )
        for kind, output_df, partition_by in (
            ("data", df, self._partition_by),
            ("stale", stale, None),
        ):
            if output_df is not None:
                output_df.write.parquet(
                    f"{self._folder}/{kind}/{write['path']}", partitionBy=partition_by
                )
                write[kind] = output_df.schema.jsonValue()
        return write

    def _commit(self, writes: list[dict], note: dict | None) -> None:
        state = {"version": self.version + 1, "note": note or {}, "writes": writes}
        self._commits.create(_record_name(state["version"]), state)
        self._state = state


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let each task write to a small number of ``partitions`` concurrently instead of sorting its rows first.

    Spark only exposes this as a session config, and falls back to sorting once the open file limit is reached.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_OPTION)
    spark.conf.set(_OPEN_FILES_OPTION, max(int(previous_limit), partitions + 1))
    try:
        yield
    finally:
        if int(previous_limit) <= partitions:
            spark.conf.set(_OPEN_FILES_OPTION, previous_limit)


def _record_name(version: int) -> str:
    return f"{version:012d}.json"
