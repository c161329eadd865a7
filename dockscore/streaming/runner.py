"""Shared streaming infrastructure: file sources and exactly-once micro-batch writes.

No job sets a watermark. Entries can be resent and backdated without limit, so dropping late data would make the
results depend on arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from dockscore.operators.ranges import key_granularity
from dockscore.settings import Settings
from dockscore.sources.files import JsonRecordStore
from dockscore.sources.schemas import SCHEMAS, conform_to_schema
from dockscore.sources.scratch import ScratchSpace, resolve_output_folder
from dockscore.sources.stored import StoredTable, unsorted_writes
from dockscore.sources.tables import fold_ids, table_path


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a stream.

    If ``inbox`` is set, the job streams Parquet files from that folder. Otherwise, it replays the source table in
    at least ``batches`` micro-batches. If ``interval`` is set, e.g. "5 minutes", the job keeps running. Otherwise,
    it processes the available data and stops, and the next run resumes from the checkpoint.
    """

    inbox: str | None = None
    batches: int = 3
    files_per_batch: int | None = None
    interval: str | None = None


REPLAY = Feed()


class MicroBatch:
    """A micro-batch with idempotent writes. Tables record their last batch, so a retry skips those already written.

    A table must therefore be written only after all tables whose updates depend on its previous state.

    Every action on ``arriving`` rereads the source, so jobs should use ``rows`` or materialize with :meth:`divide`.
    """

    def __init__(self, scratch: ScratchSpace, df: DataFrame, number: int):
        self.keep = scratch.keep
        self.arriving = df
        self.number = number

    @cached_property
    def rows(self) -> DataFrame:
        return self.keep(self.arriving)

    def divide(
        self, df: DataFrame, flag_columns: list[str], key: str
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` partitioned by the boolean ``flag_columns``, so that filters on them prune partitions.

        Returns the materialized DataFrame and the granularity of ``key`` for lookups, computed in the same pass.
        """
        observation = Observation()
        # Each flag has three possible partition values: true, false and null.
        with unsorted_writes(df.sparkSession, partitions=3 ** len(flag_columns)):
            materialized_df = self.keep(
                df.observe(observation, key_granularity(df, key).alias("grain")),
                flag_columns,
            )
        return materialized_df, observation.get["grain"]

    def stored(self, table: StoredTable, keys: DataFrame) -> list[DataFrame]:
        """Return the stored rows matching ``keys`` as a list to union, which is empty before the table's first batch."""
        return [self.keep(table.look_up(keys))] if table.exists else []

    def append(self, table: StoredTable, df: DataFrame) -> None:
        if self._is_due(table):
            table.append(df, {"batch": self.number})

    def append_new_entries(
        self, table: StoredTable, df: DataFrame, granularity: int | None = None
    ) -> None:
        """Append log entries, deduplicating by ``entry_id`` within the batch and against the table's full history."""
        entries_df = df.dropDuplicates(["entry_id"])
        if table.exists:
            existing_df = table.look_up(
                df.select(*dict.fromkeys(["entry_id", table.order_by])), granularity
            )
            entries_df = entries_df.join(existing_df, "entry_id", "left_anti")
        self.append(table, entries_df.select(*df.columns))

    def upsert(
        self, table: StoredTable, df: DataFrame, stale: DataFrame, **metadata: object
    ) -> None:
        if self._is_due(table):
            table.upsert(df, stale, {"batch": self.number, **metadata})

    def _is_due(self, table: StoredTable) -> bool:
        return "batch" not in table.note or table.note["batch"] < self.number


class StreamJob:
    """Manages a streaming job's output folder, including its tables, checkpoint and initial settings."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        settings: Settings,
        output: str | None,
        feed: Feed,
        **options,
    ):
        self._spark = spark
        self._settings = settings
        self._feed = feed
        self._folder = f"{resolve_output_folder(spark, output)}/{name}"
        self._records = JsonRecordStore(spark, self._folder)
        self._tables: list[StoredTable] = []
        initial_settings = self._once(
            "settings.json", lambda: settings.describe() | options
        )
        if initial_settings != settings.describe() | options:
            raise ValueError(
                f"{self._folder} holds a stream with other settings; name another output folder"
            )

    def table(self, name: str, **table_options) -> StoredTable:
        self._tables.append(
            StoredTable(self._spark, f"{self._folder}/{name}", **table_options)
        )
        return self._tables[-1]

    def follow(self, source: str, name: str) -> DataFrame:
        """Read table ``name`` as a streaming DataFrame."""
        feed = self._feed
        path = (
            feed.inbox
            or self._once(
                "replay.json", lambda: {"path": self._in_several_files(source, name)}
            )["path"]
        )
        file_count = len(
            self._spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
        )
        files_per_batch = feed.files_per_batch or (
            None if feed.inbox else max(file_count // feed.batches, 1)
        )
        # Read with the schema of any existing files so it can be validated and cast to the expected schema.
        reader = self._spark.readStream.schema(
            self._spark.read.parquet(path).schema if file_count else SCHEMAS[name]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = conform_to_schema(reader.parquet(path), name)
        return fold_ids(stream_df) if self._settings.ignore_case else stream_df

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` on each micro-batch. The job's tables are created even if no data arrives."""

        def handle_batch(batch_df: DataFrame, number: int) -> None:
            scratch = ScratchSpace(self._spark)
            try:
                process_batch(MicroBatch(scratch, batch_df, number))
            finally:
                scratch.release()

        trigger = (
            {"processingTime": self._feed.interval}
            if self._feed.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not all(table.exists for table in self._tables):
            handle_batch(self._spark.createDataFrame([], stream_df.schema), -1)

    def _once(self, name: str, build_record: Callable[[], dict]) -> dict:
        if not self._records.has(name):
            self._records.create(name, build_record())
        return self._records.read(name)

    def _in_several_files(self, source: str, name: str) -> str:
        """Return the table's path if it has a file per batch, otherwise the path of a copy split in row order."""
        source_df = self._spark.read.parquet(table_path(source, name))
        if len(source_df.inputFiles()) >= max(self._feed.batches, 2):
            return table_path(source, name)
        replay_path = f"{self._folder}/replay-{uuid4().hex}"
        rows_per_file = math.ceil(source_df.count() / self._feed.batches)
        conform_to_schema(source_df, name).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(replay_path)
        return replay_path
