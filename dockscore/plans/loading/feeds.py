"""Incremental loads of the inventory log and order lines from their daily feeds.

The first run in an output folder does a full load of the source table; later runs only apply feeds.
Applying a feed is idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockscore.operators.joins import join_lookup, anti_join
from dockscore.operators.line_changes import (
    exclude_deleted_lines,
    get_newer_versions,
    with_initial_version,
)
from dockscore.operators.selection import LINE_KEY, get_entry_ids_in_range
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources import exports
from dockscore.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import SNAPSHOT_TABLES, ErpTables, Source, open_tables

POST_FEED_SETTINGS = DEFAULTS.but(as_of=datetime(2024, 4, 15, 10, tzinfo=UTC))


def log_export_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Load the log's text exports into the stored log, quarantining invalid lines.

    Reads the files in ``export_folder`` if given, otherwise the ``log_export_lines`` table. Returns the
    accepted records, with ``is_new`` flagging entries that are not in the source log.
    """
    tables = open_tables(spark, source)
    records, _ = _load_exports(
        spark, tables, resolve_output_folder(spark, output), export_folder
    )
    existing_ids = (
        get_entry_ids_in_range(tables.log, records)
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return join_lookup(records, existing_ids, ["entry_id"], "left").fillna(
        {"is_new": True}
    )


def po_lines_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed (inserts, updates and deletes) into the stored order lines and return the merged lines."""
    return _merge_changes(
        spark, open_tables(spark, source), resolve_output_folder(spark, output)
    )


def scorecard_from_feeds(
    spark: SparkSession,
    source: Source,
    settings: Settings = POST_FEED_SETTINGS,
    output: str | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: load the log exports, merge the line changes, then compute and publish the scorecard."""
    tables = open_tables(spark, source)
    tables.require(*SNAPSHOT_TABLES, "po_line_changes")
    folder = resolve_output_folder(spark, output)
    _, log = _load_exports(spark, tables, folder, export_folder)
    updated_tables = tables.replace(
        inventory_log=log, po_lines=_merge_changes(spark, tables, folder)
    )
    scorecard = Scoring.open(spark, updated_tables, settings).read_once().card
    return StoredTable(spark, f"{folder}/daily_scorecard").replace(
        scorecard, settings.describe()
    )


def _merge_changes(spark: SparkSession, tables: ErpTables, folder: str) -> DataFrame:
    changes = tables["po_line_changes"]
    lines_table = StoredTable(spark, f"{folder}/po_lines", order_by="poh_id")
    if not lines_table.exists:
        lines_table.replace(with_initial_version(tables.lines))
    newer_versions = materialize(
        get_newer_versions(changes, lines_table.look_up(changes.select(*LINE_KEY)))
    )
    if not newer_versions.isEmpty():
        lines_table.upsert(newer_versions, newer_versions.select(*LINE_KEY))
    return exclude_deleted_lines(lines_table.read())


def _load_exports(
    spark: SparkSession, tables: ErpTables, folder: str, export_folder: str | None
) -> tuple[DataFrame, DataFrame]:
    """Load the exports and return the accepted records and the updated stored log."""
    raw_lines = (
        exports.read_export_files(spark, export_folder)
        if export_folder
        else _round_trip_export_files(tables["log_export_lines"])
    )
    log_table = StoredTable(spark, f"{folder}/inventory_log")
    quarantine_table = StoredTable(spark, f"{folder}/rejected_lines")
    if not log_table.exists:
        log_table.replace(tables.log)
    parsed_lines = materialize(exports.parse_export_lines(raw_lines))
    rejected_lines = exports.summarize_rejected_lines(parsed_lines)
    quarantine_table.append(
        rejected_lines.join(quarantine_table.read(), "raw_line", "left_anti")
        if quarantine_table.exists
        else rejected_lines
    )
    records = materialize(exports.get_accepted_records(parsed_lines))
    log_table.append(
        anti_join(
            records, get_entry_ids_in_range(log_table.read(), records).distinct()
        ).sortWithinPartitions("entry_id")
    )
    return records, log_table.read()


def _round_trip_export_files(raw_lines: DataFrame) -> DataFrame:
    """Write a table of export lines to scratch files and read them back like any other export."""
    folder = f"{create_scratch_folder(raw_lines.sparkSession)}/exports"
    # A line with an embedded newline must still be read back as a single record.
    line_sep = (
        "\n"
        if raw_lines.filter(col("raw_line").contains("\n")).isEmpty()
        else f"<{uuid4().hex}>\n"
    )
    exports.write_export_files(raw_lines, folder, line_sep)
    return exports.read_export_files(raw_lines.sparkSession, folder, line_sep)
