"""Split the source tables into clean and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from dockscore.operators import validation
from dockscore.operators.joins import union_by_name
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import resolve_output_folder
from dockscore.sources.stored import StoredTable, unsorted_writes
from dockscore.sources.tables import SNAPSHOT_TABLES, ErpTables, Source, open_tables


def source_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Quarantine the source rows that would break or distort a report, and count them by rule.

    Each table is written once, with a ``clean`` and a ``quarantine`` partition, so the two always add up to
    the input and are published together.
    """
    tables = open_tables(spark, source, settings).require(*SNAPSHOT_TABLES)
    folder = resolve_output_folder(spark, output)
    results = {
        "po_headers": validation.check_headers(tables.headers),
        "po_lines": validation.check_lines(
            tables.lines, tables.headers, tables.items, settings
        ),
        "inventory_log": validation.check_log(tables.log, tables.items),
        "item_master": validation.check_items(tables.items),
    }
    partition_expr = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    violation_counts = []
    for table_name, result in results.items():
        with unsorted_writes(spark, partitions=2):
            stored_rows = _get_validated_table(spark, folder, table_name).replace(
                result.rows.withColumn("part", partition_expr)
            )
        violation_counts.append(
            validation.count_violations(
                validation.ValidationResult(stored_rows, result.rules), table_name
            )
        )
    return union_by_name(*violation_counts)


def read_clean_tables(spark: SparkSession, output: str) -> ErpTables:
    """Return the rows that passed validation, as a source for any job."""
    return ErpTables(
        lambda table_name: _read_partition(spark, output, table_name, "clean")
    )


def read_quarantine(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Return a table's rows that failed validation, each with its ``broken_rules``."""
    return _read_partition(spark, output, table_name, "quarantine")


def _get_validated_table(
    spark: SparkSession, folder: str, table_name: str
) -> StoredTable:
    return StoredTable(spark, f"{folder}/validated/{table_name}", partition_by="part")


def _read_partition(
    spark: SparkSession, folder: str, table_name: str, partition: str
) -> DataFrame:
    return (
        _get_validated_table(spark, folder, table_name)
        .read()
        .filter(col("part") == partition)
        .drop("part")
    )
