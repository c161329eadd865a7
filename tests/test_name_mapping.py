"""Tests for mapping ERP-specific table and column names. All source names are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from dockscore import ErpTables, SourceTable, cli
from dockscore.plans.scorecard.reports import combined_reports, scorecard_case_blind
from dockscore.sources.schemas import NON_REPORT_COLUMNS, SchemaError
from dockscore.sources.tables import SNAPSHOT_TABLES
from tests.compare import assert_matches_sql


@pytest.fixture
def mapping(hostile, tmp_path) -> dict[str, SourceTable]:
    """Write renamed tables with renamed, reordered columns and a misleading extra column, and return the mapping."""
    source_tables = {}
    for table_index, name in enumerate(SNAPSHOT_TABLES):
        table = pq.read_table(f"{hostile}/{name}.parquet").drop_columns(
            list(NON_REPORT_COLUMNS.get(name, ()))
        )
        source_tables[name] = SourceTable(
            f"T{table_index}",
            {column: f"Col. {i}" for i, column in enumerate(table.column_names)},
        )
        renamed = table.select(table.column_names[::-1]).rename_columns(
            dict(source_tables[name].columns)
        )
        pq.write_table(
            renamed.append_column("job_id", [[0.5] * len(table)]),
            tmp_path / f"T{table_index}.parquet",
        )
    return source_tables


def test_cli_runs_reports_with_mapping_file(
    spark, hostile, mapping, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    mapping_path = tmp_path / "names.json"
    result_path = str(tmp_path / "result")
    mapping_path.write_text(
        json.dumps({table: source._asdict() for table, source in mapping.items()})
    )
    cli.main(
        [
            "run",
            "combined_reports",
            str(tmp_path),
            "--mapping",
            str(mapping_path),
            "--result",
            result_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(result_path), "combined_reports", hostile)


def test_case_insensitive_scorecard_supports_mapped_tables(
    spark, hostile, mapping, tmp_path
):
    tables = ErpTables.from_folder(spark, str(tmp_path), mapping=mapping)
    assert_matches_sql(
        scorecard_case_blind(spark, tables), "scorecard_case_blind", hostile
    )


def test_schema_errors_use_source_names(spark, mapping, tmp_path):
    mapping["item_master"].columns.update(item_type="Col. 0", xdesc="Text")
    with pytest.raises(
        SchemaError, match="^T3: Col. 0 is string, expected int; Text is missing$"
    ):
        combined_reports(
            spark, ErpTables.from_folder(spark, str(tmp_path), mapping=mapping)
        )


def test_all_columns_are_required_without_mapping(spark, hostile):
    tables = ErpTables.from_folder(spark, hostile)
    with pytest.raises(SchemaError, match="entry_id is missing"):
        combined_reports(
            spark, tables.replace(inventory_log=tables.log.drop("entry_id"))
        )
