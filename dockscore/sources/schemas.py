"""Source table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Container, Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dockscore.functions.numbers import QUANTITY_TYPE

TEXT = StringType()
CODE = IntegerType()
NUMBER = LongType()
INSTANT = TimestampType()
UNIT_PRICE = DecimalType(20, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ITEM_MASTER = _build_schema(item_id=TEXT, item_type=CODE, item_status=CODE, xdesc=TEXT)
PO_HEADERS = _build_schema(
    poh_id=TEXT,
    poh_rev=TEXT,
    po_status=CODE,
    supl_id=TEXT,
    supl_name=TEXT,
    ord_date=TEXT,
    job_id=TEXT,
    loc_id=TEXT,
)
PO_LINES = _build_schema(
    poh_id=TEXT,
    poh_rev=TEXT,
    pod_id=NUMBER,
    d_type=CODE,
    d_status=CODE,
    job_id=TEXT,
    loc_id=TEXT,
    item_id=TEXT,
    ordered=QUANTITY_TYPE,
    received=QUANTITY_TYPE,
    price=UNIT_PRICE,
)
INVENTORY_LOG = _build_schema(
    entry_id=NUMBER,
    posted_at=INSTANT,
    tran_date=TEXT,
    tran_type=CODE,
    item_id=TEXT,
    rev_id=TEXT,
    qty=QUANTITY_TYPE,
    job_id=TEXT,
    loc_id=TEXT,
    xvar_to_loc=TEXT,
    lot_comment=TEXT,
    xvar_supl_id=TEXT,
    xvar_po_id=TEXT,
    xvar_po_rev=TEXT,
)
PO_LINE_CHANGES = StructType(
    _build_schema(change_id=NUMBER, changed_at=INSTANT, change_op=TEXT).fields
    + PO_LINES.fields
)
LOG_EXPORT_LINES = _build_schema(line_id=NUMBER, file_name=TEXT, raw_line=TEXT)

SCHEMAS = {
    "item_master": ITEM_MASTER,
    "po_headers": PO_HEADERS,
    "po_lines": PO_LINES,
    "inventory_log": INVENTORY_LOG,
    "po_line_changes": PO_LINE_CHANGES,
    "log_export_lines": LOG_EXPORT_LINES,
}

# Columns not used by any of the three reports.
NON_REPORT_COLUMNS = {
    "po_headers": ("supl_name", "job_id", "loc_id"),
    "po_lines": ("job_id", "loc_id"),
    "inventory_log": ("entry_id", "posted_at", "rev_id", "job_id", "xvar_po_rev"),
}


class SourceTable(NamedTuple):
    """A table's name in the ERP, with ``columns`` mapping canonical column names to ERP names where they differ."""

    name: str
    columns: Mapping[str, str] = MappingProxyType({})


class SchemaError(ValueError):
    """Raised when a source table is missing an expected column or has an incompatible column type."""


def conform_to_schema(
    df: DataFrame,
    name: str,
    source: SourceTable | None = None,
    left_out: Container[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to match the schema of table ``name``, excluding those in ``left_out``.

    Raises :class:`SchemaError` listing every missing or incompatible column by its name in ``source``.
    """
    source = source or SourceTable(name)
    if unknown_columns := set(source.columns) - set(SCHEMAS[name].names):
        raise SchemaError(
            f"{name} has no columns {', '.join(sorted(unknown_columns))} to map"
        )
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_fields = [
        (source.columns.get(f.name, f.name), f)
        for f in SCHEMAS[name]
        if f.name not in left_out
    ]
    errors = [
        (
            f"{source_col} is {actual_types[source_col].simpleString()}, expected {field.dataType.simpleString()}"
            if source_col in actual_types
            else f"{source_col} is missing"
        )
        for source_col, field in expected_fields
        if not _is_compatible_type(actual_types.get(source_col), field.dataType)
    ]
    if errors:
        raise SchemaError(f"{source.name}: {'; '.join(errors)}")
    if not source.columns and df.schema.simpleString() == SCHEMAS[name].simpleString():
        return df
    return df.select(
        *[
            _cast_to_field(source_col, field, actual_types[source_col])
            for source_col, field in expected_fields
        ]
    )


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    """Check type compatibility. Extract tools vary in integer width, decimal precision and use of NTZ for UTC times."""
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DecimalType):
        return isinstance(actual, DecimalType) and actual.scale <= expected.scale
    return actual == expected or (
        expected == INSTANT and isinstance(actual, TimestampNTZType)
    )


def _cast_to_field(
    source_col: str, field: StructField, actual_type: DataType
) -> Column:
    value = col(f"`{source_col.replace('`', '``')}`")
    if isinstance(actual_type, TimestampNTZType):
        value = concat(value.cast("string"), lit("Z"))
    return value.cast(field.dataType).alias(field.name)
