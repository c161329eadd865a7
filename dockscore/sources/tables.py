"""Load ERP tables from a folder, a catalog or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from dockscore.functions.text import ascii_upper, fold
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.schemas import (
    NON_REPORT_COLUMNS,
    SCHEMAS,
    SchemaError,
    SourceTable,
    conform_to_schema,
)

NameMapping = Mapping[str, SourceTable]

SNAPSHOT_TABLES = ("po_headers", "po_lines", "inventory_log", "item_master")

# ID, location and lot label columns across all source tables.
ID_COLUMNS = (
    "poh_id",
    "poh_rev",
    "supl_id",
    "item_id",
    "loc_id",
    "lot_comment",
    "xvar_to_loc",
    "xvar_supl_id",
    "xvar_po_id",
    "xvar_po_rev",
)


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def fingerprint_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(folder, name) for name in names])
    return "{}:{}".format(
        *files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


class ErpTables:
    """ERP source tables, loaded and validated lazily so that a job only needs the tables it reads.

    By default, tables and columns must use their canonical names, and all columns are required. With a ``mapping``,
    they are read using the ERP's names, and columns that no report uses are included only if explicitly mapped.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], reports_only: bool = False
    ):
        self._open_table = open_table
        self._reports_only = reports_only
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        mapping: NameMapping | None = None,
    ) -> ErpTables:
        """Load tables from ``<folder>/<name>.<format>``, each a file or folder in a self-describing format."""
        return cls._mapped(
            lambda name: spark.read.load(
                table_path(folder, name, file_format), file_format
            ),
            mapping,
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str | None = None,
        mapping: NameMapping | None = None,
    ) -> ErpTables:
        """Load tables or views from the session's catalogs, such as a JDBC catalog for the ERP database."""
        return cls._mapped(
            lambda name: spark.table(f"{namespace}.{name}" if namespace else name),
            mapping,
        )

    @classmethod
    def from_frames(
        cls, mapping: NameMapping | None = None, /, **frames: DataFrame
    ) -> ErpTables:
        return cls._mapped(frames.__getitem__, mapping)

    @classmethod
    def _mapped(
        cls, open_table: Callable[[str], DataFrame], mapping: NameMapping | None
    ) -> ErpTables:
        if mapping is None:
            return cls(open_table)
        if unknown_tables := set(mapping) - set(SCHEMAS):
            raise SchemaError(
                f"there are no tables {', '.join(sorted(unknown_tables))} to map"
            )

        def open_mapped_table(name: str) -> DataFrame:
            source = mapping.get(name, SourceTable(name))
            excluded_columns = set(NON_REPORT_COLUMNS.get(name, ())) - set(
                source.columns
            )
            return conform_to_schema(
                open_table(source.name), name, source, excluded_columns
            )

        return cls(open_mapped_table, reports_only=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._open_table(name)
            excluded_columns = (
                set(NON_REPORT_COLUMNS.get(name, ())) - set(df.columns)
                if self._reports_only
                else ()
            )
            self._opened[name] = conform_to_schema(df, name, left_out=excluded_columns)
        return self._opened[name]

    @property
    def headers(self) -> DataFrame:
        return self["po_headers"]

    @property
    def lines(self) -> DataFrame:
        return self["po_lines"]

    @property
    def log(self) -> DataFrame:
        return self["inventory_log"]

    @property
    def items(self) -> DataFrame:
        return self["item_master"]

    def require(self, *names: str) -> ErpTables:
        """Return only the named tables, validated eagerly so that a job fails before writing any output."""
        return ErpTables(
            {name: self[name] for name in names}.__getitem__, self._reports_only
        )

    def replace(self, **frames: DataFrame) -> ErpTables:
        """Return a copy with the given tables replaced."""
        return ErpTables(
            lambda name: frames[name] if name in frames else self[name],
            self._reports_only,
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], *names: str
    ) -> ErpTables:
        """Return a copy with ``func`` applied to the named tables, or to all tables if none are named."""
        target_names = names or SCHEMAS
        return ErpTables(
            lambda name: func(self[name]) if name in target_names else self[name],
            self._reports_only,
        )


def fold_ids(table: DataFrame) -> DataFrame:
    """Normalize ID columns to match a database collation that ignores case and trailing spaces.

    Descriptions are uppercased but not trimmed, because the item family is extracted by position.
    """
    normalizers = dict.fromkeys(ID_COLUMNS, fold) | {"xdesc": ascii_upper}
    return table.withColumns(
        {
            name: normalizers[name](col(name))
            for name in table.columns
            if name in normalizers
        }
    )


Source = str | ErpTables


def open_tables(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> ErpTables:
    """Resolve a job's ``source`` argument, either a folder of Parquet tables or an existing :class:`ErpTables`."""
    tables = (
        source
        if isinstance(source, ErpTables)
        else ErpTables.from_folder(spark, source)
    )
    return tables.transform(fold_ids) if settings.ignore_case else tables
