"""Read and parse the transaction log's daily text exports.

Spark's CSV reader tolerates malformed lines by trimming, padding and guessing. These exports are parsed strictly:
any line that is not exactly one well-formed record is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructField

from dockscore.sources.schemas import INSTANT, INVENTORY_LOG

HEADER_LINE = ",".join(INVENTORY_LOG.names)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking and stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_FIELD_FORMATS = {
    "entry_id": r"-?[0-9]+",
    "posted_at": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "tran_type": r"-?[0-9]+",
    "qty": r"-?[0-9]+(\.[0-9]{1,5})?",
}
_REQUIRED_FIELDS = ("entry_id", "posted_at")


def write_export_files(lines_df: DataFrame, folder: str, line_sep: str = "\n") -> None:
    """Write export lines as text files, partitioned by export.

    Each partition is named with a sanitized prefix of the export's name and a hash of the full name. Every line is
    preceded by an empty line, because the reader would strip a byte-order mark from the first line of a file.
    """
    name_prefix = substring(regexp_replace("file_name", "[^A-Za-z0-9.]+", "_"), 1, 60)
    export_key = concat_ws("-", name_prefix, md5("file_name"))
    output_df = lines_df.select(
        export_key.alias("export"), concat(lit(line_sep), "raw_line")
    )
    output_df.write.partitionBy("export").text(folder, lineSep=line_sep)


def read_export_files(
    spark: SparkSession, folder: str, line_sep: str = "\n"
) -> DataFrame:
    """Recursively read the files in ``folder``, returning each ``raw_line`` with its ``source_file``."""
    lines_df = spark.read.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("raw_line")
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the inventory log schema, skipping headers and empty lines.

    Rejected lines get a ``reason`` and retain their ``raw_line`` and ``source_file``. All three columns are
    null for accepted lines.
    """
    line = col("raw_line")
    field_count = len(INVENTORY_LOG)
    split_df = lines_df.filter(~line.isin("", HEADER_LINE)).withColumn(
        "fields",
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
    )
    unquoted_df = split_df.withColumns(
        {
            f"{name}_text": _unquote(get("fields", index))
            for index, name in enumerate(INVENTORY_LOG.names)
        }
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _parse_field(field) for field in INVENTORY_LOG}
    )
    field_errors = [
        when(
            col(name).isNull()
            & (col(f"{name}_text").isNotNull() | (name in _REQUIRED_FIELDS)),
            f"bad_{name}",
        )
        for name in _FIELD_FORMATS
    ]
    reason = coalesce(
        when(array_join("fields", ",") != line, "bad_quoting"),
        when(size("fields") != field_count, "wrong_field_count"),
        *field_errors,
    )
    rejection_columns = [
        when(col("reason").isNotNull(), col(name)).alias(name)
        for name in lines_df.columns
    ]
    return typed_df.withColumn("reason", reason).select(
        *INVENTORY_LOG.names, "reason", *rejection_columns
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, deduplicated."""
    return (
        parsed_df.filter(col("reason").isNull()).select(*INVENTORY_LOG.names).distinct()
    )


def summarize_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return each distinct rejected line with its reason, occurrence count and first source file."""
    grouped_rejects = parsed_df.filter(col("reason").isNotNull()).groupBy(
        "raw_line", "reason"
    )
    return grouped_rejects.agg(
        count("*").alias("copies"), F.min("source_file").alias("source_file")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_field(field: StructField) -> Column:
    text = col(f"{field.name}_text")
    if field.name not in _FIELD_FORMATS:
        return text
    cast_input = concat(text, lit("Z")) if field.dataType == INSTANT else text
    return when(
        text.rlike(rf"\A{_FIELD_FORMATS[field.name]}\z"),
        cast_input.try_cast(field.dataType),
    )
