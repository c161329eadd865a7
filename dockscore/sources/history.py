"""Read a delivery or lot history stored by an earlier job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.settings import Settings
from dockscore.sources.stored import StoredTable

# A history covers all dates and families and contains no scores, so these settings may differ at read time.
_READ_TIME_SETTINGS = ("as_of", "lookback_days", "lead_standard_days", "family")


def read_history(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Read the stored history, raising ``ValueError`` if it was built with incompatible settings."""
    table = StoredTable(spark, folder)
    history_df = table.read()
    expected = settings.describe().items()
    if mismatched := [
        key
        for key, value in expected
        if key not in _READ_TIME_SETTINGS and table.note.get(key) != value
    ]:
        raise ValueError(
            f"the history in {folder} was built under other settings: {', '.join(mismatched)}"
        )
    return history_df
