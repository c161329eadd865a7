"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockscore.sources.files import get_file_system, to_hadoop_path

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockscore-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder for a job's tables: ``output`` if given, otherwise a new path in the shared folder."""
    return output or f"{get_shared_folder(spark)}/dockscore/output-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/dockscore/scratch-{uuid4().hex}"
    fs = get_file_system(spark, folder)
    path = to_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


class ScratchSpace:
    """Scratch tables that a loop or stream can clean up incrementally instead of at application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def keep(
        self, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Materialize ``rows`` in a new scratch table.

        This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
        statistics for choosing a join strategy. Columns in ``partition_by`` come last.
        """
        self._folders.append(create_scratch_folder(self._spark))
        rows.write.mode("append").parquet(self._folders[-1], partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(self._folders[-1])

    def release(self, keep_last: int = 0) -> None:
        """Delete the tables written by this instance, except for the most recent ``keep_last``."""
        while len(self._folders) > keep_last:
            folder = self._folders.pop(0)
            fs = get_file_system(self._spark, folder)
            path = to_hadoop_path(self._spark, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table that lasts until the application exits."""
    return ScratchSpace(rows.sparkSession).keep(rows)
