"""Distribute this package to Spark's Python workers and qualify the paths passed to them."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from dockscore.sources.files import get_file_system, to_hadoop_path
from dockscore.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the session's Python workers, unless it was itself loaded from an archive."""
    package_root = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_root.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_root.rglob("*.py"):
                archive.write(module, module.relative_to(package_root.parent))
        path = qualify_path(
            spark,
            f"{create_scratch_folder(spark)}/{package_root.name}-{uuid4().hex}.zip",
        )
        stream = get_file_system(spark, path).create(to_hadoop_path(spark, path))
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the scheme and root that Spark would resolve it against."""
    return (
        get_file_system(spark, path)
        .makeQualified(to_hadoop_path(spark, path))
        .toString()
    )
