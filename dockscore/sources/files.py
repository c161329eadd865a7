"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class JsonRecordStore:
    """A folder of small JSON records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = to_hadoop_path(spark, path)
        self._files = get_file_system(spark, path)

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Return the highest record number, or 0 if there are no records.

        Uses binary search instead of listing the folder, so records must be numbered from 1 without gaps.
        """
        upper_bound = 1
        while self.has(format_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(format_name(n)),
        )

    def read(self, name: str) -> dict:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return json.loads(
                bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
            )
        finally:
            stream.close()

    def create(self, name: str, record: dict) -> None:
        """Write a record to a temporary file and rename it once complete, never overwriting an existing record."""
        temp_path = self._path.suffix(f"/{uuid4().hex}.draft")
        target_path = self._path.suffix(f"/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run in the meantime"
            )


def to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str):
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
