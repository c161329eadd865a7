"""Fault injection helpers that fail a job after it writes a table's files but before it publishes them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from dockscore.sources.files import JsonRecordStore

STOP_MESSAGE = "stopped by the test"


def inject_publish_failure(versions: Mapping[str, int]):
    """Return a context manager that fails the commit of each table's given version. Tables are matched by path suffix."""
    original_create = JsonRecordStore.create

    def create_or_fail(store: JsonRecordStore, name: str, record: dict) -> None:
        if any(
            store.path.endswith(f"/{table}/commits") and record["version"] == version
            for table, version in versions.items()
        ):
            raise InterruptedError(STOP_MESSAGE)
        original_create(store, name, record)

    return patch.object(JsonRecordStore, "create", create_or_fail)


@contextmanager
def stopped_before_publishing(table: str, version: int = 1) -> Iterator[None]:
    with inject_publish_failure({table: version}), pytest.raises(
        InterruptedError, match=STOP_MESSAGE
    ):
        yield
