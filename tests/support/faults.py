"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from shelfcast.sources.files import Folder


class InjectedFailureError(Exception):
    pass


@contextmanager
def stopping_at(table: str, *, published: bool = False) -> Iterator[None]:
    """Fail a job once ``table``'s files are written: just before the commit, or just after it if ``published``."""
    original_publish = Folder.publish_text

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        if published or f"/{table}/" not in folder.path:
            original_publish(folder, name, text)
        if f"/{table}/" in folder.path:
            raise InjectedFailureError(table)

    with patch.object(Folder, "publish_text", failing_publish):
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that makes its tasks fail at execution time."""
    return df.repartition(2).filter("assert_true(rand() < 0, 'made to fail') IS NULL")
