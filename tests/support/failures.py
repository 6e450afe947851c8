"""Fault injection helpers that simulate interrupted commits and task failures."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from linkvox.storage.files import claim


def fail_at_commit(
    commit_number: int, after_marker: bool = False
) -> AbstractContextManager:
    """Fail the given commit (1-based, counted within this context) after all its data has been written."""
    commit_counter = count(1)

    def claim_or_fail(spark, folder: str, name: str) -> bool:
        if next(commit_counter) != commit_number:
            return claim(spark, folder, name)
        if after_marker:
            claim(spark, folder, name)
        raise InterruptedError("stopped by the test")

    return patch("linkvox.storage.commits.claim", claim_or_fail)


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
