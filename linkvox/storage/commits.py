"""Atomic appends to a folder of Parquet data."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkvox.storage.files import claim, glob_names
from linkvox.storage.workspace import read_partitioned


class CommitConflictError(RuntimeError):
    """Another writer already used this commit number. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered commits under `folder`, using first-committer-wins optimistic concurrency.

    Each attempt writes to unique paths and becomes visible once it claims its commit number. Orphaned
    files from aborted attempts are never read, so no data has to be moved or deleted, and readers always
    see a consistent snapshot.
    """

    spark: SparkSession
    folder: str

    def commits(self) -> dict[int, str]:
        """Return the names of completed commits, keyed by commit number in ascending order."""
        commit_names = glob_names(
            self.spark, f"{self.folder}/_commits", "[0-9]*/[0-9]*"
        )
        return {
            int(commit_name.split("-")[0]): commit_name for commit_name in commit_names
        }

    def last_number(self) -> int:
        """Return the highest completed commit number, or 0 if there are no commits."""
        return max(self.commits(), default=0)

    @contextmanager
    def attempt(self, number: int, replayable: bool = False) -> Iterator[str]:
        """Yield a unique commit name and finalize the commit if the block exits without an error.

        Raises `CommitConflictError` if `number` is already committed, unless `replayable` is set to indicate
        that every attempt with this number writes the same data.
        """
        commit_name = f"{number:010d}-{uuid.uuid4().hex}"
        yield commit_name
        if (
            not claim(self.spark, f"{self.folder}/_commits/{number:010d}", commit_name)
            and not replayable
        ):
            raise CommitConflictError(
                f"commit {number} of {self.folder} was finished by another writer"
            )

    def path(self, commit_name: str, table: str = "rows") -> str:
        """Return the data path of `table` for the given commit."""
        return f"{self.folder}/{table}/commit={commit_name}"

    def write(self, number: int, df: DataFrame, replayable: bool = False) -> None:
        """Write `df` and commit it under `number`."""
        with self.attempt(number, replayable) as commit_name:
            df.write.parquet(self.path(commit_name))

    def read(
        self,
        schema: str,
        table: str = "rows",
        numbers: Iterable[int] | None = None,
        divided: bool = False,
    ) -> DataFrame:
        """Read `table` from the given commits, or all commits by default. Set `divided` for a partitioned table."""
        commits = self.commits()
        paths = [
            self.path(commits[number], table)
            for number in (commits if numbers is None else numbers)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if divided:
            return read_partitioned(
                self.spark, StructType.fromDDL(schema), f"{self.folder}/{table}", paths
            )
        return self.spark.read.schema(schema).parquet(*paths)
