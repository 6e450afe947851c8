"""Merge-on-read tables that are updated incrementally in batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkvox.storage.commits import CommitLog

FOLD_EVERY = 8


def _commit_span(number: int) -> int:
    """Return how many merges commit `number` covers: the largest power of FOLD_EVERY that divides it."""
    return (
        FOLD_EVERY * _commit_span(number // FOLD_EVERY)
        if number % FOLD_EVERY == 0
        else 1
    )


def _covering_commits(last: int, after: int = 0) -> list[int]:
    """Return the minimal list of commits that covers merges `after` + 1 through `last`."""
    return (
        [last, *_covering_commits(last - _commit_span(last), after)]
        if last > after
        else []
    )


@dataclass(frozen=True)
class MergedTable:
    """A table defined by applying `combine` to all batches, e.g. to get the latest row or the sum per key.

    `combine` must not depend on row order or batch boundaries. This lets a merge write only its own
    batch, with commits combined at read time. Every 8th merge compacts the last 8 into one commit,
    every 64th the last 64, and so on, so readers open few directories and write amplification is
    logarithmic.
    """

    log: CommitLog
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, batch: DataFrame, number: int | None = None) -> None:
        """Merge `batch` atomically. Readers see the previous snapshot until the merge completes.

        If merging a batch twice would double-count it, number the batches from 1: each number is applied once.
        If two unnumbered merges run concurrently, the one that finishes last raises `CommitConflictError`.
        """
        replayable = number is not None
        number = number or self.log.last_number() + 1
        prior_df = self.log.read(
            self.schema,
            numbers=_covering_commits(number - 1, after=number - _commit_span(number)),
        )
        self.log.write(
            number,
            self.combine(prior_df.unionByName(batch.select(prior_df.columns))),
            replayable,
        )

    def read(self, combined: bool = True) -> DataFrame:
        """Read the current snapshot. Callers that combine rows anyway can pass `combined=False` to avoid a shuffle."""
        commit_numbers = _covering_commits(self.log.last_number())
        df = self.log.read(self.schema, numbers=commit_numbers)
        return self.combine(df) if combined and len(commit_numbers) > 1 else df
