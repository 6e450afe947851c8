"""A persistent link graph, updated incrementally from wiki edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.operators.links.updates import (
    PAGE_VERSION_SCHEMA,
    dump_to_versions,
    updates_to_versions,
    latest_versions,
)
from linkvox.storage.commits import CommitLog
from linkvox.storage.merged_table import MergedTable


class PageStore:
    """Stores the latest version of each page. Deletions are kept as tombstones so older edits cannot restore a page."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergedTable(
            CommitLog(spark, folder), PAGE_VERSION_SCHEMA, latest_versions
        )

    def load_dump(self, lines: DataFrame) -> None:
        """Load the accepted pages from a wiki dump. Any edit takes precedence over them."""
        self._table.merge(dump_to_versions(lines))

    def merge_updates(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, which may be late, duplicated or out of order."""
        self._table.merge(updates_to_versions(updates))

    def versions(self) -> DataFrame:
        """Return `(page, update_id, deleted, links)` for every page, including deleted ones."""
        return self._table.read().drop("edited_at")

    def pages(self) -> DataFrame:
        """Return `(page, links, update_id)` for pages that are not deleted."""
        return (
            self.versions()
            .filter(~F.col("deleted"))
            .select("page", "links", "update_id")
        )
