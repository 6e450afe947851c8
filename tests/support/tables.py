"""Reference data loaded from a directory of input tables without Spark."""

import re
from collections import defaultdict
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from linkvox.sources.tables import SCHEMAS
from tests.support import plain_links, plain_voxels
from tests.support.compare import collect_rows
from tests.support.tiffs import read_tiff


class ReferenceTables:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'"
            )

    def arrow(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        return collect_rows(self.arrow(sql))

    @cached_property
    def dump(self) -> list[tuple]:
        """Parsed dump lines as `(line_id, page, status, hrefs)` tuples."""
        return [
            (line_id, *plain_links.parse_line(line))
            for line_id, _, line in self.rows("FROM dump_lines")
        ]

    @cached_property
    def dump_pages(self) -> dict[str, set[str]]:
        pages = defaultdict(set)
        for _, page, status, hrefs in self.dump:
            if status == "accepted":
                pages[page] |= plain_links.outlinks(page, hrefs)
        return dict(pages)

    @cached_property
    def updates(self) -> list[dict]:
        """Deduplicated updates with a non-null `edited_at`, oldest first, with `page`, `links` and `usable` added."""
        query = "SELECT DISTINCT * FROM dump_updates WHERE edited_at IS NOT NULL"
        updates = self.arrow(f"{query} ORDER BY edited_at, update_id")
        parsed = []
        for update in updates.to_pylist():
            page, status, hrefs = plain_links.parse_line(update["line"])
            is_valid = status == "accepted" or (
                update["deleted"] and status == "malformed"
            )
            links = (
                plain_links.outlinks(page, hrefs)
                if is_valid and not update["deleted"]
                else set()
            )
            parsed.append({**update, "page": page, "usable": is_valid, "links": links})
        return parsed

    @cached_property
    def winners(self) -> dict[str, dict]:
        return {update["page"]: update for update in self.updates if update["usable"]}

    @cached_property
    def edited_pages(self) -> dict[str, set[str]]:
        unchanged = {
            page: links
            for page, links in self.dump_pages.items()
            if page not in self.winners
        }
        return unchanged | {
            page: update["links"]
            for page, update in self.winners.items()
            if not update["deleted"]
        }

    @cached_property
    def crawl(self) -> plain_links.Graph:
        return plain_links.Graph(self.rows("SELECT src, dst FROM page_links"))

    @cached_property
    def true_ranks(self) -> dict[str, float]:
        return plain_links.pagerank(self.crawl.nodes, self.crawl.links, iterations=100)

    @cached_property
    def files(self) -> dict[str, np.ndarray | None]:
        return {
            name: read_tiff(content)
            for name, content in self.rows("SELECT file_name, content FROM stack_files")
        }

    @cached_property
    def stacks(self) -> dict[tuple[int, str], np.ndarray | None]:
        matches = filter(
            None,
            (
                re.fullmatch(r"([1-9][0-9]{0,17})_(image|dist)\.tiff", name)
                for name in self.files
            ),
        )
        return {(int(match[1]), match[2]): self.files[match[0]] for match in matches}

    @cached_property
    def readable_stacks(self) -> dict[tuple[int, str], np.ndarray]:
        return {
            key: volume for key, volume in self.stacks.items() if volume is not None
        }

    @cached_property
    def pairs(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        pairs = {}
        for (volume_id, kind), image in self.readable_stacks.items():
            distance = self.stacks.get((volume_id, "dist"))
            if (
                kind == "image"
                and distance is not None
                and distance.shape == image.shape
            ):
                pairs[volume_id] = image, distance
        return pairs

    @cached_property
    def stack_records(self) -> dict[int, list[tuple]]:
        """The 21x21x7 records of each valid volume as `(x, y, z, label, checksum)` tuples."""
        return {
            volume_id: [
                (*row[:4], plain_voxels.checksum(row[4]))
                for row in plain_voxels.records(*pair, (21, 21, 7))
            ]
            for volume_id, pair in self.pairs.items()
        }

    @cached_property
    def image(self) -> dict[tuple, int]:
        return {
            row[:4]: row[4]
            for row in self.rows("FROM image_voxels WHERE value IS NOT NULL")
        }

    @cached_property
    def distances(self) -> dict[tuple, int]:
        return {
            row[:4]: row[4]
            for row in self.rows("FROM distance_voxels WHERE value IS NOT NULL")
        }

    @cached_property
    def vectors(self) -> dict[tuple, np.ndarray]:
        """The 5x5x3 neighbourhood vector of each image voxel that has one."""
        return plain_voxels.vectors(self.image, (5, 5, 3))

    @cached_property
    def labels(self) -> dict[tuple, int | None]:
        """The label of each voxel in `vectors`."""
        return {
            key: plain_voxels.label(self.distances.get(key)) for key in self.vectors
        }
