"""Brute-force expected results for queries that cannot be expressed in SQL. Each function is named after its query."""

import re
from collections import Counter, defaultdict
from datetime import timezone

import numpy as np

from tests.support import plain_links, plain_voxels
from tests.support.built_tables import make_timestamp
from tests.support.tables import ReferenceTables
from tests.support.tiffs import describe_tiff


def _links(adjacency: dict[str, set[str]]) -> set[tuple[str, str]]:
    return {(page, target) for page, targets in adjacency.items() for target in targets}


def _ranks(adjacency: dict[str, set[str]]) -> dict[str, float]:
    return plain_links.pagerank(adjacency, _links(adjacency))


def rank_page_dump(tables: ReferenceTables):
    return plain_links.top(_ranks(tables.dump_pages))


def rank_page_dump_legacy(tables: ReferenceTables):
    links = []
    for _, page, _, hrefs in tables.dump:
        targets = Counter(filter(None, map(plain_links.target, hrefs or []))) - Counter(
            [page]
        )
        links += [(page, target) for target in targets]
    return plain_links.top(plain_links.pagerank(tables.dump_pages, links, iterations=9))


def build_link_graph(tables: ReferenceTables):
    adjacency = {
        target: set() for _, target in _links(tables.dump_pages)
    } | tables.dump_pages
    return [
        (page, sorted(targets), len(targets)) for page, targets in adjacency.items()
    ]


def build_search_index(tables: ReferenceTables):
    ranks = _ranks(tables.dump_pages)
    postings = defaultdict(dict)
    for (_, page, status, _), (*_, line) in zip(
        tables.dump, tables.rows("FROM dump_lines")
    ):
        for word in plain_links.content_words(line) if status == "accepted" else []:
            postings[word][page] = ranks[page]
    for word, page_ranks in postings.items():
        yield from (
            (word, page, position, rank)
            for position, page, rank in plain_links.top(page_ranks, len(page_ranks))
        )


def dump_line_audit(tables: ReferenceTables):
    for line_id, page, status, hrefs in tables.dump:
        counts = (
            (None, None)
            if hrefs is None
            else (len(hrefs), len(plain_links.outlinks(page, hrefs)))
        )
        yield line_id, page, status, *counts


def extract_anchors(tables: ReferenceTables):
    for line_id, page, _, hrefs in tables.dump:
        for position, href in enumerate(hrefs or [], start=1):
            yield line_id, position, page, href, plain_links.decode(
                href
            ), plain_links.target(href)


def extract_links_lenient(tables: ReferenceTables):
    anchor_pattern = re.compile(
        r"""<a\s(?:[^>]*?\s)??href\s*=\s*(?:"([^"]*)"|'([^']*)')""",
        re.IGNORECASE | re.ASCII,
    )
    for page_id, _, html in tables.rows("FROM pages"):
        href_counts = Counter(
            plain_links.decode(double_quoted or single_quoted)
            for double_quoted, single_quoted in anchor_pattern.findall(html or "")
        )
        yield from (
            (page_id, href[1:], count)
            for href, count in href_counts.items()
            if href[:1] == "/" and href[1:]
        )


def dangling_pages(tables: ReferenceTables):
    malformed = {page for _, page, status, _ in tables.dump if status == "malformed"}
    in_degrees = Counter(target for _, target in _links(tables.dump_pages))
    for page, targets, _ in build_link_graph(tables):
        if not targets:
            reason = (
                "no_links"
                if page in tables.dump_pages
                else "malformed" if page in malformed else "absent"
            )
            yield page, reason, in_degrees[page]


def merge_dump_updates(tables: ReferenceTables):
    for page, targets in tables.edited_pages.items():
        yield page, sorted(targets), tables.winners.get(page, {}).get("update_id")


def link_changes(tables: ReferenceTables):
    old = _links(tables.dump_pages)
    new = _links(tables.edited_pages)
    return [
        (
            *link,
            "added" if link in new else "removed",
            tables.winners[link[0]]["update_id"],
        )
        for link in old ^ new
    ]


def rerank_after_updates(tables: ReferenceTables):
    old = _ranks(tables.dump_pages)
    new = _ranks(tables.edited_pages)
    return [(page, old.get(page), new.get(page)) for page in old | new]


def link_cores(tables: ReferenceTables):
    return tables.crawl.cores()


def link_islands(tables: ReferenceTables):
    return tables.crawl.islands()


def strong_components(tables: ReferenceTables):
    return tables.crawl.strong_components()


def click_depth(tables: ReferenceTables):
    return tables.crawl.click_paths()


def stream_link_graph(tables: ReferenceTables):
    return _links(tables.dump_pages)


def stream_page_upserts(tables: ReferenceTables):
    return [
        (page, latest["update_id"], latest["deleted"], sorted(latest["links"]))
        for page, latest in tables.winners.items()
    ]


def stream_update_health(tables: ReferenceTables):
    daily_counts = defaultdict(Counter)
    for update in tables.updates:
        counts = daily_counts[update["edited_at"].astimezone(timezone.utc).date()]
        counts[
            (
                "rejected"
                if not update["usable"]
                else "deletions" if update["deleted"] else "edits"
            )
        ] += 1
        counts["late"] += (
            update["received_at"] - update["edited_at"]
        ).total_seconds() > 3600
    return [
        (day, counts["edits"], counts["deletions"], counts["rejected"], counts["late"])
        for day, counts in daily_counts.items()
    ]


def scan_page_dump(tables: ReferenceTables):
    return tables.rows("SELECT coalesce(line, '') FROM dump_lines")


def drop_malformed_pages(tables: ReferenceTables):
    return [
        (line_id, page)
        for line_id, page, status, _ in tables.dump
        if status == "accepted"
    ]


def extract_links(tables: ReferenceTables):
    return [row[:3] for row in decode_links(tables)]


def decode_links(tables: ReferenceTables):
    return [
        (line_id, page, href, decoded)
        for line_id, _, page, href, decoded, _ in extract_anchors(tables)
    ]


def filter_article_links(tables: ReferenceTables):
    return [row[:4] for row in link_target_name(tables)]


def link_target_name(tables: ReferenceTables):
    return [
        (line_id, *rest) for line_id, _, *rest in extract_anchors(tables) if rest[-1]
    ]


def link_graph(tables: ReferenceTables):
    accepted = [
        (page, hrefs) for _, page, status, hrefs in tables.dump if status == "accepted"
    ]
    no_outlink_rows = {
        (page, None)
        for page, hrefs in accepted
        if not plain_links.outlinks(page, hrefs)
    }
    return _links(tables.dump_pages) | no_outlink_rows


def training_set_from_stacks(tables: ReferenceTables):
    for volume_id, records in tables.stack_records.items():
        yield from (
            (volume_id, *fields, 3087, checksum) for *fields, checksum in records
        )


def training_set_resume(tables: ReferenceTables):
    late_files = {
        name
        for name, modified_at, _ in tables.rows("FROM stack_files")
        if modified_at >= make_timestamp(15)
    }
    for volume_id, records in tables.stack_records.items():
        run_number = (
            2
            if {f"{volume_id}_image.tiff", f"{volume_id}_dist.tiff"} & late_files
            else 1
        )
        foreground_count, checksum_total = (
            sum(record[field] for record in records) for field in (3, 4)
        )
        yield volume_id, run_number, len(records), foreground_count, checksum_total


def stream_training_set(tables: ReferenceTables):
    for (
        volume_id,
        _,
        record_count,
        foreground_count,
        checksum_total,
    ) in training_set_resume(tables):
        if record_count:
            yield volume_id, foreground_count, record_count - foreground_count, checksum_total


def training_set(tables: ReferenceTables):
    for volume_id, pair in tables.pairs.items():
        yield from (
            (volume_id, *fields, vector.tolist())
            for *fields, vector in plain_voxels.records(*pair, (3, 3, 3))
        )


def load_voxel_stacks(tables: ReferenceTables):
    for key, volume in tables.readable_stacks.items():
        for z, plane in enumerate(volume.T):
            yield *key, z, plane.size, int(plane.sum()), int(
                plane.max()
            ), plain_voxels.checksum(plane.ravel())


def scan_voxel_stacks(tables: ReferenceTables):
    for key, volume in tables.readable_stacks.items():
        yield from (
            (*key, *coord, int(value)) for coord, value in np.ndenumerate(volume)
        )


def stack_dimensions(tables: ReferenceTables):
    return [(*key, *volume.shape) for key, volume in tables.readable_stacks.items()]


def validate_stacks(tables: ReferenceTables):
    contents = dict(tables.rows("SELECT file_name, content FROM stack_files"))
    expected_shapes = defaultdict(list)
    for name, *extents in tables.rows("FROM stack_manifest"):
        expected_shapes[name].append(extents)
    for name in tables.files.keys() | expected_shapes.keys():
        metadata = describe_tiff(contents.get(name)) or (None,) * 4
        mismatched_axes = {
            axis
            for shape in expected_shapes[name]
            for axis in range(3)
            if shape[axis] not in (None, metadata[axis])
        }
        checks = {
            "missing": name not in tables.files,
            "empty": not contents.get(name),
            "unsupported": metadata[0] is None,
            "unlisted": not expected_shapes[name],
            "depth_mismatch": 2 in mismatched_axes,
            "shape_mismatch": mismatched_axes,
        }
        yield name, next(
            (status for status, failed in checks.items() if failed), "ok"
        ), *metadata


def stack_catalog(tables: ReferenceTables):
    for volume_id in {volume_id for volume_id, _ in tables.stacks}:
        file_names = [f"{volume_id}_{kind}.tiff" for kind in ("image", "dist")]
        file_names = [name if name in tables.files else None for name in file_names]
        image, dist = (
            tables.stacks.get((volume_id, kind)) for kind in ("image", "dist")
        )
        checks = {
            "no_image": not file_names[0],
            "no_dist": not file_names[1],
            "unreadable": image is None or dist is None,
            "extent_mismatch": volume_id not in tables.pairs,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        yield volume_id, *file_names, *(
            (None,) * 3 if image is None else image.shape
        ), status


def axon_components(tables: ReferenceTables):
    for root, members in plain_voxels.connected_components(
        {key for key, value in tables.distances.items() if value <= 1}
    ).items():
        yield *root, len(members), *(np.ptp(members, axis=0)[1:] + 1).tolist()


def bright_blots(tables: ReferenceTables):
    for root, members in plain_voxels.connected_components(
        {key for key, value in tables.image.items() if value >= 100}
    ).items():
        labels = {plain_voxels.label(tables.distances.get(key)) for key in members}
        classification = (
            "axon" if 1 in labels else "blot" if labels == {0} else "unsure"
        )
        yield *root, len(members), max(
            tables.image[key] for key in members
        ), classification


def grow_foreground(tables: ReferenceTables):
    seeds, candidates = (
        {key for key, value in tables.image.items() if value >= threshold}
        for threshold in (120, 60)
    )
    return [
        (*key, tables.image[key], hops)
        for key, hops in plain_voxels.hop_counts(seeds, candidates).items()
    ]


def rebuild_distance_maps(tables: ReferenceTables):
    return plain_voxels.distances_to_marks(tables.distances)


def score_segmentation(tables: ReferenceTables):
    foreground = {key for key, value in tables.distances.items() if value <= 1}
    return plain_voxels.axon_scores(
        {row[:4] for row in grow_foreground(tables)}, foreground
    )
