"""Naive single-machine reference implementations of link analysis."""

import heapq
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import numpy as np
import regex


def parse_line(line: str | None) -> tuple[str | None, str, list[str] | None]:
    """Parse a dump line into its page name, status and body content hrefs."""
    if line is None or ":" not in line:
        return None, "no_colon", None
    page, html = line.split(":", 1)
    if not page or "~" in page:
        return page, "bad_name", None
    try:
        document = expatbuilder.parseString(
            html.replace("&", "&amp;"), namespaces=False
        )
    except ExpatError:
        return page, "malformed", None
    elements = document.getElementsByTagName("*")
    containers = [
        e
        for e in elements
        if e.tagName.lower() == "div" and e.getAttribute("id").lower() == "bodycontent"
    ]
    descendants = {
        element
        for container in containers
        for element in container.getElementsByTagName("*")
    }
    anchors = [
        e
        for e in elements
        if e in descendants and e.tagName.lower() == "a" and e.hasAttribute("href")
    ]
    return page, "accepted", [anchor.getAttribute("href") for anchor in anchors]


def content_words(line: str) -> set[str]:
    """Return the distinct lowercased words in the `bodyContent` divs of an accepted dump line."""

    def iter_text(node, in_content: bool):
        if node.nodeType == node.TEXT_NODE and in_content:
            yield re.sub("&#?[0-9A-Za-z]+;", " ", node.data)
        elif node.nodeType == node.ELEMENT_NODE:
            in_content |= (
                node.tagName.lower() == "div"
                and node.getAttribute("id").lower() == "bodycontent"
            )
            yield from (
                text
                for child in node.childNodes
                for text in iter_text(child, in_content)
            )

    root = expatbuilder.parseString(
        line.split(":", 1)[1].replace("&", "&amp;"), namespaces=False
    ).documentElement
    return {
        word.lower()
        for text in iter_text(root, False)
        for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)
    }


def decode(href: str) -> str:
    return href if re.search("%(?![0-9a-fA-F]{2})", href) else unquote_plus(href)


def target(href: str) -> str | None:
    match = re.fullmatch(r"\..*/([^~]+)\.html", decode(href))
    return match and match[1]


def outlinks(page: str, hrefs: list[str]) -> set[str]:
    return set(map(target, hrefs)) - {None, page}


def pagerank(pages, links, iterations=10, damping=0.85) -> dict[str, float]:
    """Compute PageRank over `pages` and all link endpoints, without deduplicating or filtering `links`."""
    node_ids = {
        node: index
        for index, node in enumerate(
            {*pages, *(endpoint for link in links for endpoint in link)}
        )
    }
    if not node_ids:
        return {}
    src, dst = (
        np.array([(node_ids[src], node_ids[dst]) for src, dst in links], int)
        .reshape(-1, 2)
        .T
    )
    out_degree = np.bincount(src, minlength=len(node_ids))
    ranks = np.full(len(node_ids), 1 / len(node_ids))
    for _ in range(iterations):
        contributions = np.bincount(
            dst, ranks[src] / out_degree[src], minlength=len(node_ids)
        )
        ranks = (1 - damping) / len(node_ids) + damping * (
            ranks[out_degree == 0].sum() / len(node_ids) + contributions
        )
    return dict(zip(node_ids, ranks.tolist()))


def top(ranks: dict[str, float], top_n: int = 100) -> list[tuple[int, str, float]]:
    sorted_pages = sorted(
        ranks, key=lambda page: (float(f"{ranks[page]:.9e}"), page), reverse=True
    )
    return [
        (position, page, ranks[page])
        for position, page in enumerate(sorted_pages[:top_n], start=1)
    ]


class Graph:
    """Directed graph built from an edge list. Links are deduplicated and exclude self-loops and null endpoints."""

    def __init__(self, link_list):
        self.nodes = {endpoint for link in link_list for endpoint in link} - {None}
        self.links = {
            (src, dst)
            for src, dst in link_list
            if None not in (src, dst) and src != dst
        }
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.links:
            self.targets[src].add(dst)
            self.sources[dst].add(src)

    def islands(self) -> list[tuple]:
        rows = {}
        for node in sorted(self.nodes):
            if node not in rows:
                component = bfs_depths(
                    [node], lambda page: self.targets[page] | self.sources[page]
                )
                rows.update({page: (page, node, len(component)) for page in component})
        return list(rows.values())

    def strong_components(self) -> list[tuple]:
        rows = {}
        for node in sorted(
            self.nodes,
            key=lambda page: -len(self.targets[page]) * len(self.sources[page]),
        ):
            if node not in rows:
                reachable = bfs_depths(
                    [node],
                    lambda page: [dst for dst in self.targets[page] if dst not in rows],
                )
                component = set(
                    bfs_depths(
                        [node],
                        lambda page: [
                            src for src in self.sources[page] if src in reachable
                        ],
                    )
                )
                stats = (
                    min(component),
                    len(component),
                    len(component) > 1
                    and all(self.targets[page] <= component for page in component),
                )
                rows.update({page: (page, *stats) for page in component})
        return list(rows.values())

    def click_paths(self, start: str | None = None) -> list[tuple]:
        start = start or max(
            self.nodes, key=lambda page: (len(self.sources[page]), page), default=None
        )
        depth = bfs_depths([start], self.targets.__getitem__)
        predecessors = {
            page: [
                src for src in self.sources[page] if depth.get(src) == depth[page] - 1
            ]
            for page in depth
        }
        return [
            (page, depth.get(page), max(predecessors.get(page, []), default=None))
            for page in self.nodes
        ]

    def modularity(self, community: dict) -> float:
        intra_community_fraction = np.mean(
            [community[src] == community[dst] for src, dst in self.links]
        )
        degree_sums = Counter(
            community[endpoint] for link in self.links for endpoint in link
        )
        return intra_community_fraction - sum(
            (count / (2 * len(self.links))) ** 2 for count in degree_sums.values()
        )

    def cores(self) -> list[tuple]:
        """Compute the k-core decomposition by repeatedly removing the page with the lowest undirected degree."""
        neighbors = {
            page: self.targets[page] | self.sources[page] for page in self.nodes
        }
        remaining_degrees = {
            page: len(adjacent) for page, adjacent in neighbors.items()
        }
        heap = sorted((degree, page) for page, degree in remaining_degrees.items())
        rows = []
        core = 0
        while heap:
            degree, page = heapq.heappop(heap)
            if remaining_degrees.pop(page, None) is not None:
                rows.append((page, len(neighbors[page]), core := max(core, degree)))
                for neighbor in (
                    neighbor
                    for neighbor in neighbors[page]
                    if neighbor in remaining_degrees
                ):
                    remaining_degrees[neighbor] -= 1
                    heapq.heappush(heap, (remaining_degrees[neighbor], neighbor))
        return rows

    def related(self, top_n: int = 5) -> list[tuple]:
        rows = []
        for page in self.nodes:
            cocitations = Counter(
                other
                for src in self.sources[page]
                for other in self.targets[src]
                if other != page
            )
            ranked = sorted(
                ((count, other) for other, count in cocitations.items() if count >= 2),
                reverse=True,
            )
            rows += [
                (page, position, other, count)
                for position, (count, other) in enumerate(ranked[:top_n], start=1)
            ]
        return rows


def bfs_depths(start_nodes, get_neighbors, limit=None) -> dict:
    """Return the minimum hop count from any start node to each reachable node, up to `limit` hops if given."""
    depths, frontier, depth = dict.fromkeys(start_nodes, 0), set(start_nodes), 0
    while frontier and depth != limit:
        depth += 1
        frontier = {
            neighbor
            for node in frontier
            for neighbor in get_neighbors(node)
            if neighbor not in depths
        }
        depths.update(dict.fromkeys(frontier, depth))
    return depths
