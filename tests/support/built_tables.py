"""Small edge-case input tables. All names, pages and corrupt files are synthetic test data."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkvox.sources.tables import SCHEMAS
from tests.support.tiffs import write_tiff

# The fullwidth tilde sorts after U+1D538 in UTF-16, but before it by code point.
EDGE_CASE_NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "x, y",
    "(p)",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_NAMES += ["\N{FULLWIDTH TILDE}", "\U0001d538", "l\N{LINE SEPARATOR}s"]


def arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(ddl, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )


def make_timestamp(day: int, seconds: float = 0) -> datetime:
    return datetime(2024, 3, day, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def page_line(name: str, *targets: str, extra: str = "") -> str:
    anchors = "".join(f'<a href="../a/{target}.html">t</a>' for target in targets)
    return f'{name}:<html><a href="./Menu.html"/><div id="bodyContent">&nbsp;{anchors}{extra}</div></html>'


def make_link_rows(
    seed: int = 0, pages: int = 60, chain: int = 40
) -> list[tuple[str | None, str | None]]:
    """Generate an edge list with two topics, hubs, list pages, cycles, disconnected components and a long chain.

    Also includes duplicates and invalid links (null endpoints and self-loops).
    """
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(pages)] + EDGE_CASE_NAMES
    links = [
        (rng.choice(topic), rng.choice(topic))
        for topic in (names[::2], names[1::2])
        for _ in range(2 * pages)
    ]
    links += [(name, "hub") for name in names[5:]] + [("hub", "p0"), ("hub", "c0")]
    links += [
        (f"list{i}", name) for i in range(4) for name in rng.sample(names, pages // 2)
    ]
    links += [(f"c{i}", f"c{i + 1}") for i in range(chain)] + [
        (f"c{chain}", f"c{chain - 15}")
    ]
    links += [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [
        ("p1", "r0"),
        ("i1", "i2"),
        ("i2", "i1"),
    ]
    return (
        links
        + links[:9]
        + [("alone", None), (None, "lost"), (None, None), ("vain", "vain")]
    )


def voxel_rows(volume_id: int, volume: np.ndarray, origin=(0, 0, 0)) -> list[tuple]:
    """Convert an array to `(volume_id, x, y, z, value)` rows, skipping negative values."""
    coords = (np.argwhere(volume >= 0) + origin).tolist()
    return [
        (volume_id, *coord, int(value))
        for coord, value in zip(coords, volume[volume >= 0])
    ]


def make_noisy_volume_pair(
    seed: int, shape: tuple[int, int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Generate an image spanning the full byte range with sparse bright voxels, and an uncorrelated distance map."""
    rng = np.random.default_rng(seed)
    is_bright = rng.random(shape) < 0.12
    image = np.where(
        is_bright, rng.integers(60, 256, shape), rng.integers(0, 60, shape)
    )
    return image, rng.choice(
        [0, 1, 2, 3, 4, 200], shape, p=[0.01, 0.07, 0.1, 0.1, 0.36, 0.36]
    )


def edge_case_tables() -> dict[str, list[tuple]]:
    links = make_link_rows()
    timestamps = [
        None,
        make_timestamp(1),
        make_timestamp(1, 86_399.999),
        make_timestamp(2),
        make_timestamp(28, 50_000),
    ]
    adjacency = [
        None,
        "",
        "x",
        ":a",
        "a:",
        "a:b, b, a",
        "a:b, b, a",
        "b:, c:d,  e, ",
        "e:a,b",
    ]
    topics = [
        ("t", "p1"),
        ("t", "p1"),
        ("t", "lost"),
        ("", "r3"),
        ("u", "nowhere"),
        (None, "p2"),
        ("v", None),
    ]
    image_rows, distance_rows = _voxels()
    return {
        "dump_lines": [
            (line_id, f"f{line_id % 2}.bz2", line)
            for line_id, line in enumerate(_dump_lines())
        ],
        "dump_updates": _update_rows(),
        "adjacency_lines": list(enumerate(adjacency)),
        "page_links": [
            (*link, timestamps[i % len(timestamps)]) for i, link in enumerate(links)
        ],
        "rank_lines": _listing_rows(),
        "topic_pages": topics,
        "pages": [
            (1, None, None),
            (
                2,
                "u",
                '<A\nclass=x HREF = \'/a%20b+c\'><a href="/"><a data-href="/no"><!-- <a href="/%+1"> --><br>',
            ),
            (
                3,
                "u",
                '<a href="%2Fx"><a href="/x"><a href="/it\'s\n"><a href="//host/%FF"><a href=/bare><a href="">',
            ),
        ],
        "stack_files": _stack_files(),
        "stack_manifest": [
            ("1_image.tiff", 70, 22, 8),
            ("1_image.tiff", None, None, None),
            ("1_dist.tiff", 70, 22, 8),
            ("1_dist.tiff", 71, 22, 8),
            ("2_image.tiff", 1, 1, 1),
            ("5_dist.tiff", 1, 1, 1),
            ("never.tiff", None, 2, 3),
        ],
        "image_voxels": image_rows,
        "distance_voxels": distance_rows,
        "voxel_lines": _voxel_lines(),
    }


def _dump_lines() -> list[str | None]:
    escaped_names = "Km%C2%B2 A+B C%2B%2B 100%_a+b %+1 AC%2FDC AT&amp;T X%3AY User%7EB %FF a%0Ab".split()
    nested = '<div id="bodyContent"><A href="./In.html"/></div><a HREF="./No.html"/><![CDATA[<a href="./No.html"/>]]>'
    return [
        *(
            None,
            "",
            "no colon",
            ":<a/>",
            "Empty:",
            "Bare:<a/>",
            page_line("Talk~A", "B"),
        ),
        page_line("A", "B", "B", "A", "Gone", "Broken", "Empty"),
        page_line("A", "B", "B", "A", "Gone", "Broken", "Empty"),
        page_line("A", "C"),
        page_line("A", "Lost", extra="<br>"),
        page_line("B", "B", "B", "C", *escaped_names),
        page_line(
            "C",
            "A",
            *EDGE_CASE_NAMES[2:],
            extra=nested + '<a href=""/><a href="../a/B.html#top"/><a name="n"/>',
        ),
        page_line("Vain", "Vain"),
        page_line("Broken", "A", extra="<br>"),
        page_line("A+B ", "A"),
        '\U0001d538:<?xml version="1.0" encoding="UTF-16"?><DIV id="BODYCONTENT"><x:y/><a href="./\té.html"/></DIV>',
    ]


def _update_rows() -> list[tuple]:
    return [
        (
            1,
            make_timestamp(10),
            make_timestamp(10, 3600),
            False,
            page_line("A", "New", "C", "A"),
        ),
        (
            1,
            make_timestamp(10),
            make_timestamp(10, 3600),
            False,
            page_line("A", "New", "C", "A"),
        ),
        (2, make_timestamp(9), make_timestamp(20), False, page_line("A", "Stale")),
        (3, make_timestamp(12), make_timestamp(12, 3600.5), True, "B:<unclosed>"),
        (4, make_timestamp(11), make_timestamp(21), False, page_line("B", "Revived")),
        (6, make_timestamp(16), make_timestamp(16), False, page_line("New", "B")),
        (5, make_timestamp(16), make_timestamp(17), True, "New:"),
        (7, None, make_timestamp(17), True, "C:"),
        (
            8,
            make_timestamp(18, 86_399),
            make_timestamp(19),
            False,
            page_line("C", extra="<br>"),
        ),
        (9, make_timestamp(18), make_timestamp(18), True, None),
        (10, make_timestamp(18), make_timestamp(15), True, "Unknown:"),
        (11, make_timestamp(19), make_timestamp(19), True, "Talk~A:"),
        (12, make_timestamp(19), make_timestamp(19), False, "Vain:<p/>"),
    ]


def _listing_rows() -> list[tuple]:
    malformed_lines = [
        None,
        "",
        "(NaN,a)",
        "(-1.0,a)",
        "(1.0,)",
        "(1,a)",
        "(1.0E5,a)",
        "(0.5,a",
    ]
    return [
        *((date(2024, 1, 1), f"({i % 7}.5E-5,p{i})") for i in range(130)),
        *((date(2024, 1, 2), line) for line in malformed_lines),
        *((date(2024, 1, 3), f"(0.0,{name})") for name in EDGE_CASE_NAMES),
        *((date(2024, 1, 9), f"(0.00{i % 11},p{i})") for i in range(20, 150)),
        *(
            (date(2024, 1, 9), line)
            for line in ["(0.25,p21)", "(12345678.5,(x), y))", *malformed_lines]
        ),
    ]


def _stack_files() -> list[tuple]:
    wide, tall, deep, small = (
        make_noisy_volume_pair(seed, shape)
        for seed, shape in enumerate(
            [(70, 22, 8), (21, 70, 7), (22, 21, 20), (4, 3, 2)]
        )
    )
    valid_tiff = write_tiff(small[0])
    contents = {
        "1_image.tiff": write_tiff(wide[0], ">"),
        "1_dist.tiff": write_tiff(wide[1], rows_per_strip=5, gap=3),
        "2_image.tiff": write_tiff(tall[0], rows_per_strip=1),
        "2_dist.tiff": write_tiff(tall[1], ">", rows_per_strip=16, gap=1),
        "999999999999999999_image.tiff": write_tiff(deep[0]),
        "999999999999999999_dist.tiff": write_tiff(deep[1]),
        **{
            f"{name}.tiff": valid_tiff
            for name in ["3_image", "3_dist", "4_image", "5_image", "7_dist", "8_image"]
        },
        "4_dist.tiff": write_tiff(small[1][:3]),
        "5_dist.tiff": None,
        "6_image.tiff": valid_tiff[:-1],
        "6_dist.tiff": write_tiff(small[1], tags={259: [5]}),
        **dict.fromkeys(
            [
                "01_image.tiff",
                "1_Image.tiff",
                "1" * 19 + "_dist.tiff",
                "_x",
                ".y",
                "a b%20:[é]*?#",
            ],
            valid_tiff,
        ),
        "zero": b"",
    }
    mtimes = [
        make_timestamp(1),
        make_timestamp(3),
        make_timestamp(14, 0.9),
        make_timestamp(16, 1.1),
        make_timestamp(20),
        make_timestamp(15),
    ]
    return [
        (name, mtimes[i % len(mtimes)], content)
        for i, (name, content) in enumerate(contents.items())
    ]


def _voxels() -> tuple[list[tuple], list[tuple]]:
    """Build the image and distance voxel rows.

    Volume 1 spans a corner shared by eight tiles and has missing voxels. Volume 3 has constant intensity,
    volume 4 is tiny, and volumes 5 to 7 each appear in only one of the two tables.
    """
    image_rows, distance_rows = [], []
    volume_specs = [
        (1, (26, 25, 10), (51, 52, 11)),
        (-1, (22, 21, 8), (0, 0, 0)),
        (4, (2, 1, 1), (0, 0, 3)),
    ]
    for volume_id, shape, origin in volume_specs:
        image, distance_map = make_noisy_volume_pair(volume_id + 9, shape)
        image[0, 0, 0] = distance_map[1, 0, :] = -1
        image_rows += voxel_rows(volume_id, image, origin)
        distance_rows += voxel_rows(volume_id, distance_map, origin)
    image_rows += voxel_rows(3, np.full((21, 21, 7), 100)) + [
        (1, 51, 52, 11, None),
        (1, 90, 0, 0, None),
        (5, 0, 0, 0, 255),
    ]
    distance_rows += (
        voxel_rows(3, make_noisy_volume_pair(3, (21, 21, 4))[1])
        + [(6, 1, 1, 1, 0)]
        + [(7, 0, 0, 0, None)] * 2
    )
    return image_rows + image_rows[::7], distance_rows + distance_rows[::5]


def _voxel_lines() -> list[tuple]:
    rows = []
    for volume_id, origin in [(1, (0, 0, 0)), (2, (999_999_988, 62, 14))]:
        for kind, volume in zip(
            ("image", "dist"), make_noisy_volume_pair(volume_id, (12, 4, 4))
        ):
            rows += [
                (volume_id, kind, make_timestamp(10), "{1},{2},{3}:{4}".format(*row))
                for row in voxel_rows(0, volume, origin)
            ]
    malformed_lines = [
        None,
        "",
        "1,1,1:256",
        "1,1,1:-1",
        "1, 1,1:1",
        "1,1:1",
        "1,1,1:1:1",
        "1234567890,1,1:1",
        "١,1,1:1",
    ]
    return [
        *rows,
        *((1, "image", make_timestamp(27), line) for line in malformed_lines),
        *((1, kind, make_timestamp(27), "1,1,1:9") for kind in (None, "Image")),
        *(
            (1, "image", make_timestamp(20), f"01,001,1:{value}")
            for value in ("7", "007", "10", "9")
        ),
        (1, "image", make_timestamp(2), "2,1,1:255"),
        *((1, "dist", make_timestamp(15), f"{x},2,2:{x}") for x in range(6)),
    ]
