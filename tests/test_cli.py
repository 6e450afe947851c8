import bz2
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from linkvox.box import Box
from linkvox.cli import main
from linkvox.plans.page_store import PageStore
from linkvox.plans.training_store import TrainingStore
from linkvox.plans.voxel_store import VoxelStore
from linkvox.sources.listings import read_listing
from linkvox.sources.tables import SCHEMAS
from linkvox.streaming.feeds import read_file_stream
from linkvox.streaming.scans import label_arriving_voxels
from tests.support import plain_links, plain_voxels
from tests.support.built_tables import (
    arrow_table,
    make_timestamp,
    make_noisy_volume_pair,
    page_line,
)
from tests.support.compare import assert_same_rows, collect_rows, read_part_files
from tests.support.tiffs import write_tiff

pytestmark = pytest.mark.usefixtures("spark")

LINKS = [("A", "B"), ("A", "C"), ("B", "C")]
RANKS = plain_links.pagerank([], LINKS, iterations=2)
VOLUME_PAIR = make_noisy_volume_pair(1, (6, 5, 2))


def run_cli(*args) -> None:
    main(list(map(str, args)))


def write_table_file(folder: Path, name: str, rows: list[tuple]) -> Path:
    pq.write_table(arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    return folder / f"{name}.parquet"


@pytest.fixture
def scans(tmp_path):
    (tmp_path / "scans").mkdir()
    for kind, volume in zip(("image", "dist"), VOLUME_PAIR):
        (tmp_path / "scans" / f"1_{kind}.tiff").write_bytes(write_tiff(volume))
    return tmp_path / "scans"


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump").mkdir()
    text = f"{page_line('A', 'B', 'C')}\n{page_line('B', 'C')}\n"
    (tmp_path / "dump" / "pages.bz2").write_bytes(bz2.compress(text.encode()))
    return tmp_path / "dump"


def test_rank_dump_writes_single_sorted_file(dump, tmp_path):
    run_cli("rank-dump", dump, tmp_path, "--iterations", 2, "--top", 2)
    (lines,) = read_part_files(tmp_path / "top_pages")
    entries = [line[1:-1].split(",") for line in lines]
    assert [(page, float(rank)) for rank, page in entries] == [
        (page, approx(RANKS[page])) for page in "CB"
    ]


def test_rank_links_reads_build_graph_output(spark, dump, tmp_path):
    run_cli("build-graph", dump, tmp_path)
    run_cli(
        "rank-links",
        tmp_path / "links",
        tmp_path,
        "--iterations",
        2,
        "--resume-in",
        tmp_path / "work",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/ranks"), RANKS.items())


def test_publish_top_reads_rank_adjacency_output(spark, tmp_path):
    (tmp_path / "graph.txt").write_text("A:B, C\nB:C\n")
    run_cli(
        "rank-adjacency",
        tmp_path / "graph.txt",
        tmp_path / "archive" / "run_date=2024-03-01",
        "--iterations",
        2,
    )
    run_cli("publish-top", tmp_path / "archive", tmp_path)
    assert_same_rows(
        read_listing(spark, f"{tmp_path}/top_pages/run_date=2024-03-01"), RANKS.items()
    )


def test_merge_edits_applies_updates_to_dump(spark, dump, tmp_path):
    edits_path = write_table_file(
        tmp_path,
        "dump_updates",
        [(1, make_timestamp(1), make_timestamp(1), True, "A:")],
    )
    run_cli("merge-edits", edits_path, tmp_path / "store", "--dump", dump)
    assert collect_rows(PageStore(spark, f"{tmp_path}/store").pages()) == [
        ("B", ["C"], None)
    ]


def test_stacks_are_validated_loaded_and_added_to_training_set(spark, scans, tmp_path):
    manifest = write_table_file(
        tmp_path,
        "stack_manifest",
        [("1_image.tiff", 6, 5, 2), ("1_dist.tiff", 6, 5, 9)],
    )
    run_cli("validate-stacks", scans, tmp_path, "--manifest", manifest)
    statuses = spark.read.parquet(f"{tmp_path}/status").select("file_name", "status")
    assert dict(collect_rows(statuses)) == {
        "1_image.tiff": "ok",
        "1_dist.tiff": "depth_mismatch",
    }
    run_cli("load-stacks", scans, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/voxels").count() == 2 * VOLUME_PAIR[0].size
    run_cli("extend-training-set", scans, tmp_path, "--box", "3x3x1")
    assert collect_rows(
        TrainingStore(spark, str(tmp_path), Box(3, 3, 1)).volumes()
    ) == [(1, 1)]


def test_voxel_text_supports_batch_merge_and_streaming(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    write_table_file(
        tmp_path / "feed",
        "voxel_lines",
        [
            (1, "image", make_timestamp(1), "2,3,4:200"),
            (1, "dist", make_timestamp(1), "2,3,4:0"),
        ],
    )
    run_cli("merge-voxel-text", tmp_path / "feed", tmp_path / "store")
    assert VoxelStore(spark, f"{tmp_path}/store").voxels().count() == 2
    run_cli("stream", tmp_path / "feed", tmp_path / "job", "--name", "voxel-labels")
    job = label_arriving_voxels(
        read_file_stream(spark, f"{tmp_path}/feed", SCHEMAS["voxel_lines"], 1),
        f"{tmp_path}/job",
    )
    assert collect_rows(job.result()) == [(1, 2, 3, 4, 200, 1)]


def test_training_set_writes_sorted_text_with_four_rotations(scans, tmp_path):
    run_cli(
        "training-set", scans, tmp_path / "out", "--box", "3x3x1", "--rotate", "--text"
    )
    lines = sum(read_part_files(tmp_path / "out" / "text"), [])
    records = list(plain_voxels.records(*VOLUME_PAIR, (3, 3, 1)))
    assert lines[::4] == [
        ",".join(map(str, [label, *vector])) for *_, label, vector in records
    ]
    assert lines[2::4] == [
        ",".join(map(str, [label, *vector[::-1]])) for *_, label, vector in records
    ]


def test_search_reads_build_index_output(spark, dump, tmp_path):
    run_cli("build-index", dump, tmp_path / "wiki")
    run_cli("search", tmp_path / "wiki", tmp_path / "found", "--words", "T", "--top", 1)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found/hits"),
        [(1, "B", plain_links.pagerank([], LINKS)["B"])],
    )
