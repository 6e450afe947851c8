import bz2
import os
from unittest.mock import patch

import pytest
from pyarrow import fs

from linkvox.operators.voxels.stacks import pair_by_name
from linkvox.sources.adjacency import read_adjacency_files
from linkvox.sources.dumps import read_page_dump
from linkvox.sources.listings import read_listing
from linkvox.sources.stacks import FileAccess, list_files, write_files
from tests.support.compare import get_physical_plan, collect_rows

READERS = [
    (read_page_dump, "{}:<p/>", lambda row: row[1][:-5]),
    (read_adjacency_files, "{}:x", lambda row: row[0]),
    (read_listing, "(0.5,{})", lambda row: row[0]),
]


@pytest.mark.parametrize(("read", "line", "page_of"), READERS)
def test_reader_loads_only_top_level_data_files(spark, tmp_path, read, line, page_of):
    folder = tmp_path / "wiki [2006] {a,b}*"
    folder.mkdir()

    def create_files(*names: str) -> None:
        for name in names:
            (folder / name).parent.mkdir(exist_ok=True)
            (folder / name).write_bytes(bz2.compress(line.format(name).encode()))

    create_files("year=2005/c.bz2", "plain/d.bz2", "old.bz2/e.bz2", "_SUCCESS")
    assert read(spark, str(folder)).isEmpty()
    create_files("a.bz2", "b[1] %41.bz2")
    assert sorted(map(page_of, collect_rows(read(spark, str(folder))))) == [
        "a.bz2",
        "b[1] %41.bz2",
    ]
    create_files("_b.bz2")
    with pytest.raises(ValueError, match="_b.bz2"):
        read(spark, str(folder))


def test_scan_files_are_listed_in_chunks_and_paired_without_being_opened(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkvox.sources.stacks.NAMES_PER_PIECE", 2)
    names = ["1_dist.tiff", "1_image.tiff", "2_image.tiff", "_incoming", "notes"]
    write_files(
        frame("file_name string, content binary", zip(names)), f"{tmp_path}/scans"
    )
    files = list_files(spark, f"{tmp_path}/scans")
    assert (
        sorted(collect_rows(files))
        == [(name, f"file:{tmp_path}/scans/{name}") for name in names]
        and files.inputFiles()
    )
    pairs = pair_by_name(files)
    assert collect_rows(pairs) == [
        (1, "1_image.tiff", "1_dist.tiff")
    ] and "Python" not in get_physical_plan(pairs)


def test_list_files_returns_each_file_once_and_skips_other_entries(spark, tmp_path):
    folder = tmp_path / "scans [1] %41"
    names = ["1_image.tiff", "_SUCCESS", ".hidden", "a b:c*", "é\n\U0001d538"]
    (folder / "2_image.tiff").mkdir(parents=True)
    assert list_files(spark, str(folder)).isEmpty()
    for name in [*names, ".1_image.tiff.crc", "2_image.tiff/2_dist.tiff"]:
        (folder / name).touch()
    (folder / "link").symlink_to(folder / "_SUCCESS")
    (folder / "broken link").symlink_to(folder / "nothing")
    files = list_files(spark, str(folder))
    (folder / "late").touch()
    assert sorted(name for name, _ in collect_rows(files)) == sorted([*names, "link"])
    with pytest.raises(NotADirectoryError):
        list_files(spark, str(folder / "late"))


def test_non_local_filesystem_is_listed_in_bulk(tmp_path):
    (tmp_path / "scans" / "inner").mkdir(parents=True)
    for name in ("_first", "empty", "inner/deep"):
        (tmp_path / "scans" / name).touch()
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with patch.object(FileAccess, "resolve", return_value=(filesystem, "scans")):
        assert sorted(
            name for shard in range(2) for name in FileAccess().names("", shard, 2)
        ) == ["_first", "empty"]


@pytest.mark.parametrize("read", [list_files, read_page_dump])
def test_jvm_call_count_does_not_scale_with_file_count(spark, tmp_path, read):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    (tmp_path / "0.bz2").write_bytes(bz2.compress(b"line"))
    for num_files in (1, 500):
        for i in range(1, num_files):
            os.link(tmp_path / "0.bz2", tmp_path / f"{i}.bz2")
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            assert read(spark, str(tmp_path)).count() == num_files
        call_counts.append(
            sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)
        )
    assert 0 < call_counts[1] < call_counts[0] + 100
