"""Folders of scan files: `<id>_image.tiff` holds a volume's brightness and `<id>_dist.tiff` its distances.

Tasks open these files directly through Arrow. Spark's `binaryFile` source skips empty files, has a
2 GB limit and loads each file in full in a single task, whereas validating a stack needs only its tags
and extracting a tile needs only a subset of its rows.
"""

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions.voxels import EXTENTS
from linkvox.session import default_task_count
from linkvox.sources.tiff import UnreadableStackError, read_pages
from linkvox.storage.files import create_folder, is_folder, qualify_path
from linkvox.storage.workspace import store

STACK_FILE_NAME = r"\A([1-9][0-9]{0,17})_(image|dist)\.tiff\z"
READ_WHOLE_BYTES = 1 << 20
NAMES_PER_PIECE = 100_000
LISTING_TASKS = 16

_FILES_SCHEMA = "file_name string, path string"
_FILES_ARROW_SCHEMA = pa.schema({"file_name": pa.string(), "path": pa.string()})
_HEADER_TYPE = (
    "struct<size long, nx int, ny int, nz int, compressed boolean, problem string>"
)
_HEADER_ARROW_TYPE = pa.struct(
    {
        "size": pa.int64(),
        **dict.fromkeys(EXTENTS, pa.int32()),
        "compressed": pa.bool_(),
        "problem": pa.string(),
    }
)


class FileAccess:
    """Opens qualified Hadoop paths inside a task, caching one connection per file system."""

    def __init__(self):
        self._connect = cache(lambda root_uri: fs.FileSystem.from_uri(root_uri))

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for `path` and the path within it. Hadoop paths are not percent-encoded."""
        scheme, authority = urlsplit(path)[:2]
        fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        file_system, prefix = self._connect(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        return file_system, prefix.rstrip("/") + fs_path

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random access. Small files are buffered in memory with a single request."""
        file_system, fs_path = self.resolve(path)
        file = file_system.open_input_file(fs_path)
        if file.size() > READ_WHOLE_BYTES:
            return file
        with file:
            return pa.BufferReader(file.read_buffer())

    def names(self, folder: str, shard_id: int, num_shards: int) -> Iterator[str]:
        """Yield the file names directly in `folder` that hash to `shard_id` out of `num_shards`."""
        file_system, fs_path = self.resolve(folder)
        if not isinstance(file_system, fs.LocalFileSystem):
            names = (
                entry.base_name
                for entry in file_system.get_file_info(fs.FileSelector(fs_path))
                if entry.is_file
            )
            yield from (
                name
                for name in names
                if zlib.crc32(name.encode()) % num_shards == shard_id
            )
            return
        with os.scandir(os.fsencode(fs_path)) as entries:
            for entry in entries:
                if (
                    zlib.crc32(entry.name) % num_shards == shard_id
                    and entry.is_file()
                    and not _is_checksum_file(entry.name)
                ):
                    yield entry.name.decode(errors="replace")


def _is_checksum_file(name: bytes) -> bool:
    """Return whether `name` is a hidden checksum sidecar that Hadoop writes on local file systems."""
    return name.startswith(b".") and name.endswith(b".crc")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `(file_name, path)` for every file directly in `folder`, including empty and hidden files.

    The listing runs on executors and is materialized, so names bypass the driver and late-arriving files
    do not affect results. Locally mounted folders are sharded by file name hash: each task scans all names,
    which is cheap, and inspects only its own shard. HDFS and object stores only support sequential listing,
    so a single task fetches the names in bulk. The result is repartitioned to the default task count.
    """
    folder, num_tasks = qualify_path(spark, folder), default_task_count(spark)
    if not is_folder(spark, folder):
        raise NotADirectoryError(folder)
    num_shards = min(num_tasks, LISTING_TASKS) if folder.startswith("file:") else 1

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            names = FileAccess().names(folder, shard_id, num_shards)
            while chunk := list(islice(names, NAMES_PER_PIECE)):
                yield pa.record_batch({"file_name": chunk})

    files = store(
        spark.range(num_shards, numPartitions=num_shards).mapInArrow(
            list_shards, "file_name string"
        )
    )
    return files.repartition(num_tasks, "file_name").withColumn(
        "path", F.concat(F.lit(f"{folder}/"), "file_name")
    )


def write_files_lazily(files: DataFrame, folder: str) -> DataFrame:
    """Return a `(file_name, path)` DataFrame that writes `files(file_name, content)` to `folder` when evaluated.

    Each write is atomic and existing files are skipped, so task retries and batch replays are idempotent.
    Null content produces an empty file. Files are staged in a sibling of `folder`.
    """
    folder = qualify_path(files.sparkSession, folder)
    for required_folder in (folder, f"{folder}-drafts"):
        create_folder(files.sparkSession, required_folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, fs_path = FileAccess().resolve(folder)
        for batch in batches:
            names = batch["file_name"].to_pylist()
            for name, content in zip(names, batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a file name")
                if not file_system.get_file_info(f"{fs_path}/{name}").is_file:
                    staging_path = f"{fs_path}-drafts/{uuid.uuid4().hex}"
                    with file_system.open_output_stream(staging_path) as file:
                        file.write(content.as_py() or b"")
                    file_system.move(staging_path, f"{fs_path}/{name}")
            yield pa.record_batch(
                [names, [f"{folder}/{name}" for name in names]],
                schema=_FILES_ARROW_SCHEMA,
            )

    return files.select("file_name", "content").mapInArrow(write_batches, _FILES_SCHEMA)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row of `files(file_name, content)` as a file in `folder`."""
    write_files_lazily(files, folder).write.save(format="noop", mode="append")


def stack_files(files: DataFrame) -> DataFrame:
    """Keep files that match the stack naming pattern and extract their `volume_id` and `kind`."""
    name = F.col("file_name")
    volume_id, kind = (
        F.regexp_extract(name, STACK_FILE_NAME, group) for group in (1, 2)
    )
    return files.filter(name.rlike(STACK_FILE_NAME)).withColumns(
        {"volume_id": volume_id.try_cast("long"), "kind": kind}
    )


def inspect_files(files: DataFrame, allow_compressed: bool = False) -> DataFrame:
    """Add each file's `size`, and either its extents `nx`, `ny`, `nz` or the `problem` that makes it unreadable.

    Files are read from `path` if that column exists, otherwise from `content`, which is always dropped. With
    `allow_compressed`, valid stacks with lossless compression are accepted and flagged in a `compressed` column.
    """

    @F.arrow_udf(_HEADER_TYPE)
    def read_headers(sources: pa.Array) -> pa.Array:
        client, headers = FileAccess(), []
        for source in sources:
            source = source.as_py()
            with (
                client.open(source)
                if isinstance(source, str)
                else pa.BufferReader(source or b"")
            ) as file:
                headers.append(_read_header(file, allow_compressed))
        return pa.array(headers, _HEADER_ARROW_TYPE)

    header = read_headers.asNondeterministic()(
        "path" if "path" in files.columns else "content"
    )
    inspected = (
        files.withColumn("header", header)
        .select("*", "header.*")
        .drop("header", "content")
    )
    return inspected if allow_compressed else inspected.drop("compressed")


def _read_header(file: pa.NativeFile, allow_compressed: bool) -> dict:
    try:
        pages = read_pages(file, allow_compressed)
    except UnreadableStackError as error:
        return {"size": file.size(), "problem": str(error)}
    extents = {"nx": pages[0].width, "ny": pages[0].height, "nz": len(pages)}
    return {
        "size": file.size(),
        **extents,
        "compressed": any(page.is_compressed for page in pages),
    }
