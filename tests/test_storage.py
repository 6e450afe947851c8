import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from linkvox.operators.ordering import latest_per_key
from linkvox.plans.page_store import PageStore
from linkvox.plans.voxel_store import VoxelStore
from linkvox.session import clone_session
from linkvox.sources.stacks import write_files_lazily
from linkvox.storage import merged_table
from linkvox.storage.commits import CommitConflictError, CommitLog
from linkvox.storage.files import claim
from linkvox.storage.merged_table import MergedTable
from linkvox.storage.workspace import (
    checkpoint_measuring,
    get_shared_folder,
    store_measuring,
    materialize_and_clean_shuffle,
    new_work_folder,
    write_table,
)
from tests.support.built_tables import make_timestamp, page_line
from tests.support.compare import assert_same_rows, collect_rows, snapshot_mtimes
from tests.support.failures import fail_first_task_attempts

VERSIONED_SCHEMA = "key int, version int, value string"


@pytest.fixture
def table(spark, tmp_path):
    keep_latest = partial(latest_per_key, keys=["key"], precedence=["version"])
    return MergedTable(CommitLog(spark, str(tmp_path)), VERSIONED_SCHEMA, keep_latest)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for a master that cannot be started in tests."""
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_work_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_folder(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert new_work_folder(cluster_session, "job") != new_work_folder(
        cluster_session, "job"
    )


def test_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_stub_session("local[2]", {})).startswith(
        str(tmp_path)
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, {}))


def test_cloned_session_inherits_runtime_config(spark, many_tasks):
    # A second builder can add session settings that `conf.set` would reject.
    assert (
        spark.builder.config("spark.driver.maxResultSize", "2g").getOrCreate() is spark
    )
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (
        cloned_session.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "false"
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, cloned_session)
    ] == ["8", "3"]


@pytest.mark.parametrize("store", [checkpoint_measuring, store_measuring])
def test_task_retry_does_not_duplicate_rows_or_metrics(spark, store):
    stored_df, metrics = store(
        fail_first_task_attempts(spark.range(100, numPartitions=3)), total=F.sum("id")
    )
    assert (stored_df.count(), metrics) == (100, {"total": 4950})


def test_materialize_cleans_up_shuffle_files(spark):
    (local_dir,) = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    counts = spark.range(100).groupBy(F.col("id") % 2).count().toDF("key", "count")
    files_before = set(Path(local_dir).rglob("shuffle_*"))
    stored_df = materialize_and_clean_shuffle(counts)
    assert any(
        set(Path(local_dir).rglob("shuffle_*")) <= files_before or time.sleep(0.1)
        for _ in range(100)
    )
    assert (
        sorted(collect_rows(stored_df)) == [(0, 50), (1, 50)]
        and stored_df.sparkSession is spark
    )


def test_task_retry_does_not_duplicate_files(spark, frame, tmp_path):
    files = frame("file_name string, content binary", [("a", b"abc"), ("empty", None)])
    assert (
        len(
            collect_rows(
                fail_first_task_attempts(write_files_lazily(files, str(tmp_path)))
            )
        )
        == 2
    )
    assert {path.name: path.read_bytes() for path in snapshot_mtimes(tmp_path)} == {
        "a": b"abc",
        "empty": b"",
    }


def test_existing_tables_are_not_overwritten(spark, tmp_path):
    stored_df = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), f"{tmp_path}/table")
    assert stored_df.count() == 3


def test_compaction_keeps_latest_rows_and_reduces_commits_read(
    table, frame, monkeypatch
):
    monkeypatch.setattr(merged_table, "FOLD_EVERY", 3)
    expected = {}
    for batch_id in range(1, 14):
        batch = [
            (batch_id % 4, batch_id * 5 % 13, f"v{batch_id}"),
            (100 + batch_id, None, "once"),
        ]
        table.merge(frame(VERSIONED_SCHEMA, batch))
        expected.update(
            {
                row[0]: row
                for row in batch
                if row[0] not in expected or row[1] > expected[row[0]][1]
            }
        )
        if batch_id in (2, 3, 9, 11, 13):
            assert_same_rows(table.read(), expected.values())
    assert {
        int(path.split("commit=")[1][:10]) for path in table.read().inputFiles()
    } == {9, 12, 13}


def test_merge_with_batch_id_is_idempotent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "FOLD_EVERY", 2)
    append_only_table = MergedTable(
        CommitLog(spark, str(tmp_path)), "id long", lambda df: df
    )
    for batch_id in (1, 1, 2, 2, 3):
        append_only_table.merge(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(append_only_table.read(), [(1,), (2,), (3,)])


def test_conflicting_commit_raises_and_can_be_retried(table, frame):
    slow_writer_df = frame(VERSIONED_SCHEMA, [(1, 1, "slow")])
    fast_writer_df = frame(VERSIONED_SCHEMA, [(2, 1, "quick")])
    with pytest.raises(CommitConflictError), table.log.attempt(1) as commit_name:
        slow_writer_df.write.parquet(table.log.path(commit_name))
        table.merge(fast_writer_df)
    assert collect_rows(table.read()) == [(2, 1, "quick")]
    table.merge(slow_writer_df)
    assert_same_rows(table.read(), [(1, 1, "slow"), (2, 1, "quick")])


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for trial in range(10):
        with ThreadPoolExecutor(8) as pool:
            names = [f"{trial}-{writer_id}" for writer_id in range(8)]
            assert (
                sum(pool.map(partial(claim, spark, f"{tmp_path}/{trial}"), names)) == 1
            )


def test_failed_merge_leaves_table_unchanged(table, frame):
    table.merge(frame(VERSIONED_SCHEMA, [(1, 1, "old")]))
    update_df = frame(VERSIONED_SCHEMA, [(1, 2, "new")])
    with pytest.raises(PySparkException):
        table.merge(
            update_df.withColumn(
                "value", F.raise_error("stopped while computing").cast("string")
            )
        )
    with pytest.raises(InterruptedError), table.log.attempt(2) as commit_name:
        update_df.write.parquet(table.log.path(commit_name))
        raise InterruptedError("stopped just before the commit")
    assert collect_rows(table.read()) == [(1, 1, "old")]
    table.merge(update_df)
    assert collect_rows(table.read()) == [(1, 2, "new")]


def test_stale_and_duplicate_updates_are_ignored(spark, frame, tmp_path):
    newer_df = frame(
        "dump_updates",
        [
            (1, make_timestamp(5), make_timestamp(5), True, "A:"),
            (2, make_timestamp(5), make_timestamp(5), False, page_line("B", "New")),
        ],
    )
    older_df = frame(
        "dump_updates",
        [
            (3, make_timestamp(4), make_timestamp(9), False, page_line("A", "B")),
            (4, make_timestamp(4), make_timestamp(9), True, "B:"),
        ],
    )
    PageStore(spark, str(tmp_path)).load_dump(
        frame("line string", [(page_line(name, "Old"),) for name in "ABC"])
    )
    for batch in (newer_df, older_df, newer_df):
        store = PageStore(spark, str(tmp_path))
        store.merge_updates(batch)
        assert_same_rows(store.pages(), [("B", ["New"], 2), ("C", ["Old"], None)])


def test_merge_lines_is_idempotent_for_voxels_and_quarantine(spark, frame, tmp_path):
    # These invalid lines are synthetic test data.
    invalid_rows = [
        ("mask", "1,2,3:4", "unknown_kind"),
        ("dist", None, "no_line"),
        ("dist", "1,2,3:256", "value_out_of_range"),
        ("dist", "1,2:3", "malformed"),
    ]
    lines = frame(
        "voxel_lines",
        [
            (1, kind, make_timestamp(1), line)
            for kind, line, *_ in [*invalid_rows, ("dist", "1,2,3:4")]
        ],
    )
    store = VoxelStore(spark, str(tmp_path))
    store.merge_lines(lines)
    store.merge_lines(lines)
    assert collect_rows(store.voxels()) == [(1, "dist", 1, 2, 3, 4)]
    assert_same_rows(store.quarantine().select("kind", "line", "reason"), invalid_rows)
