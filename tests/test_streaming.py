"""Tests that each streaming job, when interrupted and restarted, produces the same output as a single-batch run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkvox.box import FULL_BOX
from linkvox.plans.training_store import TrainingStore
from linkvox.sources.tables import SCHEMAS
from linkvox.storage.commits import CommitLog
from linkvox.streaming import links, scans
from linkvox.streaming.feeds import read_file_stream, replay_table
from tests.support.built_tables import arrow_table, edge_case_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import fail_at_commit


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that streams an edge-case table split round-robin across three Parquet files."""

    def make_stream(table_name: str, files_per_batch: int):
        source_dir = tmp_path / "feed"
        if not source_dir.exists():
            source_dir.mkdir()
            rows = edge_case_tables()[table_name]
            for part in range(3):
                pq.write_table(
                    arrow_table(SCHEMAS[table_name], rows[part::3]),
                    source_dir / f"{part}.parquet",
                )
        return read_file_stream(
            spark, str(source_dir), SCHEMAS[table_name], files_per_batch
        )

    return make_stream


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (links.follow_edits, "dump_updates"),
        (links.watch_edit_feed, "dump_updates"),
        (links.count_daily_sources, "page_links"),
        (
            lambda stream, output_dir: links.refresh_top_pages(
                stream, output_dir, iterations=1
            ),
            "page_links",
        ),
        (scans.pair_arrivals, "stack_files"),
        (scans.extend_training_set, "stack_files"),
        (scans.label_arriving_voxels, "voxel_lines"),
    ],
)
def test_recovers_from_failures_before_and_after_commit(feed, tmp_path, job, table):
    expected = collect_rows(job(feed(table, 3), f"{tmp_path}/unbroken").catch_up())
    for commit_number, after_marker in ((1, False), (2, True)):
        with fail_at_commit(commit_number, after_marker), pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            job(feed(table, 1), f"{tmp_path}/stopped").catch_up()
    assert expected
    assert_same_rows(job(feed(table, 1), f"{tmp_path}/stopped").catch_up(), expected)


def test_links_are_deduplicated_across_restarts(feed, tmp_path):
    initial_links = collect_rows(
        links.collect_links(feed("dump_lines", 1), f"{tmp_path}/job").catch_up()
    )
    second_run_rows = edge_case_tables()["dump_lines"] + [
        (99, "f", 'A:<div id="bodyContent"><a href="./Z.html"/></div>')
    ]
    pq.write_table(
        arrow_table(SCHEMAS["dump_lines"], second_run_rows),
        tmp_path / "feed" / "again.parquet",
    )
    assert_same_rows(
        links.collect_links(feed("dump_lines", 1), f"{tmp_path}/job").catch_up(),
        [*initial_links, ("A", "Z")],
    )


def test_link_stream_uses_rocksdb_state_and_voxel_stream_is_stateless(feed, tmp_path):
    links.collect_links(feed("dump_lines", 3), f"{tmp_path}/links").catch_up()
    assert any(tmp_path.glob("links/progress/state/**/*.changelog")) and not any(
        tmp_path.rglob("*.delta")
    )
    scans.label_arriving_voxels(feed("voxel_lines", 3), f"{tmp_path}/voxels").catch_up()
    assert not (tmp_path / "voxels/progress/state").exists()


def test_top_pages_output_is_readable_with_limit_above_1000(feed, tmp_path):
    top_df = links.refresh_top_pages(
        feed("page_links", 3), f"{tmp_path}/job", count=1_001, iterations=0
    ).catch_up()
    assert sorted(row[0] for row in collect_rows(top_df))[:3] == [1, 2, 3]


@pytest.mark.parametrize("files", [1, 8])
def test_replay_delivers_all_rows_in_multiple_batches(spark, tmp_path, files):
    spark.range(100, numPartitions=files).write.parquet(f"{tmp_path}/table")
    batches = []
    stream = replay_table(spark, f"{tmp_path}/table", "id long", batches=4)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(collect_rows(batch))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert len(batches) == 4 and sorted(sum(batches, [])) == list(zip(range(100)))


def test_training_store_writes_unpartitioned_but_reads_volume_partitions(
    spark, feed, tmp_path
):
    records = scans.extend_training_set(
        feed("stack_files", 3), f"{tmp_path}/job"
    ).catch_up()
    assert not records.isEmpty() and not any(tmp_path.rglob("volume_id=*"))

    commit_log = CommitLog(spark, f"{tmp_path}/job/training_set/box-{FULL_BOX}")
    extra_records = records.withColumn("volume_id", records.volume_id % 1_000 + 5_000)
    with commit_log.attempt(commit_log.last_number() + 1) as commit_name:
        extra_records.write.partitionBy("volume_id").parquet(
            commit_log.path(commit_name, "records")
        )
    stored_df = TrainingStore(spark, f"{tmp_path}/job/training_set").records()
    assert_same_rows(stored_df, collect_rows(records) + collect_rows(extra_records))
