from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linkvox.llm import locators
from linkvox.llm.exact_dedup import deduplicate_stream
from linkvox.llm.queries_sql import EXACT_DEDUP
from linkvox.streaming.feeds import read_file_stream
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows
from tests.support.built_tables import arrow_table
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.failures import fail_at_commit

SCHEMA = f"{DOCS_SCHEMA}, digest string, row string, _metadata string"
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a function that writes rows to a new file and returns the stream and cumulative expected results.

    The input paths deliberately contain special characters.
    """
    input_dir = tmp_path / "in box%41"
    written_rows = []
    input_dir.mkdir()

    def write_batch(rows):
        pq.write_table(
            arrow_table(SCHEMA, rows),
            input_dir / f"part {len(written_rows)}+[a].parquet",
        )
        written_rows.extend(rows)
        conn = duckdb.connect().register(
            "documents", arrow_table(DOCS_SCHEMA, written_rows)
        )
        return read_file_stream(spark, str(input_dir), SCHEMA, 1), [
            row[:4] for row in conn.sql(EXACT_DEDUP).fetchall()
        ]

    return write_batch


def test_deduplicates_across_restarts_and_keeps_smallest_id(spark, inbox, tmp_path):
    stream, _ = inbox([*edge_case_rows(), (30, "late\t copy")])
    with fail_at_commit(1, after_marker=True), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        deduplicate_stream(stream, f"{tmp_path}/job").catch_up()
    stream, expected = inbox(
        [
            (20, "late copy"),
            (21, "late copy "),
            (22, "late\xa0copy"),
            (23, None),
            (4, "One"),
        ]
    )
    decisions = deduplicate_stream(stream, f"{tmp_path}/job").catch_up()
    assert_same_rows(decisions.select(RESULT_COLUMNS), expected)
    assert "Python" not in get_physical_plan(
        decisions
    ) and "Arrow" not in get_physical_plan(decisions)

    assert any((tmp_path / "job/progress/state").rglob("*.changelog"))
    state = spark.read.format("statestore").load(f"{tmp_path}/job/progress").collect()
    assert len(state) == sum(kept for *_, kept in expected) and "copy" not in str(state)


@pytest.mark.parametrize("is_huge", [False, True])
def test_digest_collisions_are_resolved_by_full_text(
    inbox, tmp_path, request, monkeypatch, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(locators, "STRETCHES_PER_GROUP", 1)
    inbox([(5, "ab"), (6, "cd"), (7, "cd"), (8, "a  b"), (9, "")])
    stream, expected = inbox(
        [(1, "cd"), (2, "ef"), (10, "ab"), (11, "a\nb"), (12, None)]
    )
    job = deduplicate_stream(
        stream,
        f"{tmp_path}/job",
        digest=lambda text: (F.length(text) % 2).cast("string"),
    )
    assert_same_rows(job.catch_up().select(RESULT_COLUMNS), expected)


def test_fetch_texts_avoids_shuffle_and_redundant_file_scans(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(locators, "STRETCHES_PER_GROUP", 3)
    for name, rows in {
        "a": 10,
        "b": 70_000,
        "c": 40_000,
        "d": 5,
        "huge": 140_000,
    }.items():
        pq.write_table(
            arrow_table(DOCS_SCHEMA, [(row, f"{name}{row}") for row in range(rows)]),
            tmp_path / f"{name}.parquet",
        )
    scan = spark.read.parquet(str(tmp_path))
    rows = scan.select(
        *locators.locator_columns(scan),
        (F.col("doc_id") % 2 == 0).alias("is_marked"),
        "text",
    )
    requested = rows.filter("row % 1001 = 7 or row % 32768 = 32767")
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        fetched = locators.fetch_texts(
            requested.union(requested.withColumn("is_marked", F.lit(False))).drop(
                "text"
            )
        )
    assert_same_rows(fetched, requested)

    text_dfs = [
        call.args[0]._df
        for call in write_spy.call_args_list
        if "text" in call.args[0]._df.columns
    ]
    file_names = [
        file.rpartition("/")[2]
        for df in text_dfs
        for file in df.inputFiles()
        if str(tmp_path) in file
    ]
    assert file_names == [f"{name}.parquet" for name in ("a", "b", "c", "huge", "huge")]
    assert not any("hashpartitioning" in get_physical_plan(df) for df in text_dfs)
