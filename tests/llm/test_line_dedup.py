import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkvox.llm.cuckoo import CuckooFilter
from linkvox.llm.line_dedup import LineIndex
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows
from tests.llm.plain import remove_shared_lines
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.failures import fail_first_task_attempts, fail_at_commit

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
ROWS = [
    (100 + n, f"Menu {n % 5}\nown {n}\n\n \t\n\tFOOTER {n % 9}\r\nmenu {n % 5}")
    for n in range(24)
]
ROWS += [
    (200, "menu 0"),
    (201, "again\n" * 5),
    (202, "É"),
    (203, "é"),
    (204, "é\xa0"),
    (205, "É\nONE"),
]


def keys(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(0, 300), st.booleans())
def test_cuckoo_filter_contains_remaining_keys_after_deletes(
    seed, count, few_fingerprints
):
    inserted_keys = keys(seed, count) >> (11 if few_fingerprints else 0)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(inserted_keys).to_bytes())
    cuckoo.delete(inserted_keys[::2])
    assert cuckoo.contains(inserted_keys[1::2]).all()
    cuckoo.delete(inserted_keys[1::2])
    assert not cuckoo.buckets.any()


def test_cuckoo_filter_fills_via_evictions_and_reports_overflow():
    cuckoo = CuckooFilter(np.zeros((1024, 4), np.uint16))
    assert cuckoo.insert(keys(1, 3_700)) and cuckoo.contains(keys(1, 3_700)).all()
    assert cuckoo.contains(keys(2, 400_000)).mean() < 2 / 8_000
    with pytest.raises(KeyError):
        cuckoo.delete(keys(3, 5))
    assert not cuckoo.insert(keys(4, 390))


@pytest.mark.parametrize("filters_are_huge", [False, True])
def test_drops_only_shared_lines_from_edge_case_rows(
    spark, cluttered, tmp_path, filters_are_huge, request
):
    if filters_are_huge:
        request.getfixturevalue("as_if_huge")
    rows = ROWS + edge_case_rows()
    docs = cluttered(rows)
    result = (
        LineIndex(spark, str(tmp_path), min_documents=3, shards=16)
        .insert(docs)
        .drop_lines(docs)
        .toArrow()
    )
    assert_same_rows(result.select(RESULT_COLUMNS), remove_shared_lines(rows, rows, 3))
    assert result.column_names == [*docs.columns, "n_dropped"] and set(
        result["dropped"].to_pylist()
    ) == {"mine"}


def test_index_supports_incremental_inserts_and_deletes(spark, frame, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_documents=3, shards=1)

    def assert_index_matches(indexed_rows):
        assert_same_rows(
            open_index().drop_lines(frame(DOCS_SCHEMA, ROWS)),
            remove_shared_lines(ROWS, indexed_rows, 3),
        )
        filters = [
            CuckooFilter.from_bytes(serialized)
            for _, serialized in collect_rows(open_index().filters())
        ]
        num_fingerprints = sum(np.count_nonzero(cuckoo.buckets) for cuckoo in filters)
        assert num_fingerprints == open_index().frequent_keys().count()

    open_index().insert(frame(DOCS_SCHEMA, ROWS[:11])).insert(
        frame(DOCS_SCHEMA, ROWS[5:])
    )
    assert_index_matches(ROWS)
    ids_to_delete = frame(
        "doc_id long", [(999,), *((doc_id,) for doc_id, _ in ROWS[12:] * 2)]
    )
    with fail_at_commit(1), pytest.raises(InterruptedError):
        open_index().delete(frame(DOCS_SCHEMA, ROWS))
    open_index().delete(ids_to_delete).delete(ids_to_delete)
    assert_index_matches(ROWS[:12])
    with pytest.raises(ValueError, match="min_documents=3"):
        LineIndex(spark, str(tmp_path), min_documents=4, shards=1)


@pytest.mark.parametrize("keys_fit", [True, False])
def test_exact_counts_eliminate_filter_false_positives(
    spark, frame, tmp_path, monkeypatch, keys_fit
):
    if not keys_fit:
        monkeypatch.setattr("linkvox.llm.line_dedup.KEY_BYTES", 1 << 30)
    monkeypatch.setattr(
        CuckooFilter,
        "contains",
        lambda self, query_keys: np.ones(len(query_keys), bool),
    )
    docs = fail_first_task_attempts(frame(DOCS_SCHEMA, ROWS).coalesce(2))
    index = LineIndex(spark, str(tmp_path), min_documents=3, shards=1).insert(docs)
    assert_same_rows(index.drop_lines(docs), remove_shared_lines(ROWS, ROWS, 3))
    assert ("Join" not in get_physical_plan(index.drop_lines(docs))) == keys_fit
