import math
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from linkvox.llm import hashed_features
from linkvox.llm.hashed_features import FeatureHasher, fit_hasher
from linkvox.llm.resampling import (
    resample_documents,
    fit_importance,
    compute_importance_weights,
)
from linkvox.llm.words import split_alphanumeric_words
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, generate_text
from tests.llm.plain import feature_buckets, importance_resample
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.failures import fail_first_task_attempts

HEAD = [b"a", b"ab", b"a b", b"b a", b"1 1", "é".encode(), "é a".encode()]
RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]
WEIGHTED_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb1é  _\x00", max_size=20), min_size=1, max_size=4),
    st.sets(st.sampled_from(HEAD)),
)
def test_head_and_tail_feature_buckets_match_reference_crc(texts, head):
    features = FeatureHasher.with_head(list(head), longest=3, buckets=997).features(
        split_alphanumeric_words(pa.array(texts))
    )
    expected = [
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in feature_buckets(text, 3, 997)
    ]
    assert sorted(pair for batch in features for pair in zip(*batch)) == sorted(
        expected
    )


def test_only_uncached_features_are_hashed(frame):
    docs = frame("text string", [("of the of the of, rare of the",), (None,)])
    hasher = fit_hasher(docs, head_features=3, sample_share=1.0)
    with patch.object(
        hashed_features.zlib, "crc32", wraps=hashed_features.zlib.crc32
    ) as crc32:
        list(hasher.features(split_alphanumeric_words(pa.array(["Of the new"]))))
    assert [call.args[0] for call in crc32.call_args_list] == [b"new", b" new"]


@pytest.mark.parametrize(
    ("longest", "target"), [(2, [generate_text("target", 500, "south"), None]), (3, [])]
)
def test_resampling_matches_reference_on_edge_case_rows(
    frame, cluttered, many_tasks, as_if_huge, longest, target
):
    rows = [
        (seed, generate_text(seed, seed, ["north", "south"][seed % 2]))
        for seed in range(100)
    ] + edge_case_rows()
    docs = cluttered(rows)
    hasher = fit_hasher(
        frame(DOCS_SCHEMA, rows), longest, buckets=500, sample_share=0.5
    )
    model = fit_importance(
        fail_first_task_attempts(frame(DOCS_SCHEMA, rows)),
        frame("text string", zip(target)),
        hasher,
    )
    weighted_df = compute_importance_weights(docs, model)
    sampled_df = resample_documents(weighted_df, share=0.58, min_words=20, seed=5)
    assert_same_rows(
        sampled_df.select(RESULT_COLUMNS),
        importance_resample(
            rows, target, longest, 500, percent=58, min_words=20, seed=5
        ),
    )
    assert "Exchange" not in get_physical_plan(weighted_df) and sorted(
        sampled_df.columns
    ) == sorted([*docs.columns, "n_features"])
    assert collect_rows(
        sampled_df.select("bid", "row", "position", "_slice").distinct()
    ) == [("mine",) * 4]


def test_rows_are_sampled_in_proportion_to_importance(frame):
    rows = [
        (doc_id, 20, 20, round(1000 * math.log(3)) * (doc_id % 2))
        for doc_id in range(100_000)
    ]
    sampled_df = resample_documents(frame(WEIGHTED_SCHEMA, rows), share=0.02).filter(
        "rank is not null"
    )
    assert sampled_df.count() == 2_000 and sampled_df.filter(
        "weight > 0"
    ).count() == approx(1_500, abs=60)


def test_ties_break_by_smallest_id_and_cutoff_can_split_duplicates(frame):
    ids = [None, 3, 2, 2, 1]
    noise = dict(
        collect_rows(
            resample_documents(
                frame(WEIGHTED_SCHEMA, [(doc_id, 20, 20, 0) for doc_id in ids])
            ).select("doc_id", "score")
        )
    )
    tied_df = frame(
        WEIGHTED_SCHEMA,
        [(doc_id, 20, 20, -noise[doc_id]) for doc_id in ids] + [(0, 19, 19, 10**6)],
    )
    expected = [(1, 1), (2, 2), (2, None), (3, None), (None, None), (0, None)]
    assert_same_rows(
        resample_documents(tied_df, share=0.59).select("doc_id", "rank"), expected
    )
