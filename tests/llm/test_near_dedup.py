from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from linkvox.llm import minhash_teams
from linkvox.llm.arrays import lengths_to_offsets
from linkvox.llm.minhash import MinHasher
from linkvox.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from linkvox.llm.shingles import ShingleSets
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.llm.plain import jaccard_groups
from tests.support.compare import assert_same_rows
from tests.support.failures import fail_first_task_attempts

GROUP_COLUMNS = ["doc_id", "n_shingles", "component_id", "group_size"]


def sketch_random_pairs(
    hasher: MinHasher, n_shared: int, n_unique: int, n_pairs: int = 2_000
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated similarity and LSH bucket collision count for random pairs of shingle sets."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sides = [
        np.sort(hashes[:, start : start + n_shared + n_unique]).ravel()
        for start in (0, n_unique)
    ]
    left, right = (
        hasher.sketch(
            ShingleSets(side, lengths_to_offsets(np.full(n_pairs, n_shared + n_unique)))
        )
        for side in sides
    )
    return hasher.similarities(left[0], right[0]), (left[1] == right[1]).sum(axis=1)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("shared", "own"), [(0, 1), (0, 50), (2, 1), (160, 20)])
def test_bias_corrected_estimates_match_theoretical_mean_and_std(bits, shared, own):
    similarity = shared / (shared + 2 * own)
    collision_prob = 2.0**-bits
    match_prob = similarity + (1 - similarity) * collision_prob
    estimates, _ = sketch_random_pairs(MinHasher.tuned(0.8, bits=bits), shared, own)
    assert estimates.mean() == approx(similarity, abs=0.005)
    assert estimates.std() == approx(
        (match_prob * (1 - match_prob) / 256) ** 0.5 / (1 - collision_prob), rel=0.1
    )


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (800, 100)])
def test_pairs_at_threshold_become_candidates_and_pass_similarity_filter(shared, own):
    hasher = MinHasher.tuned(0.8)
    estimates, collisions = sketch_random_pairs(hasher, shared, own)
    assert (hasher.rows, hasher.bands) == (5, 47) and collisions.mean() == approx(
        47 * 0.8**5, rel=0.03
    )
    assert collisions.min() > 0 and estimates.min() > hasher.least_estimate > 0.6


def test_tuning_rejects_infeasible_threshold():
    with pytest.raises(ValueError, match="too few"):
        MinHasher.tuned(0.01)


def near_duplicate_rows() -> list[tuple]:
    """Build variants of a base text, a chain of edits, a cluster near the threshold, and a pair exactly at it."""
    texts = [
        replace_random_words(generate_text("base", 150), seed, seed % 14)
        for seed in range(50)
    ] + [chain := generate_text("chain", 100)]
    texts += [chain := replace_random_words(chain, seed, 4) for seed in range(15)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(seed, 4 + seed % 14)}"
        for seed in range(50)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "A  b\tc d e f g h",
        *(generate_text(seed, 30) for seed in range(200, 230)),
    ]
    return [
        (1_000 - 7 * i % 400, text) for i, text in enumerate(texts)
    ] + edge_case_rows()


def test_groups_match_brute_force_jaccard(cluttered):
    docs = cluttered(near_duplicate_rows())
    expected = jaccard_groups(near_duplicate_rows(), width=2, threshold=0.8)
    groups_df = find_near_duplicates(docs, width=2)
    assert_same_rows(
        groups_df.select(*GROUP_COLUMNS, "kept"),
        [(*row, row[0] == row[2]) for row in expected],
    )

    deduped_df = drop_near_duplicates(docs, groups_df)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [
            row
            for row, group_row in zip(near_duplicate_rows(), expected)
            if group_row[0] == group_row[2]
        ],
    )


def test_no_edges_lost_across_blocks_or_task_retries(
    spark, frame, as_if_huge, monkeypatch
):
    monkeypatch.setattr(minhash_teams, "BLOCK_SETS", 6)
    monkeypatch.setattr(minhash_teams, "BLOCK_SHINGLES", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        groups_df = find_near_duplicates(
            fail_first_task_attempts(
                frame(DOCS_SCHEMA, near_duplicate_rows()).repartition(3)
            ),
            3,
            threshold=0.75,
        )
        assert_same_rows(
            groups_df.select(GROUP_COLUMNS),
            jaccard_groups(near_duplicate_rows(), width=3, threshold=0.75),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_large_near_duplicate_group_scales_linearly(frame, monkeypatch):
    """The variants are similar to the original, which has the largest id, but rarely to each other."""
    monkeypatch.setattr(minhash_teams, "BLOCK_SETS", 100)
    texts = [
        replace_random_words(generate_text("base", 200), seed, edits=3)
        for seed in range(1_500)
    ] + [generate_text("base", 200)] * 1_500
    with patch.object(
        minhash_teams, "_per_meeting", wraps=minhash_teams._per_meeting
    ) as spy:
        groups_df = find_near_duplicates(frame(DOCS_SCHEMA, enumerate(texts)))
    assert_same_rows(
        groups_df.select("component_id", "group_size").distinct(), [(0, 3_000)]
    )
    assert sum(call.args[0].count() for call in spy.call_args_list) < 1_600
