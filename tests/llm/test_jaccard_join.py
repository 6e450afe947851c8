import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkvox.llm import jaccard_join as joining
from linkvox.llm.jaccard_join import jaccard_join
from linkvox.llm.shingles import ShingleSets, Visits, find_similar_pairs
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows


def near_duplicate_rows() -> list[tuple]:
    """Generate near-duplicate (doc_id, text) rows.

    Includes small clusters near the similarity threshold, one large cluster, a chain of
    overlapping sliding windows, and texts that consist mostly of one shared passage.
    """
    rng = random.Random(0)
    chain_words = words("drift", 200)
    sizes = range(4, 200, 9)
    texts = [
        replace_random_words(
            generate_text(size, size), seed, rng.randint(0, size // 20)
        )
        for size in sizes
        for seed in range(4)
    ]
    texts += [
        replace_random_words(generate_text("crowd", 100), seed, rng.randint(1, 4))
        for seed in range(70)
    ]
    texts += [
        " ".join(chain_words[start : start + 60 + start % 9])
        for start in range(0, 120, 3)
    ]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(seed, rng.randint(4, 30))}"
        for seed in range(30)
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(1, 60)), min_size=1),
    st.sampled_from([0.3, 0.8, 0.9, 1.0]),
)
def test_similar_sets_pass_signature_and_bitmap_filters(spans, threshold):
    texts = [
        " ".join(map(str, range(start, start + size)))
        for start, size in sorted(spans, key=lambda span: span[1])
    ]
    sets = ShingleSets.of_texts(pa.array(texts), 1)
    exact_threshold = Fraction(str(threshold))
    expected = plain.similar_pairs(
        [plain.shingles(text, 1) for text in texts], threshold
    )
    assert [
        pair[:2]
        for pair in find_similar_pairs(
            sets, exact_threshold, np.arange(len(texts)), None
        )
    ] == expected

    visits = Visits.of(sets.sizes, exact_threshold)
    signatures_with_slack = zip(
        np.split(visits.signatures(sets), np.cumsum(visits.parts)), visits.slack
    )
    by_set_and_band = dict(zip(zip(visits.visitor, visits.band), signatures_with_slack))
    for smaller, larger in expected:
        band = visits.band[visits.visitor == smaller].max()
        (left_sigs, left_slack), (right_sigs, right_slack) = (
            by_set_and_band[smaller, band],
            by_set_and_band[larger, band],
        )
        assert np.count_nonzero(left_sigs != right_sigs) <= min(left_slack, right_slack)


def test_bitmap_and_component_pruning_skips_most_intersections(monkeypatch):
    texts = [
        replace_random_words(generate_text("crowd", 300), seed, 1)
        for seed in range(200)
    ] + [generate_text(seed, 300) for seed in range(200)]
    texts.sort(key=lambda text: len(plain.shingles(text, 3)))
    calls, original_overlap = [], ShingleSets.overlap
    monkeypatch.setattr(
        ShingleSets,
        "overlap",
        lambda *args: calls.append(args) or original_overlap(*args),
    )
    sets = ShingleSets.of_texts(pa.array(texts), 3)
    unique_labels = np.arange(len(texts))
    links = list(
        find_similar_pairs(
            sets, Fraction(9, 10), side=unique_labels, component=unique_labels
        )
    )
    assert len(links) == len(calls) == 199


def test_links_and_groups_are_exact_when_tiles_are_split_into_blocks(
    frame, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joining, "BLOCK_SHINGLES", 6 * joining.SET_WEIGHT)
    rows = near_duplicate_rows()
    join = jaccard_join(frame(DOCS_SCHEMA, rows), width=3, threshold=0.8)
    assert_same_rows(join.groups(), plain.jaccard_groups(rows, 3, 0.8))

    class_ids = {
        plain.shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    members = [(doc_id, plain.shingles(text, 3)) for doc_id, text in rows]
    assert_same_rows(
        join.membership(),
        [(doc_id, len(shingles), class_ids[shingles]) for doc_id, shingles in members],
    )
    sets = sorted(class_ids, key=class_ids.get)
    pairs = [(sets[i], sets[j]) for i, j in plain.similar_pairs(sets, 0.8)]
    assert_same_rows(
        join.links(),
        [(class_ids[a], class_ids[b], len(a & b), len(a | b)) for a, b in pairs],
    )


def test_keeps_one_row_per_group_for_edge_case_rows(cluttered):
    boundary_rows = [
        (21, "a b c d e f g h"),
        (20, "A b c d e f g h\ni"),
        (22, "a b c d e f g"),
    ]
    rows = (
        edge_case_rows()
        + boundary_rows
        + [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 150)]
    )
    docs = cluttered(rows)
    join = jaccard_join(docs)
    assert_same_rows(join.groups(), plain.jaccard_groups(rows, 5, 0.8))
    assert join.shingles.count() <= 3

    for duplicate in [
        (5, " one\n"),
        (7, generate_text("twice", 40)),
        (None, generate_text("twice", 40)),
        boundary_rows[0],
    ]:
        rows.remove(duplicate)
    deduplicated = join.keep_one_per_group(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows([row[:2] for row in collect_rows(deduplicated)], rows)


def test_rejects_invalid_threshold(frame):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(frame(DOCS_SCHEMA, []), threshold=0)
