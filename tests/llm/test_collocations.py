import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from linkvox.llm import bloom, collocations, phrase_counts
from linkvox.llm.bloom import BloomFilter
from linkvox.llm.collocations import find_frequent_phrases, mine_collocations
from linkvox.llm.phrase_counts import PhraseCandidates, TextSegments
from tests.llm import plain
from tests.llm.corpus import edge_case_rows, words
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import fail_first_task_attempts

LABELLED_SCHEMA = "text string, lang string"
IDIOMS = [
    "Red herring",
    "once in a\tblue moon ever",
    "ÉÉ éé",
    "la la la",
    "\N{FULLWIDTH TILDE} x",
    "\U0001d538 y",
]


def make_corpus() -> list[tuple]:
    rng, rows = random.Random(0), []
    for seed in range(90):
        parts = [word[:3] for word in words(seed, 40)] + rng.sample(IDIOMS, 3)
        text = "".join(
            part + rng.choice([*" " * 20, *".,;:!?\n\x0b\x0c\r", " \t"])
            for part in rng.sample(parts, 43)
        )
        rows.append((text, ["north", "und", None, "", "north"][seed % 5]))
    return (
        rows
        + rows[:1] * 5
        + [(text and text[:3_000], "odd") for _, text in edge_case_rows()]
    )


def expected_frequent_phrases(rows, min_count: int, longest: int = 5) -> list[tuple]:
    return [
        (*key, count)
        for key, count in plain.phrase_counts(rows, longest).items()
        if count >= min_count
    ]


def test_pass_counts_candidates_and_negative_border_without_recounting(frame):
    def build_filter(*phrases: str) -> BloomFilter:
        df = frame("lang string, text string", [("a", phrase) for phrase in phrases])
        return BloomFilter.empty(100).including(df, collocations._hash_phrases)

    def get_counted_phrases(candidates: PhraseCandidates) -> list[str]:
        occurrences = candidates.occurrences(
            TextSegments("a", pa.array(["a b c d. a", "b"]))
        )
        return [
            "abcdab"[start : start + length]
            for length, starts, _ in occurrences
            for start in starts
        ]

    first = build_filter("a", "b", "c", "a b")
    second = build_filter("a", "b", "c", "d", "a b", "b c")
    assert get_counted_phrases(PhraseCandidates(5, first)) == [*"abcdab", "ab", "bc"]
    assert get_counted_phrases(PhraseCandidates(5, second, earlier=first)) == [
        "cd",
        "abc",
    ]


@pytest.mark.parametrize(
    ("share", "passes"), [(0.0, {5}), (0.2, {2, 3, 4, 5}), (1.0, {1})]
)
def test_sample_fraction_affects_number_of_passes_but_not_counts(frame, share, passes):
    with patch.object(
        collocations, "covered_pieces", wraps=collocations.covered_pieces
    ) as spy:
        result_df = find_frequent_phrases(
            frame(LABELLED_SCHEMA, make_corpus()), min_count=4, sample_share=share
        )
    assert_same_rows(result_df, expected_frequent_phrases(make_corpus(), 4))
    assert 1 + spy.call_count in passes


def test_counts_are_exact_with_many_shards_saturated_filter_and_task_retries(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "TALLY_BYTES", 2_000)
    monkeypatch.setattr(phrase_counts, "MERGED_PHRASES", 50)
    monkeypatch.setattr(bloom, "MAX_WORDS", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs_df = fail_first_task_attempts(
            frame(LABELLED_SCHEMA, make_corpus()).repartition(3)
        )
        assert_same_rows(
            find_frequent_phrases(docs_df, min_count=3, longest=7),
            expected_frequent_phrases(make_corpus(), 3, longest=7),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("per_language", "percent"), [(2_000, 100), (15, 60)])
def test_collocations_match_reference_implementation(
    cluttered, as_if_huge, per_language, percent
):
    result_df = mine_collocations(
        cluttered(make_corpus(), LABELLED_SCHEMA),
        4,
        5,
        per_language,
        percent,
        sample_share=1.0,
    )
    assert_same_rows(
        result_df, plain.collocations(make_corpus(), 4, 5, per_language, percent)
    )


def test_scores_are_exact_beyond_64_bits(frame):
    count = 10**13 + 1
    left = 10**15 + 3
    right = 10**14 + 7
    total = 9 * 10**16 + 1
    rows = [("a", "x y", count), ("a", "x", left), ("a", "y", right), ("a", "", total)]
    rows += [
        ("b", "x y", 10**15 - 1),
        ("b", "x", 10**15),
        ("b", "y", 10**15),
        ("b", "", 10**15 + 1),
    ]
    scores_df = collocations._score_splits(
        frame("lang string, phrase string, count long", rows)
    ).select("lang", "score")
    assert sorted(collect_rows(scores_df)) == [
        ("a", 1000 * count * total // (left * right)),
        ("b", 999),
    ]


def test_counts_overlapping_phrases_in_long_unpunctuated_text(frame):
    result_df = find_frequent_phrases(
        frame(LABELLED_SCHEMA, [("ha " * 200_000, None)]), longest=3, sample_share=1.0
    )
    assert sorted(count for *_, count in collect_rows(result_df)) == [
        199_998,
        199_999,
        200_000,
        200_000,
    ]
