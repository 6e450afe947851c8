"""Compare operators that split and hash raw bytes with reference implementations on synthetic Unicode edge cases."""

import random

import pytest

from linkvox.llm.collocations import mine_collocations
from linkvox.llm.hashed_features import fit_hasher
from linkvox.llm.near_dedup import find_near_duplicates
from linkvox.llm.resampling import (
    resample_documents,
    fit_importance,
    compute_importance_weights,
)
from tests.llm import plain
from tests.llm.corpus import DOCS_SCHEMA
from tests.support.compare import assert_same_rows

# Characters that are whitespace, line breaks or uppercase only under Unicode rules, and words that differ only in
# trailing null bytes, in the order of their 8-byte halves or in Unicode normalisation.
WORDS = [
    *"\x00\x1c\x1f\x7f\x85\xa0\u2028\u3000\ufeff\uffff\U0010ffff",
    *("\N{KELVIN SIGN}", "K", "k", "İ", "I", "ẞ", "ß", "@", "[", "`", "{", "_"),
    *(
        "a",
        "a\x00",
        "a" + "\x00" * 7,
        "a" + "\x00" * 8,
        "12345678abcdefgh",
        "abcdefgh12345678",
        "é",
        "e\u0301",
    ),
]
SEPARATORS = [*" " * 12, "\t", "  ", "\x0b", "\x0c", "\r\n", ". ", ""]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str]]:
    """Build chains of incrementally edited texts, so many pairs lie near any threshold, plus many exact duplicates."""
    rng, texts = random.Random(0), []
    for size in (1, 2, 5, 11, 21, 30, 45, 60):
        parts = [rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(size)]
        for _ in range(10):
            texts.append("".join(parts))
            for index in rng.choices(range(size), k=rng.randint(1, 3)):
                parts[index] = rng.choice(WORDS) + " "
    return list(enumerate(texts + texts[-1:] * 40, start=-20))


def test_collocations(frame, rows):
    labelled = [(text, ["a", "A", None][doc_id % 3]) for doc_id, text in rows]
    collocations_df = mine_collocations(
        frame("text string, lang string", labelled), min_count=2, sample_share=0.5
    )
    assert_same_rows(collocations_df, plain.collocations(labelled, 2, 5, 2_000, 100))


def test_near_duplicates(frame, rows):
    result_df = find_near_duplicates(frame(DOCS_SCHEMA, rows), width=2, threshold=0.8)
    groups_df = result_df.select("doc_id", "n_shingles", "component_id", "group_size")
    assert_same_rows(groups_df, plain.jaccard_groups(rows, 2, 0.8))


def test_resampling_with_head_and_tail_features(frame, rows):
    docs = frame(DOCS_SCHEMA, rows)
    target = rows[50:60]
    hasher = fit_hasher(docs, longest=2, buckets=97, head_features=20, sample_share=1.0)
    sampled_df = resample_documents(
        compute_importance_weights(
            docs, fit_importance(docs, frame(DOCS_SCHEMA, target), hasher)
        ),
        share=0.3,
    )
    expected = plain.importance_resample(
        rows, [text for _, text in target], 2, 97, 30, 20, 2024
    )
    assert_same_rows(
        sampled_df.select("doc_id", "n_features", "weight", "score", "rank"), expected
    )
