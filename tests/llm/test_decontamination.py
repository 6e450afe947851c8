import random
from dataclasses import replace
from itertools import combinations_with_replacement, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx, mark, warns

from linkvox.llm import decontamination
from linkvox.llm.alignment import clause_lcs_length, lcs_length, build_position_masks
from linkvox.llm.cosine_index import CosineIndex
from linkvox.llm.decontamination import find_leaks, unsearched_items
from linkvox.llm.latent_space import fit_latent_space
from linkvox.llm.leak_index import LeakRule
from linkvox.llm.passages import (
    PADDING,
    Passages,
    compute_idf,
    count_passage_frequencies,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import fail_first_task_attempts

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def make_contaminated_text(seed, leak: str) -> str:
    return f"{generate_text(f'before{seed}', 100 + random.Random(seed).randrange(32))} {leak} {generate_text(f'after{seed}', 100)}"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=70), st.lists(st.integers(0, 6), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, column in np.ndindex(len(left), len(right)):
        matched = table[row, column] + (left[row] == right[column])
        table[row + 1, column + 1] = max(
            matched, table[row, column + 1], table[row + 1, column]
        )
    assert lcs_length(build_position_masks(left), len(left), right) == table[-1, -1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=9),
    st.lists(st.integers(0, 7), max_size=14),
)
def test_clause_lcs_uses_optimal_split_points(passage, candidate):
    def total_lcs_length(bounds: list[int]) -> int:
        return sum(
            lcs_length(build_position_masks(passage[a:b]), b - a, candidate)
            for a, b in pairwise(bounds)
        )

    best = max(
        total_lcs_length([0, *cuts, len(passage)])
        for cuts in combinations_with_replacement(range(len(passage)), 2)
    )
    shared = sum(
        min(passage.count(word), candidate.count(word)) for word in set(passage)
    )
    assert clause_lcs_length(passage, candidate, clauses=3) == min(best, shared)


@mark.parametrize(("count", "recall"), [(2_000, 1.0), (20_000, 0.9)])
def test_cosine_index_recall_against_brute_force(count, recall):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((count, 128), np.float32) / 128**0.5
    queries = (
        0.7 * vectors[:1_000]
        + 0.7 * rng.standard_normal((1_000, 128), np.float32) / 128**0.5
    )
    expected = set(zip(*np.nonzero(queries @ vectors.T >= 0.5)))
    actual = {
        pair
        for matches in CosineIndex(vectors).search(queries, 0.5)
        for pair in zip(*matches)
    }
    assert (
        len(expected) > 900
        and actual <= expected
        and len(actual) >= recall * len(expected)
    )


def test_frequencies_and_svd_match_dense_matrix(frame):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(words(i % 5, 12), k=rng.randint(1, 90)))
        for i in range(200)
    ]
    terms = Passages.of(pa.array(texts)).terms()
    vocabulary = np.setdiff1d(terms, [PADDING])
    counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    frequencies = count_passage_frequencies(
        fail_first_task_attempts(
            frame("text string", zip([*texts, None])).repartition(3)
        )
    )
    assert frequencies[[PADDING, *vocabulary]].tolist() == [
        len(terms),
        *(counts > 0).sum(axis=0),
    ]

    idf = compute_idf(frequencies)
    matrix = counts * idf[vocabulary]
    _, values, vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    passages = frame(
        "terms array<int>, weight double", [(row, 1.0) for row in terms.tolist()]
    ).repartition(3)
    space = fit_latent_space(passages, vocabulary, idf, rank=5, power_iterations=2)
    assert space.singular_values == approx(values[:5], rel=1e-3)
    norms = [
        np.linalg.norm(latent, axis=1)
        for latent in (space.project(terms), matrix @ vectors[:5].T)
    ]
    assert norms[0] == approx(norms[1], rel=0.01)


@mark.filterwarnings("ignore:1 benchmark item")
def test_distinguishes_leaks_from_near_misses_with_edge_case_rows(
    frame, cluttered, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_BLOCK", 16)
    question = generate_text("question", 30)
    essay = generate_text("essay", 300)
    short = generate_text("short", 8)
    items = [
        (1, question, "Forty Two"),
        (1, question, "Forty Two"),
        (2, essay, None),
        (3, short, ""),
        (4, short, None),
    ]
    items += [
        (None, generate_text("nameless", 20), None),
        (5, None, None),
        (6, "", None),
        (7, "One", None),
    ]
    items += [(8, "la " * 12 + generate_text("refrain", 12), None)]
    half_question = " ".join(question.split()[:15])
    cases = [
        (make_contaminated_text(1, question), [1]),
        (make_contaminated_text(2, question.upper().replace(" ", ",\n")), [1]),
        (make_contaminated_text(3, replace_random_words(question, 3, edits=9)), [1]),
        (make_contaminated_text(4, f"{half_question}? It is forty-two."), [1]),
        (make_contaminated_text(5, f"{half_question}? It is twelve."), []),
        (make_contaminated_text(6, "It is forty-two."), []),
        (make_contaminated_text(7, " ".join(reversed(question.split()))), []),
        (make_contaminated_text(8, " ".join(essay.split()[130:170])), [2]),
        (make_contaminated_text(9, "la " * 4 + generate_text("refrain", 12)), [8]),
        (f"{generate_text('long', 30_000)} {short}", [3, 4]),
        (f"{generate_text('nameless', 20)} {question}", [None, 1]),
    ]
    expected = [(7, text, ids) for text, ids in cases + cases[:1]] + [
        (*row, []) for row in edge_case_rows()
    ]
    docs = cluttered([row[:2] for row in expected])
    result = find_leaks(docs, frame(BENCHMARK_SCHEMA, items))
    assert_same_rows(result.select("doc_id", "text", "leaks.item_id"), expected)
    assert result.columns == docs.columns


def test_retrieval_matches_brute_force_when_benchmark_size_exceeds_rank(frame):
    items = [generate_text(f"item{i}", 14 + i % 18) for i in range(900)]
    reworded = [
        replace_random_words(item, seed, len(item.split()) * (seed % 5) // 10)
        for seed, item in enumerate(items[:100])
    ]
    texts = [make_contaminated_text(seed, leak) for seed, leak in enumerate(reworded)]
    patterns = [
        (build_position_masks(item.split()), len(item.split())) for item in items
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, tokens in enumerate(map(str.split, texts))
        for item_id, (masks, length) in enumerate(patterns)
        if lcs_length(masks, length, tokens) >= (min_shared := max(10, 0.6 * length))
        and any(
            lcs_length(masks, length, tokens[start : start + 64]) >= min_shared
            for start in range(0, len(tokens), 16)
        )
    }
    rule = LeakRule(min_overlap_with_answer=0.6)
    result = find_leaks(
        frame(DOCS_SCHEMA, enumerate(texts)),
        frame("item_id long, text string", enumerate(items)),
        rule,
    )
    pairs = {
        (doc_id, item_id)
        for doc_id, ids in collect_rows(result.select("doc_id", "leaks.item_id"))
        for item_id in ids
    }
    assert len(expected) > 90 and pairs == expected


def zipf_text(seed, num_words: int) -> str:
    """Generate synthetic text from a large vocabulary with Zipf-like word frequencies."""
    rng = random.Random(seed)
    return " ".join(f"w{int(200_000 ** rng.random())}" for _ in range(num_words))


def reordered(item: str) -> str:
    """Split `item` into four clauses and join them in reverse order."""
    return ", ".join(
        " ".join(clause) for clause in np.array_split(item.split(), 4)[::-1]
    )


def test_reordered_clauses_are_detected_only_via_latent_space(frame):
    items = [(i, zipf_text(i, 28), "the answer" if i % 2 else None) for i in range(20)]
    texts = [
        f"{zipf_text(f'a{i}', 50 + i)} {reordered(item)} and so on"
        for i, item, _ in items
    ]
    texts += [
        f"{replace_random_words(reordered(items[1][1]), 0, edits=7)}{answer}"
        for answer in ("? The answer!", "?")
    ]
    docs = frame(DOCS_SCHEMA, enumerate([*texts, items[0][1]]))
    benchmark = frame(BENCHMARK_SCHEMA, items)

    leaks = find_leaks(docs, benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    expected = [(i, i, False) for i in range(20)] + [(20, 1, False), (22, 0, True)]
    assert sorted(leak[:3] for leak in leaks) == expected and all(
        0.4 <= leak.cosine <= 1 for leak in leaks
    )

    def fit_with_zero_loadings(*args):
        space = fit_latent_space(*args)
        return replace(space, loadings=0 * space.loadings)

    with patch.object(decontamination, "fit_latent_space", fit_with_zero_loadings):
        assert collect_rows(
            find_leaks(docs, benchmark).filter("size(leaks) > 0").select("doc_id")
        ) == [(22,)]


def test_large_benchmark_is_searched_in_single_pass(frame):
    items = [zipf_text(i, 20 + i % 13) for i in range(20_000)]
    leaks = (
        [replace_random_words(item, 0, edits=5) for item in items[:100]]
        + list(map(reordered, items[100:300]))
        + [""] * 200
    )
    texts = [
        f"{zipf_text(f'a{i}', 100 + i % 32)} {leak} {zipf_text(f'b{i}', 100)}"
        for i, leak in enumerate(leaks)
    ]
    with patch.object(
        decontamination, "_searched", wraps=decontamination._searched
    ) as search_spy:
        result = find_leaks(
            frame(DOCS_SCHEMA, enumerate(texts)),
            frame("item_id long, text string", enumerate(items)),
        )
    pairs = collect_rows(result.selectExpr("doc_id", "explode(leaks.item_id)"))
    assert search_spy.call_count == 1 and all(
        doc_id == item_id < 300 for doc_id, item_id in pairs
    )
    assert (
        sum(doc_id < 100 for doc_id, _ in pairs) == 100
        and len(pairs) >= 100 + 0.9 * 200
    )


def max_overlap(text: str, item: str, answer: str | None) -> float:
    """Return the highest overlap among all passage pairs that meet the default leak rule, or 0 if none do."""
    text, item, best = text.split(), item.split(), 0
    answer = answer.split() if answer else item[-4:]
    for passage in (
        item[start : start + 32] for start in range(0, max(len(item) - 16, 1), 16)
    ):
        for start in range(0, max(len(text) - 16, 1), 16):
            shared = lcs_length(
                build_position_masks(passage),
                len(passage),
                text[max(start - 16, 0) : start + 48],
            )
            if shared >= min(10, len(passage)):
                context = " ".join(
                    text[max(start - 64 - len(answer), 0) : start + 96 + len(answer)]
                )
                if shared / len(passage) >= (
                    0.4 if f" {' '.join(answer)} " in f" {context} " else 0.6
                ):
                    best = max(best, shared / len(passage))
    return best


@mark.parametrize("answer_words", [0, 1, 7])
def test_retrieval_matches_brute_force_when_rare_words_are_replaced(
    frame, answer_words
):
    rng = random.Random(answer_words)
    common_words = [f"common{i}" for i in range(40)]
    items = []
    texts = []
    for item_id in range(90):
        item = [
            rng.choice(common_words) if pos % 5 < 3 else f"rare{item_id}x{pos}"
            for pos in range(rng.randint(15, 60))
        ]
        answer = [f"answer{item_id}x{pos}" for pos in range(answer_words)]
        keep_prob = rng.choice([0.6, 0.8, 1])
        leak = [
            word if word in common_words and rng.random() < keep_prob else "other"
            for word in item[:-4]
        ] + item[-4:]
        padded_leak = [
            word
            for leak_word in leak
            for word in [leak_word, "filler"][: 1 + (rng.random() < 0.3)]
        ]
        parts = [padded_leak, rng.choices(common_words, k=rng.randrange(110)), answer][
            :: rng.choice([1, -1])
        ]
        items.append((item_id, " ".join(item), " ".join(answer) or None))
        texts.append(
            " ".join(sum(parts, rng.choices(common_words, k=rng.randrange(48))))
        )
    expected = [
        (doc_id, item_id, overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item, answer in items
        if (overlap := max_overlap(text, item, answer))
    ]
    result = find_leaks(
        frame(DOCS_SCHEMA, enumerate(texts * 2)).coalesce(1),
        frame(BENCHMARK_SCHEMA, items),
    )
    leaks = result.selectExpr(f"doc_id % {len(texts)} as doc_id", "inline(leaks)")
    assert len(expected) > 40
    assert_same_rows(leaks.select("doc_id", "item_id", "overlap"), expected * 2)


def test_short_item_requires_exact_match_and_nearby_answer_if_defined(frame):
    # The questions and answers are synthetic test data.
    question = "Who founded the Velmar guild?"
    choice = "Tin or brass?"
    items = [
        (1, question, "Orla Tesk"),
        (2, choice, "brass"),
        (3, question, None),
        (4, choice, None),
        (5, "?", None),
    ]
    cases = [
        (f"{question} Orla Tesk", [1, 3]),
        (
            make_contaminated_text(
                1, f"Orla Tesk. {generate_text('between', 50)} {question.upper()}"
            ),
            [1, 3],
        ),
        (make_contaminated_text(2, question), [3]),
        (
            make_contaminated_text(
                3, f"{question} {generate_text('between', 150)} Orla Tesk"
            ),
            [3],
        ),
        (make_contaminated_text(4, "Who founded the old Velmar guild? Orla Tesk"), []),
        (make_contaminated_text(5, choice), []),
        (make_contaminated_text(6, f"{choice} Brass."), [2]),
    ]
    docs = frame(DOCS_SCHEMA, [(7, text) for text, _ in cases])
    benchmark = frame(BENCHMARK_SCHEMA, items)
    with warns(UserWarning, match="1 benchmark items are too short"):
        assert_same_rows(
            find_leaks(docs, benchmark).select("text", "leaks.item_id"), cases
        )
    assert collect_rows(unsearched_items(benchmark)) == [(4, choice)]


def test_searches_benchmark_without_discriminative_terms(frame):
    items = [" ".join(random.Random(seed).choices("abc", k=5)) for seed in range(200)]
    result = find_leaks(
        frame(DOCS_SCHEMA, [(1, items[0])]),
        frame("item_id long, text string", enumerate(items)),
    )
    assert collect_rows(result.select("leaks.item_id")) == [
        ([i for i, item in enumerate(items) if item == items[0]],)
    ]


def test_latent_space_is_fit_on_all_passages_of_large_corpus(frame):
    rare_words = [f"rare{word}" for word in words(0, 40)]
    docs = frame(DOCS_SCHEMA, enumerate(["the same few words"] * 40_000 + rare_words))
    with patch.object(
        decontamination, "_searched", wraps=decontamination._searched
    ) as search_spy:
        find_leaks(
            docs, frame(BENCHMARK_SCHEMA, [(1, generate_text("item", 20), None)])
        )
    vectors = search_spy.call_args.args[1].space.embed(
        Passages.of(pa.array(rare_words))
    )
    assert np.linalg.norm(vectors, axis=1) == approx(1, abs=0.01)
    assert (search_spy.call_args.args[1].space.singular_values > 0.0015).sum() == len(
        set(rare_words)
    ) + 2


def test_fitting_on_texts_matches_fitting_on_passages(frame):
    texts = [zipf_text(i, 3 * i) for i in range(1, 120)] + [""]
    terms = Passages.of(pa.array(texts)).terms()
    idf = compute_idf(np.ones(1 << 20, np.int64))
    passages = frame(
        "terms array<int>, weight double", [(row, 0.5) for row in terms.tolist()]
    )
    vocabulary = np.setdiff1d(terms, [PADDING])
    weighted_texts = frame("text string, weight double", zip(texts, [0.5] * 120))
    text_space = fit_latent_space(passages.limit(0), vocabulary, idf, 5, weighted_texts)
    assert text_space.singular_values == approx(
        fit_latent_space(passages, vocabulary, idf, 5).singular_values, rel=1e-3
    )
