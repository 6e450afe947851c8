import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from linkvox.llm.ordinal import SparseRows, fit_ordinal, compute_loss_gradients
from linkvox.llm.quality import (
    grade_documents,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, words
from tests.support.compare import get_physical_plan, collect_rows

RATINGS_SCHEMA = "doc_id long, grade int"


def make_rated_text(seed: int) -> tuple[str, int]:
    """Return synthetic text and its grade: 5 if clean, 3 if it contains a made-up toxic word, 1 if corrupted."""
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(30, 300))
    if seed % 4 == 0:
        return (
            " ".join(
                rng.choice([[f"{word.upper()}!!" for word in tokens], tokens[:4] * 30])
            ),
            1,
        )
    if seed % 4 == 1:
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(["blarg", "snork", "drivvel"])
        )
    return " ".join(tokens), 3 if seed % 4 == 1 else 5


@pytest.fixture(scope="module")
def docs(frame):
    return frame(
        DOCS_SCHEMA,
        [(seed, make_rated_text(seed)[0]) for seed in [*range(600), 1, 1]]
        + [(None, "text"), (-1, None)],
    )


@pytest.fixture(scope="module")
def model(frame, docs):
    ratings = [(seed, make_rated_text(seed)[1]) for seed in [*range(400), 2]] + [
        (None, 9),
        (3, None),
        (9_999, 9),
        (-1, 1),
    ]
    return train_quality_model(docs, frame(RATINGS_SCHEMA, ratings), steps=1_000)


def test_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])

    def loss(params: np.ndarray) -> float:
        cdf = 1 / (1 + np.exp(params[:5, None] - [-np.inf, *params[5:], np.inf]))
        return -np.log(np.diff(cdf)[np.arange(5), levels]).sum()

    params = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -1.0, 0.2, 1.5])
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        compute_loss_gradients(params[:5], levels, params[5:])
    ) == approx(numerical_gradients, abs=1e-6)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.8, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    ratings = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=20_000)
    )
    rows = SparseRows(
        np.tile(np.arange(3), 20_000), features.ravel(), 3 * np.arange(20_001)
    )
    fitted = fit_ordinal(rows, ratings, slots=3, steps=4_000, sparsity=0.0)
    assert [*fitted.weights, *fitted.thresholds] == approx(
        [*weights, *thresholds], abs=0.15
    )


def plain_features(text: str) -> dict:
    """Return the unhashed features of an ASCII text, keyed by name."""
    terms = re.findall("[a-z0-9]+", text.lower())
    shapes = Counter(
        re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text))).split()
    )
    bigrams = list(pairwise(terms))
    return {
        **{("word", term): 1 for term in terms},
        **{
            ("shape", shape): (count / shapes.total()) ** 0.5
            for shape, count in shapes.items()
        },
        **{
            ("repeats", bucket): 1
            for bucket in range(
                10 * (len(bigrams) - len(set(bigrams))) // max(len(bigrams), 1)
            )
        },
        **{("length", bucket): 1 for bucket in range(len(terms).bit_length())},
    }


def to_dense(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and a dense matrix with one column per index."""
    feature_indices, column_indices = np.unique(rows.slots, return_inverse=True)
    matrix = np.zeros((len(rows.bounds) - 1, len(feature_indices)))
    np.add.at(
        matrix,
        (np.repeat(range(len(matrix)), np.diff(rows.bounds)), column_indices),
        rows.values,
    )
    return feature_indices, matrix


def test_feature_hashing_preserves_dot_products():
    texts = [make_rated_text(seed)[0][:150] for seed in range(12)] + [
        "",
        "One",
        "A1, b22; A1, b22; A1, b22!",
    ]
    unhashed = list(map(plain_features, texts))
    dot_products = [
        [
            sum(value * right.get(name, 0) for name, value in left.items())
            for right in unhashed
        ]
        for left in unhashed
    ]
    _, matrix = to_dense(extract_text_features(pa.array(texts)))
    assert matrix @ matrix.T == approx(np.array(dot_products), abs=1e-5)


def test_grades_match_dense_model_and_beat_class_prior_baseline(docs, model):
    graded = grade_documents(docs.filter("doc_id >= 400"), model, min_grade=2).collect()
    feature_indices, matrix = to_dense(
        extract_text_features(pa.array([row.text for row in graded]))
    )
    cdf = 1 / (
        1
        + np.exp(
            (matrix @ model.weights[feature_indices])[:, None]
            - [-np.inf, *model.thresholds, np.inf]
        )
    )
    probabilities = np.diff(cdf)
    assert [row.expected_grade for row in graded] == approx(
        probabilities @ [1, 3, 5], abs=1e-5
    )
    assert [row.tail_probability for row in graded] == approx(
        1 - probabilities[:, 0], abs=1e-5
    )
    levels = np.array([make_rated_text(row.doc_id)[1] // 2 for row in graded])
    baseline_log_likelihood = np.log(np.bincount(levels)[levels] / len(levels)).sum()
    assert (
        np.log(probabilities[np.arange(len(levels)), levels]).sum()
        > baseline_log_likelihood / 5
    )


def test_extra_columns_do_not_affect_training(frame, cluttered):
    rows = [(seed, make_rated_text(seed)[0]) for seed in range(40)]
    ratings = frame(
        RATINGS_SCHEMA, [(seed, make_rated_text(seed)[1]) for seed in range(40)]
    )
    baseline = train_quality_model(frame(DOCS_SCHEMA, rows), ratings, steps=20)
    with_extra_columns = train_quality_model(
        cluttered(rows),
        ratings.selectExpr("*", "'x' text", "1 bytes", "2 document"),
        steps=20,
    )
    assert (
        np.array_equal(baseline.weights, with_extra_columns.weights)
        and baseline.weights.any()
    )


def test_held_out_documents_are_graded_accurately(docs, model):
    graded = grade_documents(docs.filter("doc_id >= 400"), model, min_grade=5).collect()
    assert model.grades.tolist() == [1, 3, 5]
    assert (
        np.mean(
            [row.selected == (make_rated_text(row.doc_id)[1] == 5) for row in graded]
        )
        > 0.97
    )
    assert (
        np.mean(
            [abs(row.expected_grade - make_rated_text(row.doc_id)[1]) for row in graded]
        )
        < 0.2
    )


def test_toxic_word_at_end_of_long_text_lowers_score(model):
    text = " ".join(words(0, 3_000))
    clean_prob, toxic_prob = model.tails(
        extract_text_features(pa.array([text, f"{text} snork"]))
    )[:, 2]
    assert toxic_prob < clean_prob / 10


def test_edge_case_rows_are_graded_without_shuffle(cluttered, model):
    graded_df = grade_documents(
        cluttered(edge_case_rows()), model, min_grade=1, min_probability=1.0
    )
    rows = collect_rows(
        graded_df.select("doc_id", "text", "selected", "expected_grade")
    )
    assert [row[:3] for row in rows] == [
        (*row, bool(row[1])) for row in edge_case_rows()
    ]
    assert all(
        1 <= round(row[3], 9) <= 5 for row in rows
    ) and "Exchange" not in get_physical_plan(graded_df)


@pytest.mark.parametrize(
    ("bound", "grades"),
    [({"max_examples": 1}, 1), ({"max_examples": 7}, 7), ({"max_bytes": 10}, 0)],
    ids=str,
)
def test_training_respects_sample_limits_and_handles_few_grades(
    frame, docs, bound, grades
):
    limited_model = train_quality_model(
        docs,
        frame(RATINGS_SCHEMA, [(seed, seed) for seed in range(50)]),
        steps=10,
        **bound,
    )
    row = grade_documents(docs, limited_model, min_grade=0).first()
    assert len(limited_model.grades) == grades and row.selected == (
        row.expected_grade is not None
    ) == (grades > 0)
