import pyarrow as pa
import pytest
from pytest import approx

from linkvox.llm import language_id, language_tail
from linkvox.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from linkvox.llm.language_scores import has_letters
from tests.llm.corpus import DOCS_SCHEMA, SYLLABLES, edge_case_rows, generate_text
from tests.llm.plain import train_language_classifier
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.failures import fail_first_task_attempts

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 50, language), language)
    for seed in range(20)
    for language in SYLLABLES
]
EXAMPLES += [
    ("skvorthaing", "south"),
    (None, "west"),
    ("zzz", None),
    ("zzz", "und"),
    ("", "north"),
]
# A word seen once in training, words whose longest known n-gram has length 5 down to 1, and a word with no known n-gram.
RARE_WORDS = ["skvorthaing", "zvorthz", "zvortz", "zvorz", "zvoz", "zvz", "zzz"]


@pytest.fixture(scope="module")
def examples(frame):
    return frame(LABELLED_SCHEMA, EXAMPLES)


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def predict_texts(model, *texts: str) -> list[tuple[str, float]]:
    predictions = model.head.verdicts(
        model.head.evidence(pa.array(texts)), has_letters(pa.array(texts))
    )
    return list(
        zip(
            predictions["lang_pred"].to_pylist(), predictions["score"].round(2).tolist()
        )
    )


def test_predicts_language_of_unseen_texts(model):
    assert model.languages == sorted(SYLLABLES)
    for language in SYLLABLES:
        texts = [generate_text(seed, 8, language).upper() for seed in range(100, 200)]
        assert set(predict_texts(model, *texts)) == {(language, 1.0)}


def test_prefers_known_words_and_backs_off_to_ngrams(model):
    texts = ["skvorthaing", "skvorthaingel", "zzzñozzz", "zzzñzzz"]
    assert [language for language, _ in predict_texts(model, *texts)] == [
        "south",
        "north",
        "south",
        "south",
    ]


def test_score_decreases_with_fraction_of_unknown_script(model):
    assert predict_texts(model, "ελληνικά", "ελληνικά vorund") == [
        ("east", 0.0),
        ("north", 0.5),
    ]


def test_ties_resolve_to_first_language(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, [("same", "b"), ("same", "a")]))
    assert predict_texts(model, "same") == [("a", 0.5)]


@pytest.mark.parametrize("head_entries", [0, 40, 1_500, 10**6])
def test_predictions_match_reference_regardless_of_broadcast_size(
    examples, cluttered, model, monkeypatch, head_entries
):
    for name, value in {
        "BATCH_BYTES": 500,
        "SHARD_ENTRIES": 2_000,
        "ASKING_BYTES": 10_000,
    }.items():
        monkeypatch.setattr(language_tail, name, value)
    mixed_texts = [
        f"{generate_text(seed, 2, 'north')} {generate_text(seed, 2, 'south')}"
        for seed in range(100, 160)
    ]
    docs = cluttered([*enumerate(RARE_WORDS + mixed_texts), *edge_case_rows()])
    split_model = train_language_model(examples, head_entries=head_entries)
    reference_classifier = train_language_classifier(EXAMPLES)
    assert len(split_model.head.tables[0].gain) <= head_entries and (
        split_model.tail is None
    ) == (head_entries == 10**6)

    predictions = identify_languages(docs, split_model)
    columns = ["doc_id", "text", "lang_pred", "score", "document"]
    rows = sorted(collect_rows(predictions.select(columns)), key=repr)
    assert rows == sorted(
        collect_rows(identify_languages(docs, model).select(columns)), key=repr
    )
    assert predictions.columns == docs.columns
    for _, text, language, score, _ in rows:
        assert (language, score) == approx(reference_classifier(text), abs=1e-5)


def test_singleton_word_contributes_regardless_of_corpus_size(frame, monkeypatch):
    monkeypatch.setattr(language_id, "UNSEEN_FREQUENCY", 0.5)
    model = train_language_model(
        frame(LABELLED_SCHEMA, [("aba bab " * 500, "a"), ("cd " * 1_000 + "abab", "b")])
    )
    assert predict_texts(model, "abab") == [("b", 0.91)]


@pytest.mark.parametrize("head_entries", [100, 10**6])
def test_drops_low_confidence_rows_despite_task_failures(
    examples, frame, model, as_if_huge, head_entries
):
    docs = frame(DOCS_SCHEMA, [*edge_case_rows(), (11, "ελληνικά vorund")]).selectExpr(
        "*", "'mine' AS score"
    )
    expected = [
        row
        for row in collect_rows(docs)
        if predict_texts(model, row[1] or "")[0][1] >= 0.65
    ]
    split_model = train_language_model(examples, head_entries=head_entries)
    assert_same_rows(
        filter_by_language_score(
            fail_first_task_attempts(docs.repartition(2)), split_model, 0.65
        ),
        expected,
    )
    assert filter_by_language_score(docs.limit(0), split_model, 0.65).isEmpty()


def test_classifies_edge_case_rows_without_shuffle(cluttered, model):
    predictions = identify_languages(cluttered(edge_case_rows()), model)
    rows = collect_rows(
        predictions.select("doc_id", "text", "lang_pred", "score", "computed")
    )
    assert [
        row[:2] for row in rows
    ] == edge_case_rows() and "Exchange" not in get_physical_plan(predictions)
    for _, text, language, score, passthrough in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES) == has_letter
            and 0 <= score <= has_letter
            and passthrough == "mine"
        )


def test_model_trained_without_labels_predicts_undetermined(frame):
    assert (
        predict_texts(
            train_language_model(frame(LABELLED_SCHEMA, [("words", None)])), "words", ""
        )
        == [("und", 0.0)] * 2
    )
