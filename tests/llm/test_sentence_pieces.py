from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx
from sentencepiece import SentencePieceProcessor

from linkvox.llm.encoders import TokenizerFile
from linkvox.llm.gumbel_search import log_inclusion_probability, sample_paths
from linkvox.llm.piece_lattice import UNKNOWN, Lattice, Vocabulary
from linkvox.llm.sentence_pieces import decode_pieces, sample_segmentations
from linkvox.llm.tables import PIECE_MODEL
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, generate_text
from tests.support.compare import get_physical_plan, collect_rows
from tests.support.failures import fail_first_task_attempts


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=TokenizerFile.read(PIECE_MODEL).content)


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary.of(model, alpha=0.3)


def all_segmentations(text: str, model, vocabulary) -> dict[tuple, float]:
    """Map every possible segmentation of the text to its probability."""

    def enumerate_segmentations(suffix: str):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            piece_id = model.piece_to_id(suffix[:length])
            if length == 1 or not model.is_unknown(piece_id):
                yield from (
                    (
                        UNKNOWN if model.is_unknown(piece_id) else piece_id,
                        *remaining_ids,
                    )
                    for remaining_ids in enumerate_segmentations(suffix[length:])
                )

    weights = {
        ids: np.exp(vocabulary.scores[list(ids)].sum())
        for ids in enumerate_segmentations(text)
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def draw_samples(texts: list[str], vocabulary, count: int) -> list[list[tuple]]:
    """Return a list of `(ids, probability, inclusion probability)` samples for each text."""
    lattice = Lattice.of(texts, vocabulary)
    samples_by_text = [[] for _ in texts]
    samples, threshold = sample_paths(
        lattice, np.arange(len(texts), dtype=np.uint64) + 1, count
    )
    for sample in samples:
        pieces = lattice.piece[sample.edges]
        inclusion_probs = np.exp(
            log_inclusion_probability(sample.log_probability, threshold)
        )
        for text_index in sample.texts:
            ids = tuple(
                pieces[
                    sample.bounds[text_index] : sample.bounds[text_index + 1]
                ].tolist()
            )
            samples_by_text[text_index].append(
                (
                    ids,
                    np.exp(sample.log_probability[text_index]),
                    inclusion_probs[text_index],
                )
            )
    return samples_by_text


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("▁thein.\n𓀀", max_size=6), min_size=1, max_size=4))
def test_exhaustive_sampling_returns_each_segmentation_once(model, vocabulary, texts):
    for text, samples in zip(texts, draw_samples(texts, vocabulary, count=33)):
        expected = all_segmentations(text, model, vocabulary)
        assert len(samples) == len(expected)
        assert {ids: probability for ids, probability, _ in samples} == approx(expected)
        assert {inclusion_prob for *_, inclusion_prob in samples} == {1.0}


def test_sampling_is_without_replacement_and_inclusion_weights_remove_bias(
    model, vocabulary
):
    text, n_trials = "▁then▁is", 30_000
    expected = all_segmentations(text, model, vocabulary)
    trials = draw_samples([text] * n_trials, vocabulary, count=3)
    first_counts, second_counts = (
        Counter(samples[rank][0] for samples in trials) for rank in (0, 1)
    )
    estimates = Counter()
    for ids, probability, inclusion_prob in (
        sample for samples in trials for sample in samples
    ):
        estimates[ids] += probability / inclusion_prob / n_trials
    for ids, probability in expected.items():
        second_prob = sum(
            first_prob * probability / (1 - first_prob)
            for first_ids, first_prob in expected.items()
            if first_ids != ids
        )
        assert [first_counts[ids] / n_trials, second_counts[ids] / n_trials] == approx(
            [probability, second_prob], abs=0.01
        )
        assert estimates[ids] == approx(probability, abs=0.01)


def test_finds_only_alternative_segmentation_at_end_of_long_text(vocabulary):
    (samples,) = draw_samples(["\n" * 5_000 + "in"], vocabulary, count=3)
    assert sorted(len(ids) for ids, *_ in samples) == [5_001, 5_002]


def test_edge_case_rows_round_trip_in_every_sample(cluttered, model):
    sampled_df = sample_segmentations(
        cluttered(edge_case_rows()), PIECE_MODEL, samples=3
    )
    rows = collect_rows(sampled_df.select("doc_id", "text", "samples", "seed"))
    assert [
        row[:2] for row in rows
    ] == edge_case_rows() and "Exchange" not in get_physical_plan(sampled_df)
    for _, text, samples, passthrough in rows:
        assert (
            len({tuple(sample["ids"]) for sample in samples}) == len(samples)
            and passthrough == "mine"
        )
        assert len(samples) == 3 or len(text or "") < 10
        for sample in samples:
            assert model.decode(sample["ids"]) == (text or "") and sample["round_trip"]
            assert (
                -np.inf < sample["log_probability"] <= 1e-9
                and -np.inf < sample["inclusion_score"] <= 0
            )


def test_sampling_is_deterministic_per_row_and_seed(frame):
    docs = frame(DOCS_SCHEMA, [(i // 2, generate_text(i // 4, 30)) for i in range(40)])

    def sample_ids(df, **options) -> list:
        return sorted(
            collect_rows(
                sample_segmentations(df, PIECE_MODEL, **options).select(
                    "doc_id", "samples.ids"
                )
            )
        )

    baseline = sample_ids(docs.coalesce(1))
    assert (
        baseline
        == sample_ids(fail_first_task_attempts(docs.repartition(3)))
        != sample_ids(docs, seed=1)
    )
    assert baseline[0] == baseline[1] and baseline[0][1] != baseline[2][1]


def test_decoding_matches_sentencepiece(frame, model):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(upper_bound, size=i % 6).tolist()
        for upper_bound in (3, 300, 32_000)
        for i in range(120)
    ]
    id_lists += [model.encode(text) for text in ("  indented", " ", "a▁b")]
    decoded_df = decode_pieces(
        frame("ids array<int>", zip([*id_lists, None, [None], [5, 32_000], [-1]])),
        PIECE_MODEL,
    )
    assert [text for _, text in collect_rows(decoded_df)] == [
        *map(model.decode, id_lists),
        None,
        None,
        None,
        None,
    ]


def test_round_trip_is_false_for_lossy_encoding(frame):
    sampled_df = sample_segmentations(
        frame(DOCS_SCHEMA, [(1, "a▁b")]), PIECE_MODEL, samples=1
    ).select(F.inline("samples"))
    assert collect_rows(
        decode_pieces(sampled_df, PIECE_MODEL).select("text", "round_trip")
    ) == [("a b", False)]


def test_tied_segmentations_are_sampled_uniformly(model):
    first_counts = Counter(
        samples[0][0]
        for samples in draw_samples(
            ["▁in"] * 4_000, Vocabulary.of(model, alpha=0.0), count=1
        )
    )
    assert list(first_counts.values()) == approx([1_000] * 4, rel=0.1)


def test_decodes_duplicate_long_and_empty_inputs_preserving_extra_columns(
    cluttered, model
):
    texts = ["twice", "twice", generate_text("long", 20_000)]
    encoded_df = cluttered(
        [(model.encode(text), 7) for text in texts], "ids array<int>, text int"
    )
    assert collect_rows(
        decode_pieces(encoded_df, PIECE_MODEL).select("text", "samples")
    ) == [(text, "mine") for text in texts]
    assert decode_pieces(encoded_df.limit(0), PIECE_MODEL).isEmpty()
