import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkvox.llm.encoders import TokenizerFile
from linkvox.llm.tables import BYTE_TOKENIZER, PIECE_MODEL
from linkvox.llm.token_counts import count_tokens
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import fail_first_task_attempts

# These affect tokenization across a split: whitespace runs, contractions, special tokens and multi-byte characters.
EDGE_CASE_FRAGMENTS = [
    *" " * 8,
    *"\n\t\xa0 \x85\x1c'l1é日́𓀀",
    "'ll",
    "the",
    "Ing",
    "...",
    "<|endoftext|>",
    "<|end",
    "<s>",
]


def reference_token_counter(name: str):
    content = TokenizerFile.read(name).content
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return TokenizerFile.read(BYTE_TOKENIZER).encoder(), reference_token_counter(
        BYTE_TOKENIZER
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_counting_by_distinct_word_matches_full_text_encoding(counters, texts):
    encoder, reference_count = counters
    assert encoder.count(pa.array(texts)).tolist() == list(map(reference_count, texts))


@pytest.mark.parametrize(
    "tokenizer", [BYTE_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL]
)
def test_chunked_counts_match_full_text_encoding(cluttered, tokenizer):
    rng = random.Random(0)
    reference_count = reference_token_counter(tokenizer)
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i))) for i in range(20, 400)
    ]
    counts = count_tokens(
        cluttered(rows), tokenizer, chunk_chars=70, overlap_chars=50
    ).toArrow()
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(counts.drop("n_chunks"), expected)
    assert sum(counts["n_chunks"].to_pylist()) > 2_000


def test_short_edge_case_texts_are_never_split_inside_a_pretoken(counters):
    encoder, reference_count = counters
    texts = list(map("".join, product([*" \n\xa0'l1.é", "<|endoftext|>"], repeat=5)))
    assert encoder.count(pa.array(texts)).tolist() == list(map(reference_count, texts))


def test_chunk_overlap_expands_to_span_long_word(frame):
    base_text = generate_text(1, 600)[:3_000]
    rows = [
        (1, base_text),
        (2, base_text[:1_000] + "a" * 200 + base_text[1_200:]),
        (3, "a" * 3_000),
    ]
    reference_count = reference_token_counter(BYTE_TOKENIZER)
    counts_df = count_tokens(
        fail_first_task_attempts(frame(DOCS_SCHEMA, rows)),
        BYTE_TOKENIZER,
        chunk_chars=100,
        overlap_chars=60,
    )
    assert sorted(collect_rows(counts_df)) == [
        (doc_id, 3_000, reference_count(text), n_chunks)
        for (doc_id, text), n_chunks in zip(rows, (30, 6, 1))
    ]
