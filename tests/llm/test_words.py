import subprocess
import sys

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from linkvox.llm import batches
from linkvox.llm.cuckoo import CuckooFilter
from linkvox.llm.words import letter_words, split_on_whitespace, term_words
from tests.llm import plain

TEXTS = st.lists(
    st.text("abAB1.\x00é É\n\x0b\xa0—日\U0001f600", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts]).slice(1))
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    unigrams_by_text = [
        {(word,) for word in tokens[start:stop]}
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert unigrams_by_text == [plain.shingles(text, 1) for text in texts]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_letter_and_term_tokenizers_match_reference_regexes(texts):
    for tokenize, pattern in ((letter_words, r"\pL+"), (term_words, r"日|[abé1]+")):
        words = tokenize(pa.array(texts, pa.string()))
        tokens = words.spelled(np.arange(len(words.starts)))
        assert tokens.to_pylist() == regex.findall(pattern, " ".join(texts).lower())


def test_slice_batches_preserves_rows_and_respects_soft_size_limit():
    texts = ["", "a" * 25, *["abc"] * 9, "b" * 10]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(batch[1:])) < 10 for batch in slices
    )


def test_arrays_are_summed_across_partitions_chunks_and_task_groups(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLAB_VALUES", 4)
    monkeypatch.setattr(batches, "TASKS_PER_TEAM", 2)

    def accumulate_counts(record_batches, counts):
        for batch in record_batches:
            np.add.at(
                counts, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 5), 1
            )

    total = batches.sum_partition_arrays(
        spark.range(100, numPartitions=5), accumulate_counts, (3, 5), np.int64
    )
    assert total.tolist() == [[10] * 5, [10] * 5, [0] * 5]


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast_model = batches.broadcast(
        spark, CuckooFilter.holding(np.arange(9, dtype=np.uint64))
    )
    script = f"import pickle, sys; pickle.load(open({broadcast_model._path!r}, 'rb')); assert 'linkvox' not in sys.modules"
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, check=True)
