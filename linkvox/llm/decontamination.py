"""Detect benchmark contamination: items that appear in documents verbatim, paraphrased or with reordered clauses."""

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import to_list_array
from linkvox.llm.batches import broadcast, map_slices, with_computed_columns
from linkvox.llm.documents import (
    DOCUMENT_KEY_FIELD,
    select_keyed_texts,
    document_key,
    text_or_empty,
)
from linkvox.llm.latent_space import LatentSpace, fit_latent_space
from linkvox.llm.leak_index import LeakIndex, LeakRule
from linkvox.llm.passages import (
    PADDING,
    PASSAGE_WORDS,
    Passages,
    compute_idf,
    count_passage_frequencies,
)
from linkvox.llm.words import term_words
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import store, store_measuring

# Maximum number of benchmark passages per corpus scan. This limits each broadcast to about 110 MB.
PASSAGES_PER_BLOCK = 1 << 16
COMMON_TERMS = 8192
# Terms in more benchmark passages than this are not discriminative, so the latent space drops them as stop words.
STOP_PASSAGES = 32
# Weight of the corpus passages in the SVD, relative to the benchmark passages.
CORPUS_WEIGHT = 0.25
# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4

_EVIDENCE = ["item_id", "in_order", "overlap", "has_answer", "cosine", "first_word"]
_LEAKS = f"{DOCUMENT_KEY_FIELD}, item_id long, in_order boolean, overlap double, has_answer boolean, cosine double, first_word long"
_SOUGHT = "item_id long, terms array<int>, words binary, answer binary, is_short boolean, has_own_answer boolean"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a `leaks` column with the best match for each `benchmark(item_id, text, optional answer)` item in `text`.

    Entries are `(item_id, in_order, overlap, has_answer, cosine, first_word)`, sorted by id; the best match is
    the maximum by these fields. Both inputs are split into 32-word passages with a stride of 16, ignoring case and
    punctuation. Passages that share rare words, or are close in a latent semantic space, are aligned by longest
    common subsequences and evaluated against `rule`. Any part of a long item can therefore match, anywhere in a
    text of any length. A warning reports the number of `unsearched_items`, if there are any.

    A null or empty text, or an empty benchmark, produces no leaks. Items with no words are ignored, duplicate
    items count once, and identical items with different ids are all listed; null is a valid id. Duplicate rows
    are preserved, empty input produces no rows, and an existing `leaks` column is overwritten.
    """
    join_key = make_unique_column_name(docs, "document")
    leaks_col = make_unique_column_name(docs, "found")
    best_matches = (
        _find_matches(docs, benchmark, rule)
        .groupBy("document", "item_id")
        .agg(F.max(F.struct(_EVIDENCE)).alias("best"))
    )
    leaks = best_matches.groupBy(F.col("document").alias(join_key)).agg(
        F.sort_array(F.collect_list("best")).alias(leaks_col)
    )
    joined = lookup(docs.withColumn(join_key, document_key()), leaks, join_key, "left")
    return joined.withColumn("leaks", F.coalesce(leaks_col, F.array())).drop(
        join_key, leaks_col
    )


def unsearched_items(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return `(item_id, text)` for items that have no answer and are too short for a match to indicate a leak."""

    def flag_unsearched(batch: pa.RecordBatch) -> dict:
        word_counts = term_words(batch["text"]).counts
        answer_word_counts = term_words(batch["answer"]).counts
        return {
            "is_unsearched": (word_counts > 0)
            & (word_counts < rule.min_quote_words)
            & (answer_word_counts == 0)
        }

    flagged = with_computed_columns(
        _prepare_benchmark_items(benchmark),
        lambda: flag_unsearched,
        "is_unsearched boolean",
        answer=F.col("answer"),
    )
    return flagged.filter("is_unsearched").select("item_id", "text")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    return benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        F.coalesce(answer, F.lit("")).alias("answer"),
    )


def _find_matches(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    texts, (query_passages, count) = select_keyed_texts(docs), _build_query_passages(
        benchmark, rule
    )
    if not count:
        return docs.sparkSession.createDataFrame([], _LEAKS).limit(0)
    space = _fit_latent_space(texts, query_passages, count, rule)
    indexes = (
        LeakIndex(block.toArrow().sort_by("hash"), space, rule)
        for block in _blocks(query_passages, count)
    )
    return reduce(DataFrame.union, (_searched(texts, index) for index in indexes))


def _fit_latent_space(
    texts: DataFrame, query_passages: DataFrame, count: int, rule: LeakRule
) -> LatentSpace:
    """Fit one latent space for all `count` query passages, over their discriminative terms and common corpus terms."""
    frequencies = count_passage_frequencies(texts)
    common_terms = np.argsort(-frequencies, kind="stable")[:COMMON_TERMS]
    term_counts = (
        query_passages.select("terms")
        .distinct()
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    terms = term_counts["term"].to_numpy()
    is_stop_word = term_counts["count"].to_numpy() > STOP_PASSAGES
    vocabulary = np.setdiff1d(
        np.union1d(terms, common_terms[frequencies[common_terms] > 0]),
        [PADDING, *terms[is_stop_word]],
    )

    weight = (CORPUS_WEIGHT * count / max(int(frequencies[PADDING]), count)) ** 0.5
    query_rows = query_passages.select("terms", F.lit(1.0).alias("weight"))
    corpus = texts.select("text", F.lit(weight).alias("weight"))
    return fit_latent_space(
        query_rows, vocabulary, compute_idf(frequencies), rule.rank, corpus
    )


def _blocks(passages: DataFrame, count: int, bit: int = 0) -> Iterator[DataFrame]:
    """Recursively partition `count` passages by hash bit into blocks of at most PASSAGES_PER_BLOCK."""
    if count > PASSAGES_PER_BLOCK:
        for value in (0, 1):
            partition = passages.filter(F.bit_get("hash", F.lit(bit)) == value)
            yield from _blocks(partition, partition.count(), bit + 1)
    elif count:
        yield passages


def _searched(texts: DataFrame, index: LeakIndex) -> DataFrame:
    index_bc = broadcast(texts.sparkSession, index)
    matches = store(
        map_slices(texts, lambda batch: index_bc.value.search(batch), _LEAKS)
    )
    index_bc.destroy()
    return matches


def _to_term_lists(terms: np.ndarray) -> pa.Array:
    return to_list_array(terms.ravel(), PASSAGE_WORDS * np.arange(len(terms) + 1))


def _build_query_passages(
    benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, int]:
    """Return the distinct passages of the searchable benchmark items, with a `hash` column, and their count."""

    def split_into_passages(batch: pa.RecordBatch) -> dict:
        passages = Passages.of(batch["text"])
        answer_words = term_words(batch["answer"])
        items = np.split(passages.words, passages.bounds[1:-1])
        explicit_answers = np.split(answer_words.hashes(), answer_words.bounds[1:-1])
        answers = [
            answer if len(answer) else item[-CLOSING_WORDS:]
            for item, answer in zip(items, explicit_answers)
        ]
        item_word_counts = np.diff(passages.bounds)[passages.text]
        return {
            "item_id": batch["item_id"].take(passages.text),
            "terms": _to_term_lists(passages.terms()),
            "words": [
                passages.around(passage).tobytes()
                for passage in range(len(passages.text))
            ],
            "answer": [answers[item].tobytes() for item in passages.text],
            "is_short": item_word_counts < rule.min_item_words,
            "has_own_answer": answer_words.counts[passages.text] > 0,
            "item_words": item_word_counts,
        }

    passages = map_slices(
        _prepare_benchmark_items(benchmark),
        split_into_passages,
        f"{_SOUGHT}, item_words long",
    ).distinct()
    is_searchable = F.col("has_own_answer") | (
        F.col("item_words") >= rule.min_quote_words
    )
    counts = {
        "searched": F.count_if(is_searchable),
        "unsearched": F.count_if(~is_searchable),
    }
    stored, metrics = store_measuring(
        passages.withColumn("hash", F.xxhash64("*")), **counts
    )
    if metrics["unsearched"]:
        warnings.warn(
            f"{metrics['unsearched']} benchmark items are too short to search for; see unsearched_items"
        )
    return stored.filter(is_searchable), metrics["searched"]
