"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Frequent phrases are mined with Toivonen's algorithm (1996):

1. Mine a sample of the texts with a lowered support threshold to generate candidate phrases.
2. Scan the full corpus to count the candidates and their negative border: the phrases that are not candidates
   although all their subphrases are.
3. If a border phrase is frequent, longer frequent phrases may have been missed. Add it to the candidates and
   count the new border in another pass. Repeat until the border contains no frequent phrase.

Any frequent phrase still to be found contains a phrase from the new border. Each additional pass therefore keeps
only the text segments containing such a phrase, and only the first additional pass rescans the corpus.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkvox.llm.batches import broadcast
from linkvox.llm.bloom import BloomFilter
from linkvox.llm.documents import UNDETERMINED_LANGUAGE, is_sampled, text_or_empty
from linkvox.llm.phrase_counts import (
    PhraseCandidates,
    count_phrases,
    covered_pieces,
    segment_by_language,
)
from linkvox.operators.ordering import top_rows
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import (
    store,
    store_measuring,
    materialize_and_clean_shuffle,
)

# Support threshold for the sample, as a fraction of the expected sample count of a phrase at exactly `min_count`.
LOWERED_THRESHOLD = 0.5
SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    per_language: int = 2000,
    subsumption_percent: int = 100,
    sample_share: float = 0.1,
) -> DataFrame:
    """Return each language's top collocations as `(lang, rank, phrase, count, left_count, right_count, n_words, score)`.

    Candidates are the phrases of two or more words from `find_frequent_phrases`. Each two-way split scores
    `floor(1000 * count * n_words / (left_count * right_count))`, computed exactly. A candidate uses its
    lowest-scoring split, or the first on a tie. It is dropped if a longer candidate contains it and has at least
    `subsumption_percent` percent of its count. The rest are ranked by score, then count, then phrase byte order.

    A null text is treated as empty and a null `lang` as `und`. Texts are never truncated and duplicate rows are
    all counted. Empty input and languages without candidates produce no rows. Other columns are ignored.
    """
    phrases = find_frequent_phrases(docs, min_count, longest, sample_share)
    splits = store(_score_splits(phrases))
    weakest_split = F.min(F.struct("score", "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    candidates = (
        splits.groupBy("lang", "phrase", "count", "n_words")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )
    unsubsumed = candidates.join(
        _find_subsumed_phrases(splits, subsumption_percent),
        ["lang", "phrase"],
        "left_anti",
    )
    top_phrases = top_rows(
        unsubsumed.drop("weakest"),
        [F.desc("score"), F.desc("count"), "phrase"],
        per_language,
        ["lang"],
    )
    rank = F.col("position").cast("long").alias("rank")
    return top_phrases.select(
        "lang", rank, "phrase", "count", "left_count", "right_count", "n_words", "score"
    )


def find_frequent_phrases(
    docs: DataFrame, min_count: int = 100, longest: int = 5, sample_share: float = 0.1
) -> DataFrame:
    """Return `(lang, phrase, count)` for phrases of up to `longest` words seen at least `min_count` times in a language.

    Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces and tabs, with A-Z
    lowercased. Phrases never span segments, and occurrences may overlap. The empty phrase holds the total word
    count. The result is exact: the sample, a `sample_share` fraction of the texts, affects only performance.
    The same goes for the size-limited Bloom filter of candidates: when it saturates, more phrases are counted.
    Nulls, duplicates and other edge cases are handled as in `mine_collocations`.
    """
    if min_count < 1 or longest < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "a phrase needs a word and an occurrence, and the sample a share from 0 to 1"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    candidates, text_bytes = _sample_candidates(texts, min_count, longest, sample_share)
    candidates_bc = broadcast(spark, PhraseCandidates(longest, candidates))
    pass_results = []
    while True:
        pass_results.append(
            materialize_and_clean_shuffle(
                count_phrases(texts, text_bytes, candidates_bc, min_count)
            )
        )
        candidates_bc.destroy()
        expanded = candidates.including(
            _filter_extensible_phrases(pass_results[-1], longest), _hash_phrases
        )
        if expanded == candidates:
            return reduce(DataFrame.union, pass_results)
        candidates_bc = broadcast(
            spark, PhraseCandidates(longest, expanded, earlier=candidates)
        )
        candidates = expanded
        texts, metrics = store_measuring(
            covered_pieces(texts, candidates_bc), size=_total_text_bytes()
        )
        text_bytes = metrics["size"]


def _sample_candidates(
    texts: DataFrame, min_count: int, longest: int, share: float
) -> tuple[BloomFilter, int]:
    """Return a Bloom filter of candidates mined from a sample, and the total size of all texts in bytes.

    Maximum-length candidates are omitted because they can be derived from the shorter ones.
    """
    observation = Observation()
    sample = store(
        texts.observe(observation, _total_text_bytes().alias("size")).filter(
            is_sampled(share, "text")
        )
    )
    text_bytes = observation.get["size"]
    all_phrases_bc = broadcast(
        texts.sparkSession, PhraseCandidates(longest - 1, BloomFilter.full())
    )
    sample_min_count = max(math.ceil(LOWERED_THRESHOLD * share * min_count), 1)
    candidates = materialize_and_clean_shuffle(
        count_phrases(
            sample, text_bytes * share * longest, all_phrases_bc, sample_min_count
        )
    )
    return (
        BloomFilter.empty(candidates.count()).including(
            _filter_extensible_phrases(candidates, longest), _hash_phrases
        ),
        text_bytes,
    )


def _total_text_bytes() -> Column:
    return F.coalesce(F.sum(F.octet_length("text")), F.lit(0))


def _filter_extensible_phrases(phrases: DataFrame, longest: int) -> DataFrame:
    """Return `(lang, text)` for the non-empty phrases short enough to be part of a longer one."""
    is_extensible = (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest)
    return phrases.filter(is_extensible).select("lang", F.col("phrase").alias("text"))


def _hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (segments.whole_hashes() for segments in segment_by_language(batches))


def _score_splits(phrases: DataFrame) -> DataFrame:
    """Score every split of a phrase into `left` and `right` at position `cut`. Both parts are always frequent too."""
    words = F.split("phrase", " ")
    split_position = F.col("cut")
    splits = phrases.filter(F.col("phrase").contains(" "))
    splits = splits.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    sides = {
        "left": F.slice(words, 1, split_position),
        "right": F.slice(words, split_position + 1, F.size(words)),
    }
    with_counts = splits = splits.withColumns(
        {side: F.array_join(part, " ") for side, part in sides.items()}
    )
    for side in sides:
        with_counts = lookup(
            with_counts,
            phrases.toDF("lang", side, f"{side}_count"),
            ["lang", side],
            skewed_like=splits,
        )
    totals = phrases.filter("phrase = ''").select(
        "lang", F.col("count").alias("n_words")
    )

    def multiply(left_col: str, right_col: str) -> Column:
        return F.col(left_col).cast("decimal(19, 0)") * F.col(right_col).cast(
            "decimal(19, 0)"
        )

    score = F.call_function(
        "div",
        multiply("count", "n_words") * SCORE_SCALE,
        multiply("left_count", "right_count"),
    )
    return lookup(with_counts, totals, "lang", skewed_like=splits).withColumn(
        "score", score
    )


def _find_subsumed_phrases(splits: DataFrame, percent: int) -> DataFrame:
    """Return `(lang, phrase)` for subphrases whose containing phrase has at least `percent` percent of their count.

    Checking prefixes and suffixes is enough: an interior subphrase is a prefix or suffix of an intermediate
    phrase that is at least as frequent as the longer one.
    """
    subphrases = F.stack(F.lit(2), "left", "left_count", "right", "right_count").alias(
        "phrase", "part_count"
    )
    is_subsumed = (
        F.col("count").cast("decimal(19, 0)") * 100
        >= F.col("part_count").cast("decimal(19, 0)") * percent
    )
    return (
        splits.select("lang", "count", subphrases)
        .filter(is_subsumed)
        .select("lang", "phrase")
        .distinct()
    )
