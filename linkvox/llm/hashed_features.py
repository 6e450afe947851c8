"""Hash word n-grams into buckets with CRC-32, using precomputed lookups for the most frequent ones."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.llm.arrays import lengths_to_parent_indices
from linkvox.llm.batches import map_slices
from linkvox.llm.documents import is_sampled, text_or_empty
from linkvox.llm.words import Words, split_alphanumeric_words

TALLY_BYTES = 4 << 20


@dataclass(frozen=True)
class FeatureHasher:
    """Map space-joined n-grams of up to `longest` words to their CRC-32 modulo `buckets`.

    The *head* of the vocabulary is cached: frequent `words` with their CRC `states`, and frequent bigrams
    (`pairs`, keyed by their two word IDs) with their `pair_buckets`. All other features form the *tail*, whose
    CRCs are computed on demand, continuing from the first word's state. Both paths give the same bucket.
    """

    longest: int
    buckets: int
    words: pa.Array
    states: np.ndarray
    pairs: pd.Index
    pair_buckets: np.ndarray

    @classmethod
    def with_head(
        cls, features: list[bytes], longest: int, buckets: int
    ) -> "FeatureHasher":
        """Build a hasher that caches the given distinct unigrams and bigrams."""
        if longest < 1 or buckets < 1:
            raise ValueError("features need at least one word and one bucket")
        words = sorted({word for feature in features for word in feature.split(b" ")})
        word_ids = {word: i for i, word in enumerate(words)}
        bigrams = [feature for feature in features if b" " in feature]
        keys = [
            word_ids[first] * len(words) + word_ids[second]
            for first, second in (bigram.split(b" ") for bigram in bigrams)
        ]
        index = pd.Index(keys, dtype=np.int64)
        return cls(
            longest,
            buckets,
            pa.array(words, pa.binary()),
            _compute_crc32(words),
            index,
            _compute_crc32(bigrams) % buckets,
        )

    def features(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(document indices, buckets)` arrays for all features, in order of n-gram length."""
        tokens = words.binaries()
        doc_indices = lengths_to_parent_indices(words.counts)
        remaining = words.remaining()
        word_ids = (
            pc.index_in(tokens, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        in_head = word_ids >= 0
        states = np.empty(len(tokens), np.int64)
        states[in_head] = self.states[word_ids[in_head]]
        states[~in_head] = _compute_crc32(_to_numpy(tokens.filter(~in_head)))
        yield doc_indices, states % self.buckets

        for length in range(2, self.longest + 1):
            starts = np.flatnonzero(remaining >= length)
            if length == 2:
                keys = word_ids[starts] * len(self.words) + word_ids[starts + 1]
                bigram_ids = self.pairs.get_indexer(
                    np.where(in_head[starts] & in_head[starts + 1], keys, -1)
                )
                yield doc_indices[starts[bigram_ids >= 0]], self.pair_buckets[
                    bigram_ids[bigram_ids >= 0]
                ]
                starts = starts[bigram_ids < 0]
            suffixes = pc.binary_join_element_wise(
                b"",
                *(tokens.take(starts + offset) for offset in range(1, length)),
                b" ",
            )
            yield doc_indices[starts], _compute_crc32(
                _to_numpy(suffixes), states[starts].tolist()
            ) % self.buckets


def fit_hasher(
    docs: DataFrame,
    longest: int = 2,
    buckets: int = 10_000,
    head_features: int = 50_000,
    sample_share: float = 0.02,
) -> FeatureHasher:
    """Build a hasher that caches the `head_features` most frequent unigrams and bigrams in a sample of `docs`.

    `head_features` and `sample_share` never affect buckets or counts, only how many CRC computations are avoided.
    """

    def count_repeated_features(batch: pa.RecordBatch) -> dict:
        words = split_alphanumeric_words(batch["text"])
        tokens = words.binaries()
        starts = np.flatnonzero((words.remaining() > 1) & (longest > 1))
        bigrams = pc.binary_join_element_wise(
            tokens.take(starts), tokens.take(starts + 1), b" "
        )
        counts = pa.concat_arrays([tokens, bigrams]).value_counts()
        return dict(
            zip(
                ("feature", "count"),
                counts.filter(pc.greater(counts.field("counts"), 1)).flatten(),
            )
        )

    sample = docs.select(text_or_empty().alias("text")).where(
        is_sampled(sample_share, "text")
    )
    counts = map_slices(
        sample, count_repeated_features, "feature binary, count long", TALLY_BYTES
    )
    ranked = (
        counts.groupBy("feature")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "feature")
    )
    return FeatureHasher.with_head(
        ranked.limit(head_features).toArrow()["feature"].to_pylist(), longest, buckets
    )


def _to_numpy(binaries: pa.Array) -> np.ndarray:
    return binaries.to_numpy(zero_copy_only=False)


def _compute_crc32(data: np.ndarray | list[bytes], *states: list[int]) -> np.ndarray:
    """Compute the CRC-32 of each item in `data`, continuing from the corresponding state if given."""
    return np.fromiter(map(zlib.crc32, data, *states), np.int64, len(data))
