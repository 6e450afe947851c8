"""Importance resampling to select the subset of a corpus that resembles a target dataset (Xie et al., 2023)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.llm.batches import (
    broadcast,
    slice_batches,
    sum_partition_arrays,
    with_computed_columns,
)
from linkvox.llm.documents import text_or_empty
from linkvox.llm.hashed_features import TALLY_BYTES, FeatureHasher, fit_hasher
from linkvox.llm.words import split_alphanumeric_words
from linkvox.operators.ordering import with_position
from linkvox.storage.workspace import store

# Log values are fixed-point integers (thousandths), so sums do not depend on summation order.
LOG_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Feature counts per `hasher` bucket for the full corpus and the full target dataset."""

    hasher: FeatureHasher
    corpus_counts: np.ndarray
    target_counts: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each bucket's target-to-corpus log-likelihood ratio, scaled and floored, with add-one smoothing."""
        corpus = self.corpus_counts + 1.0
        target = self.target_counts + 1.0
        ratios = target * corpus.sum() / (corpus * target.sum())
        return np.array(
            [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, hasher: FeatureHasher | None = None
) -> ImportanceModel:
    """Count the hashed `text` features of both DataFrames. Defaults to unigrams and bigrams in 10,000 buckets.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Null texts have no words,
    long texts are not truncated, and duplicate rows are counted each time. An empty DataFrame is treated as a
    uniform distribution over the buckets. Other columns are ignored. Each task emits a single array of counts.
    """
    hasher = hasher or fit_hasher(docs)
    hasher_bc = broadcast(docs.sparkSession, hasher)
    counts = [
        _count_features_per_bucket(df, hasher_bc, hasher.buckets)
        for df in (docs, target)
    ]
    hasher_bc.destroy()
    return ImportanceModel(hasher, *counts)


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the floored mean log-likelihood ratio of all features in `text`.

    All three are 0 if the text is null or has no words. Rows are processed independently without a shuffle, so
    duplicates are preserved and empty input gives empty output. Existing columns with these names are replaced.
    """
    model_bc = broadcast(docs.sparkSession, (model.hasher, model.gains()))

    def compute_weights(batch: pa.RecordBatch) -> dict:
        (hasher, log_ratios), words = model_bc.value, split_alphanumeric_words(
            batch["text"]
        )
        sums, counts = np.zeros((2, batch.num_rows), np.int64)
        for row_idx, bucket_idx in hasher.features(words):
            np.add.at(sums, row_idx, log_ratios[bucket_idx])
            counts += np.bincount(row_idx, minlength=batch.num_rows)
        return {
            "n_words": words.counts,
            "n_features": counts,
            "weight": sums // np.maximum(counts, 1),
        }

    return with_computed_columns(
        docs,
        lambda: compute_weights,
        "n_words long, n_features long, weight long",
        TALLY_BYTES,
    )


def resample_documents(
    weighted_docs: DataFrame, share: float = 0.1, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Sample the output of `compute_importance_weights`, adding `score` and a 1-based `rank` (null if not sampled).

    The score is the weight plus Gumbel noise that depends only on `seed` and `doc_id`. Among rows with at least
    `min_words` words, the top `share` by score is selected, rounding the count down. This is sampling without
    replacement, proportional to the exponential of the weight. Ties are broken by ascending id, nulls last. A null
    id gets the same noise as an empty string. Duplicate rows get equal scores and consecutive ranks, so the cutoff
    may fall between them. Empty input gives empty output. Existing `score` and `rank` columns are replaced.

    Scores are integers in a narrow range, so the cutoff comes from a histogram and only rows at or above it are
    sorted. All input columns are materialized, so drop unneeded ones first.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to draw must lie from 0 to 1, not {share}")
    scored = weighted_docs.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    eligible_score = F.when(F.col("n_words") >= min_words, F.col("score"))
    materialized = store(
        scored.select(eligible_score.alias("bid"), F.struct("*").alias("row"))
    )

    histogram = (
        materialized.filter("bid is not null")
        .groupBy("bid")
        .count()
        .toArrow()
        .sort_by([("bid", "descending")])
    )
    counts = histogram["count"].to_numpy()
    sample_size = math.floor(
        Fraction(share).limit_denominator(10**9) * int(counts.sum())
    )
    null_rank = F.lit(None).cast("long").alias("rank")
    if not sample_size:
        return materialized.select("row.*", null_rank)

    is_candidate = (
        F.col("bid")
        >= histogram["bid"][np.searchsorted(np.cumsum(counts), sample_size)].as_py()
    )
    sort_keys = [F.desc("bid"), F.asc_nulls_last("row.doc_id"), F.col("row.n_features")]
    ranked = with_position(materialized.filter(is_candidate), sort_keys)
    candidates = ranked.select(
        "row.*",
        F.when(F.col("position") <= sample_size, F.col("position")).alias("rank"),
    )
    return candidates.union(
        materialized.filter(~is_candidate.eqNullSafe(True)).select("row.*", null_rank)
    )


def _count_features_per_bucket(
    docs: DataFrame, hasher_bc: Broadcast, num_buckets: int
) -> np.ndarray:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for batch in slice_batches(batches, TALLY_BYTES):
            for _, bucket_idx in hasher_bc.value.features(
                split_alphanumeric_words(batch["text"])
            ):
                totals += np.bincount(bucket_idx, minlength=num_buckets)

    return sum_partition_arrays(
        docs.select(text_or_empty().alias("text")),
        accumulate_counts,
        (num_buckets,),
        np.int64,
    )


def _gumbel_noise(seed: int) -> Column:
    key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    uniform = (
        F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2.0**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
