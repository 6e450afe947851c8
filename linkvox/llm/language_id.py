"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

The model keeps every word and n-gram seen in training, so it grows with the corpus. Only its *head*, a bounded
number of the most frequent entries, is broadcast. The *tail* remains a DataFrame, in which each batch of texts
looks up the features of its rare words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import mix64, lengths_to_parent_indices
from linkvox.llm.batches import broadcast, map_slices, with_computed_columns
from linkvox.llm.documents import UNDETERMINED_LANGUAGE, document_key
from linkvox.llm.language_scores import (
    GAIN_SCALE,
    PREDICTION_SCHEMA,
    GainTable,
    Scorer,
    distinct,
    hash_char_ngrams,
    has_letters,
)
from linkvox.llm.language_tail import predict_with_tail
from linkvox.llm.words import letter_words
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import store, materialize_and_clean_shuffle

# Smoothing: a word or n-gram unseen in a language gets the lower of UNSEEN_FREQUENCY and the relative frequency
# of UNSEEN_COUNT occurrences in the largest language, so observed features always score higher.
UNSEEN_FREQUENCY = 1e-7
UNSEEN_COUNT = 0.1
WHOLE_WORD = 0
WORD_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory `head` and a materialized `tail(feature, language, gain)` of the remaining features.

    `tail` is None if all features fit in the head.
    """

    head: Scorer
    tail: DataFrame | None

    @property
    def languages(self) -> list[str]:
        return self.head.languages


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 5, head_entries: int = 500_000
) -> LanguageModel:
    """Train a model by counting the words and within-word n-grams of all `docs` that have a `text` and a `lang`.

    Words are lowercased runs of letters, and texts are never truncated. Nothing is pruned: `head_entries` only
    limits the broadcast size (about 24 bytes per entry) and does not affect results. Duplicate rows are counted
    each time, `und` is treated as unlabelled, empty input gives a model with no languages, and extra columns
    are ignored.
    """
    labelled = docs.select("text", "lang").filter(
        F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED_LANGUAGE)
    )
    word_counts = map_slices(
        labelled, _count_words, "lang string, text string, count long", WORD_BYTES
    )
    word_counts = word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    schema = "lang string, length int, feature long, count long"
    feature_counts = map_slices(
        word_counts, lambda part: _count_features(part, max_ngram_length), schema
    )
    feature_counts = materialize_and_clean_shuffle(
        feature_counts.groupBy("lang", "length", "feature").agg(
            F.sum("count").alias("count")
        )
    )

    totals = store(
        feature_counts.groupBy("lang", "length").agg(
            F.sum("count").alias("total"), F.count("*").alias("entries")
        )
    )
    entries_per_language = dict(totals.groupBy("lang").agg(F.sum("entries")).collect())
    unseen_frequency = F.least(
        F.lit(UNSEEN_FREQUENCY),
        UNSEEN_COUNT / F.max("total").over(Window.partitionBy("length")),
    )
    gain = F.round(
        GAIN_SCALE * F.log(F.col("count") / F.col("total") / F.col("unseen"))
    ).cast("int")
    language_idx = (
        F.array_position(
            F.lit(sorted(entries_per_language)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    entries = lookup(
        feature_counts,
        totals.withColumns({"unseen": unseen_frequency, "language": language_idx}),
        ["lang", "length"],
    )
    entries = entries.select("feature", "language", gain.alias("gain"))
    head, tail = (
        _split_head_tail(entries, head_entries)
        if sum(entries_per_language.values()) > head_entries
        else (entries, None)
    )
    return LanguageModel(
        Scorer(
            sorted(entries_per_language),
            max_ngram_length,
            (GainTable.of(head.toArrow()),),
        ),
        tail,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of `text`, and a confidence `score` from 0 to 1.

    A known word contributes its log frequency in each language. An unseen word contributes the mean over its
    longest known n-grams. The score is the top language's probability times the fraction of words with any
    known feature, so a text in an unknown script scores 0. Ties are broken alphabetically. The result is `und`
    with score 0 if the text is null or has no letters, or if the model is empty. Long texts are not truncated.
    Duplicate rows are preserved, empty input gives empty output, and existing `lang_pred` and `score` columns
    are overwritten. No shuffle is needed unless the model has a tail.
    """
    if model.tail is None:
        return _identify_map_side(docs, model.head)
    key_col = make_unique_column_name(docs, "document")
    prediction_col = make_unique_column_name(docs, "found")
    predictions = predict_with_tail(docs, model.head, model.tail)
    predictions = predictions.select("document", F.struct("lang_pred", "score")).toDF(
        key_col, prediction_col
    )
    scored = lookup(
        docs.withColumn(key_col, document_key()),
        predictions.distinct(),
        key_col,
        skewed_like=predictions,
    )
    scored = scored.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    )
    return scored.drop(key_col, prediction_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score` in `identify_languages`, with their original columns.

    Only the keys of rejected rows are joined back, which avoids shuffling the texts when few rows are rejected.
    """
    if model.tail is None:
        scored = _identify_map_side(
            docs.select("text", F.struct("*").alias("row")), model.head
        )
        return scored.filter(F.col("score") >= min_score).select("row.*")
    key_col = make_unique_column_name(docs, "document")
    predictions = predict_with_tail(docs, model.head, model.tail).withColumnRenamed(
        "document", key_col
    )
    rejected_keys = (
        predictions.filter(F.col("score") < min_score).select(key_col).distinct()
    )
    return lookup(
        docs.withColumn(key_col, document_key()),
        rejected_keys,
        key_col,
        "left_anti",
        skewed_like=predictions,
    ).drop(key_col)


def _identify_map_side(docs: DataFrame, scorer: Scorer) -> DataFrame:
    scorer_bc = broadcast(docs.sparkSession, scorer)

    def predict(part: pa.RecordBatch) -> dict:
        return scorer_bc.value.verdicts(
            scorer_bc.value.evidence(part["text"]), has_letters(part["text"])
        )

    return with_computed_columns(docs, lambda: predict, PREDICTION_SCHEMA)


def _split_head_tail(entries: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split `entries` into the highest frequency bands that fit within `limit` entries (head) and the rest (tail)."""
    band = F.floor(16 / GAIN_SCALE * F.max("gain").over(Window.partitionBy("feature")))
    banded = materialize_and_clean_shuffle(entries.withColumn("band", band))
    band_sizes = sorted(banded.groupBy("band").count().collect(), reverse=True)
    in_head = (
        F.col("band")
        > band_sizes[
            np.searchsorted(np.cumsum([size for _, size in band_sizes]), limit, "right")
        ].band
    )
    return banded.filter(in_head).drop("band"), banded.filter(~in_head).drop("band")


def _count_words(part: pa.RecordBatch) -> dict:
    words = letter_words(part["text"])
    labels = part["lang"].dictionary_encode()
    label_idx = np.repeat(labels.indices.to_numpy(), words.counts)
    codes, unique_idx, _ = distinct(words.hashes() + label_idx.astype(np.uint64))
    languages = labels.dictionary.take(label_idx[unique_idx])
    return {
        "lang": languages,
        "text": words.spelled(unique_idx),
        "count": np.bincount(codes),
    }


def _count_features(part: pa.RecordBatch, max_ngram_length: int) -> dict:
    """Count the word and n-gram features of `part(lang, text, count)` per language, weighted by word count."""
    features_by_length = [
        (np.arange(part.num_rows), letter_words(part["text"]).hashes())
    ]
    features_by_length += [
        hash_char_ngrams(part["text"], length)
        for length in range(1, max_ngram_length + 1)
    ]
    word_idx, features = map(np.concatenate, zip(*features_by_length))
    length = WHOLE_WORD + lengths_to_parent_indices(
        [len(hashes) for _, hashes in features_by_length]
    )
    label_hashes = mix64(
        part["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    codes, unique_idx, _ = distinct(features + label_hashes[word_idx])
    return {
        "lang": part["lang"].take(word_idx[unique_idx]),
        "length": length[unique_idx],
        "feature": features[unique_idx].view(np.int64),
        "count": np.bincount(codes, part["count"].to_numpy()[word_idx]).astype(
            np.int64
        ),
    }
