"""Document quality grading using ordinal regression on hashed text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    hash_windows,
)
from linkvox.llm.batches import broadcast, map_slices, with_computed_columns
from linkvox.llm.documents import select_keyed_texts, document_key, text_or_empty
from linkvox.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from linkvox.llm.words import split_words, term_words
from linkvox.operators.skew import lookup

SLOT_BITS = 20
REPETITION_STEPS = 10


def _get_byte_shape(byte: bytes) -> bytes:
    if byte.isspace():
        return b" "
    return (
        b"A"
        if byte.isupper()
        else (
            b"9"
            if byte.isdigit()
            else b"a" if byte.islower() or byte > b"\x7f" else byte
        )
    )


_SHAPE_TABLE = b"".join(_get_byte_shape(bytes([byte])) for byte in range(256))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
    steps: int = 4_000,
    sparsity: float = 0.15,
) -> OrdinalModel:
    """Fit one weight vector and ordered thresholds to `ratings(doc_id, grade)`, where higher grades are better.

    Training uses a deterministic pseudo-random sample of the rated documents, capped at `max_examples` examples
    and `max_bytes` of text in total. Ratings with nulls or no matching document are ignored, and rows are
    deduplicated. A document with several distinct grades contributes one example per grade.

    Null text is treated as empty. Texts are never truncated, but any text larger than `max_bytes` is skipped.
    If there are no examples, the model has no grades. Extra columns in either input are ignored, regardless
    of their names.
    """
    labels_df = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sizes_df = docs.select(
        "doc_id",
        document_key().alias("document"),
        F.octet_length(text_or_empty()).alias("bytes"),
    )
    examples_df = lookup(
        sizes_df.filter(F.col("bytes") <= max_bytes).distinct(), labels_df, "doc_id"
    ).drop("doc_id")
    sample = (
        examples_df.orderBy(F.xxhash64("document", "grade"))
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.slice(
        0, np.searchsorted(np.cumsum(sample["bytes"].to_numpy()), max_bytes, "right")
    )

    def extract_batch_features(batch: pa.RecordBatch) -> dict:
        features = extract_text_features(batch["text"])
        feature_columns = {
            "slots": to_list_array(features.slots, features.bounds),
            "values": to_list_array(features.values, features.bounds),
        }
        return {"example": batch["example"], "grade": batch["grade"], **feature_columns}

    sample_df = docs.sparkSession.createDataFrame(sample).withColumn(
        "example", F.xxhash64("document", "grade")
    )
    texts_df = select_keyed_texts(docs).join(F.broadcast(sample_df), "document")
    features_df = map_slices(
        texts_df,
        extract_batch_features,
        "example long, grade double, slots array<int>, values array<float>",
    )
    table = features_df.dropDuplicates(["example"]).toArrow().sort_by("example")
    slots, values = (table[name].combine_chunks() for name in ("slots", "values"))
    offsets = lengths_to_offsets(slots.value_lengths().to_numpy())
    features = SparseRows(
        slots.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return fit_ordinal(
        features, table["grade"].to_numpy(), 1 << SLOT_BITS, steps, sparsity
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` and `selected` columns, overwriting any with the same names.

    `tail_probability` is `P(grade >= min_grade)`, and a document is selected if it is at least `min_probability`.
    Null text is graded as empty text, and neither is ever selected. A model trained on a single grade always
    predicts that grade; a model with no grades returns nulls and selects nothing. Long texts are graded in
    full, and word position does not affect weight. Rows are processed independently without a shuffle, so
    duplicates are preserved and empty input gives empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def grade_batch(batch: pa.RecordBatch) -> dict:
        grades = broadcast_model.value.grades
        if not len(grades):
            return dict.fromkeys(
                ["expected_grade", "tail_probability"], [None] * batch.num_rows
            )
        tail_probs = np.pad(
            broadcast_model.value.tails(extract_text_features(batch["text"])),
            ((0, 0), (0, 1)),
        )
        expected_grades = (-np.diff(tail_probs) * grades).sum(axis=1)
        return {
            "expected_grade": expected_grades,
            "tail_probability": tail_probs[:, np.searchsorted(grades, min_grade)],
        }

    graded_df = with_computed_columns(
        docs, lambda: grade_batch, "expected_grade double, tail_probability double"
    )
    meets_threshold = F.coalesce(
        F.col("tail_probability") >= min_probability, F.lit(False)
    )
    return graded_df.withColumn("selected", meets_threshold & (text_or_empty() != ""))


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features from each full text.

    - Word presence: 1 per distinct word, so a few informative words weigh the same in long and short texts.
    - Token shapes, such as `Aaa,` or `AA!!`: the square root of each shape's relative frequency.
    - Repetition and length: one indicator per 10% of bigrams that repeat an earlier one, and one per doubling
      of the word count.
    """
    words = term_words(texts)
    shapes = split_words(texts, _SHAPE_TABLE)
    hashes = words.hashes()
    bigram_counts = np.maximum(words.counts - 1, 0)
    word_keys, _ = _count_slots(hashes, words.counts)
    shape_keys, shape_counts = _count_slots(~shapes.hashes(), shapes.counts)
    bigram_keys, _ = _count_slots(
        hash_windows(hashes, 2)[concat_ranges(words.bounds[:-1], bigram_counts)],
        bigram_counts,
        bits=40,
    )

    repeat_counts = bigram_counts - np.bincount(bigram_keys >> 40, minlength=len(texts))
    levels = [
        REPETITION_STEPS * repeat_counts // np.maximum(bigram_counts, 1),
        np.frexp(words.counts)[1].astype(np.int64),
    ]
    level_hashes = [
        mix64(concat_ranges(namespace << 8, level).view(np.uint64))
        for namespace, level in enumerate(levels, start=1)
    ]
    level_keys = [keys for keys, _ in map(_count_slots, level_hashes, levels)]

    keys = np.concatenate([shape_keys, word_keys, *level_keys])
    values = np.ones(len(keys), np.float32)
    values[: len(shape_keys)] = np.sqrt(
        shape_counts / shapes.counts[shape_keys >> SLOT_BITS]
    )
    order = np.argsort(keys >> SLOT_BITS, kind="stable")
    slots = (keys[order] & ((1 << SLOT_BITS) - 1)).astype(np.int32)
    return SparseRows(
        slots,
        values[order],
        lengths_to_offsets(np.bincount(keys >> SLOT_BITS, minlength=len(texts))),
    )


def _count_slots(
    hashes: np.ndarray, counts: np.ndarray, bits: int = SLOT_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `text_id << bits | slot` keys and their frequencies, given `counts` hashes per text."""
    return np.unique(
        lengths_to_parent_indices(counts) << bits
        | (hashes >> (64 - bits)).view(np.int64),
        return_counts=True,
    )
