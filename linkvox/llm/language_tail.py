"""Language prediction with a model that is too large to broadcast.

1. The head of the model scores known words map-side. Only the remaining words are kept.
2. Each *batch* of these texts sends one request per tail shard, listing the features it may need.
3. Each shard responds with the matching entries, and the batch scores its rare words as if those entries
   were in the head.

A batch requests each feature only once, which avoids hot keys. Packed requests and responses are much smaller
than one row per feature and language, and responses omit the feature hashes because the batch can rebuild
its requests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkvox.llm.arrays import to_list_array
from linkvox.llm.batches import broadcast, map_slices
from linkvox.llm.documents import DOCUMENT_KEY_FIELD, select_keyed_texts
from linkvox.llm.language_scores import (
    PREDICTION_SCHEMA,
    LanguageEvidence,
    GainTable,
    Scorer,
    has_letters,
)
from linkvox.session import default_task_count
from linkvox.storage.workspace import store_measuring, materialize_and_clean_shuffle

BATCH_BYTES = 4 << 20
# Per-task targets: the number of tail entries to hold and the bytes of rare words to serve lookups for.
SHARD_ENTRIES = 500_000
ASKING_BYTES = 32 << 20

_BEGUN = f"{DOCUMENT_KEY_FIELD}, batch long, gains array<long>, known long, words long, has_letter boolean, text string"


def predict_with_tail(docs: DataFrame, head: Scorer, tail: DataFrame) -> DataFrame:
    """Return `(document, lang_pred, score)` for each row, where `document` is its `document_key`."""
    head_bc = broadcast(docs.sparkSession, head)
    shards = tail.count() // SHARD_ENTRIES + 1
    texts = select_keyed_texts(docs).withColumn("row", F.monotonically_increasing_id())
    partial_scores = map_slices(
        texts, lambda part: _score_with_head(part, head_bc.value), _BEGUN, BATCH_BYTES
    )
    partial_scores, metrics = store_measuring(
        partial_scores, size=F.sum(F.octet_length("text"))
    )

    def serialize_requests(batch: pa.Table) -> pa.Table:
        features_by_shard = _build_shard_requests(batch, head_bc.value, shards)
        features = pa.array(
            map(np.ndarray.tobytes, features_by_shard.values()), pa.binary()
        )
        batch_ids = pa.repeat(batch["batch"][0], len(features_by_shard))
        return pa.table(
            {
                "batch": batch_ids,
                "shard": pa.array(list(features_by_shard), pa.int64()),
                "features": features,
            }
        )

    def predict_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        tail_table = _build_gain_table(
            _build_shard_requests(batch, head_bc.value, shards), responses
        )
        rare_evidence = head_bc.value.including(tail_table).evidence(
            batch["text"].combine_chunks()
        )
        head_gains = (
            batch["gains"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(rare_evidence.gains.shape)
        )
        total_evidence = LanguageEvidence(
            head_gains + rare_evidence.gains,
            batch["known"].to_numpy() + rare_evidence.known,
            batch["words"].to_numpy(),
        )
        return pa.table(
            {
                "document": batch["document"],
                **head_bc.value.verdicts(
                    total_evidence, batch["has_letter"].to_numpy()
                ),
            }
        )

    batches = partial_scores.repartition(
        default_task_count(docs.sparkSession), "batch"
    ).groupBy("batch")
    requests = batches.applyInArrow(
        serialize_requests, "batch long, shard long, features binary"
    )
    responses = _lookup_tail_entries(
        requests,
        tail,
        shards,
        copies=(metrics["size"] or 0) // (shards * ASKING_BYTES) + 1,
    )
    return materialize_and_clean_shuffle(
        batches.cogroup(responses.groupBy("batch")).applyInArrow(
            predict_batch, f"{DOCUMENT_KEY_FIELD}, {PREDICTION_SCHEMA}"
        )
    )


def _score_with_head(part: pa.RecordBatch, head: Scorer) -> dict:
    (gains, known_counts, word_counts), unscored_texts = head.first_evidence(
        part["text"]
    )
    return {
        "document": part["document"],
        "batch": pa.repeat(part["row"][0], part.num_rows),
        "gains": to_list_array(
            gains.ravel(), gains.shape[1] * np.arange(part.num_rows + 1)
        ),
        "known": known_counts,
        "words": word_counts,
        "has_letter": has_letters(part["text"]),
        "text": unscored_texts,
    }


def _build_shard_requests(
    batch: pa.Table, head: Scorer, shards: int
) -> dict[int, np.ndarray]:
    """Return the features a batch needs from each shard, sorted so the result is independent of row order."""
    features = np.sort(head.missing_features(batch["text"].combine_chunks()))
    features = features[np.argsort(features % shards, kind="stable")]
    shard_ids, starts = np.unique(features % shards, return_index=True)
    return dict(zip(shard_ids.tolist(), np.split(features, starts[1:])))


def _lookup_tail_entries(
    requests: DataFrame, tail: DataFrame, shards: int, copies: int
) -> DataFrame:
    """Look up the requested features in the tail and return `(batch, shard, entries)`.

    Each entry holds the feature's delta-encoded position in the request, a language index and a gain.
    """

    def lookup_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        table, payloads = GainTable.of(shard), []
        for features in shard_requests["features"]:
            positions, entry_idx = table.find(
                np.frombuffer(features.as_buffer(), np.uint64)
            )
            matches = np.column_stack(
                [
                    np.diff(positions, prepend=0),
                    table.language[entry_idx],
                    table.gain[entry_idx],
                ]
            )
            payloads.append(zlib.compress(matches.astype(np.int32).tobytes(), level=1))
        return shard_requests.select(["batch", "shard"]).append_column(
            "entries", pa.array(payloads, pa.binary())
        )

    partition_cols = {
        "shard": F.pmod("feature", F.lit(shards)),
        "copy": F.explode(F.sequence(F.lit(0), F.lit(copies - 1))),
    }
    sides = [
        requests.withColumn("copy", F.pmod(F.hash("batch"), F.lit(copies))),
        tail.withColumns(partition_cols),
    ]
    grouped_requests, grouped_tail = (
        side.repartition(
            default_task_count(tail.sparkSession), *partition_cols
        ).groupBy(*partition_cols)
        for side in sides
    )
    return grouped_requests.cogroup(grouped_tail).applyInArrow(
        lookup_shard, "batch long, shard long, entries binary"
    )


def _build_gain_table(
    features_by_shard: dict[int, np.ndarray], responses: pa.Table
) -> GainTable:
    entries = [np.empty((3, 0), np.int64)]
    for shard, payload in zip(
        responses["shard"].to_pylist(), responses["entries"].to_pylist()
    ):
        position_deltas, language, gain = (
            np.frombuffer(zlib.decompress(payload), np.int32).reshape(-1, 3).T
        )
        entries.append(
            [features_by_shard[shard][np.cumsum(position_deltas)], language, gain]
        )
    return GainTable.of(
        pa.table(list(np.hstack(entries)), ["feature", "language", "gain"])
    )
