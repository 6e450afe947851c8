"""Single-pass exact counting of candidate phrases, i.e. those whose subphrases have all been proposed."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linkvox.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    find_run_starts,
)
from linkvox.llm.batches import slice_batches
from linkvox.llm.bloom import BloomFilter
from linkvox.llm.words import split_words

# Segment delimiters. Phrases never span a segment boundary.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Bytes of text to pre-aggregate before the shuffle. Each shard receives about as many phrases as one such batch.
TALLY_BYTES = 4 << 20
MERGED_PHRASES = 2_000_000

_ENDS_PIECE = bytes(byte in PIECE_ENDS for byte in range(256))
_BLANK_SEPARATORS = bytes(
    32 if byte in b"\t" + PIECE_ENDS else byte for byte in range(256)
).lower()
_PARCELS = "shard long, lang string, phrases binary, counts binary"


class TextSegments:
    """Texts in one language, split at punctuation and line breaks into segments (`pieces`), then into `words`."""

    def __init__(self, lang: str, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        segment_ends = 1 + np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_ENDS_PIECE), bool)
        )
        boundaries = np.sort(np.concatenate([offsets, segment_ends]))
        self.lang = lang
        self.pieces = to_binary_array(data, boundaries[find_run_starts(boundaries)])
        self.words = split_words(self.pieces, _BLANK_SEPARATORS)
        self.word_hashes = mix64(
            self.words.hashes() + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        )

    def extended(self, hashes: np.ndarray, next_word_idx: np.ndarray) -> np.ndarray:
        """Extend each phrase hash with the word at `next_word_idx`."""
        return mix64(hashes * GOLDEN_GAMMA + self.word_hashes[next_word_idx])

    def whole_hashes(self) -> np.ndarray:
        """Hash each segment as a single phrase. Every segment must contain at least one word."""
        starts = self.words.bounds[:-1]
        counts = self.words.counts
        hashes = self.word_hashes[starts]
        for length in range(1, counts.max(initial=0)):
            has_next_word = counts > length
            hashes[has_next_word] = self.extended(
                hashes[has_next_word], starts[has_next_word] + length
            )
        return hashes


def segment_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[TextSegments]:
    """Yield the segments of `batches(lang, text)` in size-bounded chunks, one language per chunk."""
    for batch in slice_batches(batches, TALLY_BYTES):
        for lang in batch["lang"].unique():
            yield TextSegments(
                lang.as_py(), batch["text"].filter(pc.equal(batch["lang"], lang))
            )


@dataclass(frozen=True)
class PhraseCandidates:
    """Candidates for one pass: phrases of up to `longest` words whose proper subphrases are all in `proposed`.

    This covers the proposed phrases and their negative border. The border includes every pair of proposed
    words, so its members are detected during the scan rather than materialised. Candidates covered by the
    `earlier` proposals have already been counted and are skipped.
    """

    longest: int
    proposed: BloomFilter
    earlier: BloomFilter | None = None

    def occurrences(
        self, segments: TextSegments
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, start word indices, hashes)` of the occurrences to count, for each phrase length."""
        hashes = segments.word_hashes
        remaining = segments.words.remaining()
        starts = np.arange(len(hashes))
        is_counted = np.full(len(hashes), self.earlier is not None)
        for length in range(1, self.longest + 1):
            yield length, starts[~is_counted], hashes[~is_counted]
            if self.earlier is not None:
                is_counted &= self.earlier.holds(hashes)
            is_proposed = self.proposed.holds(hashes)
            # Each (n + 1)-gram joins two n-grams that start at consecutive words.
            prefix_idx = np.flatnonzero(
                is_proposed[:-1] & is_proposed[1:] & (np.diff(starts) == 1)
            )
            prefix_idx = prefix_idx[remaining[starts[prefix_idx]] > length]
            starts = starts[prefix_idx]
            is_counted = is_counted[prefix_idx] & is_counted[prefix_idx + 1]
            hashes = segments.extended(hashes[prefix_idx], starts + length)


def count_phrases(
    texts: DataFrame, size: float, coverage: Broadcast, min_count: int
) -> DataFrame:
    """Return `(lang, phrase, count)` for candidates that occur at least `min_count` times in `texts(lang, text)`.

    `coverage` is a broadcast PhraseCandidates. The empty phrase holds the total number of words counted. Hashes
    are used only for candidate selection and sharding; counts are keyed by the phrase bytes. Each task
    pre-aggregates its occurrences to avoid hot keys and packs them into one row per shard. The number of
    shards is derived from `size`, the input size in bytes.
    """
    shards = int(size // TALLY_BYTES) + 1

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in segment_by_language(batches):
            yield _pack_shard_counts(segments, coverage.value, shards)

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(_unpack_shard_counts(batch))
            if sum(table.num_rows for table in buffer[1:]) > MERGED_PHRASES:
                buffer = [_merge_counts(buffer)]
        totals = _merge_counts(buffer)
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    partial_counts_df = texts.mapInArrow(compute_partial_counts, _PARCELS)
    return partial_counts_df.groupBy("shard").applyInArrow(
        merge_partial_counts, "lang string, phrase string, count long"
    )


def covered_pieces(texts: DataFrame, coverage: Broadcast) -> DataFrame:
    """Return `(lang, text)` for segments that contain at least one candidate phrase from `coverage`."""

    def filter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in segment_by_language(batches):
            starts = np.concatenate(
                [starts for _, starts, _ in coverage.value.occurrences(segments)]
            )
            matched = segments.pieces.take(
                np.unique(np.searchsorted(segments.words.bounds, starts, "right") - 1)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(segments.lang, len(matched)),
                    "text": matched.view(pa.string()),
                }
            )

    return texts.mapInArrow(filter_segments, "lang string, text string")


def _pack_shard_counts(
    segments: TextSegments, coverage: PhraseCandidates, shards: int
) -> pa.RecordBatch:
    """Count phrases and return one row per shard, with newline-delimited distinct phrases and packed int64 counts."""
    words = segments.words.binaries()
    phrases = [pa.array([b""])]
    counts = [[len(words) * (coverage.earlier is None)]]
    shard_id_chunks = [[0]]
    for length, starts, hashes in coverage.occurrences(segments):
        ngrams = pc.binary_join_element_wise(
            *(words.take(starts + offset) for offset in range(length)), b" "
        )
        encoded = ngrams.dictionary_encode()
        distinct_hashes = np.empty(len(encoded.dictionary), np.uint64)
        distinct_hashes[phrase_ids := encoded.indices.to_numpy()] = hashes
        phrases.append(encoded.dictionary)
        counts.append(np.bincount(phrase_ids))
        shard_id_chunks.append((distinct_hashes % shards).view(np.int64))

    order = np.argsort(shard_ids := np.concatenate(shard_id_chunks))
    offsets = np.append(find_run_starts(shard_ids[order]), len(order))
    columns = {
        "shard": shard_ids[order[offsets[:-1]]],
        "lang": pa.repeat(segments.lang, len(offsets) - 1),
        "phrases": pc.binary_join(
            to_list_array(pa.concat_arrays(phrases).take(order), offsets), b"\n"
        ),
        "counts": to_binary_array(np.concatenate(counts)[order], offsets),
    }
    return pa.record_batch(columns)


def _unpack_shard_counts(batch: pa.RecordBatch) -> pa.Table:
    phrases = pc.split_pattern(batch["phrases"].cast(pa.binary()), "\n")
    lang = batch["lang"].take(phrases.value_parent_indices())
    counts = get_bytes_and_offsets(batch["counts"])[0]
    return pa.table(
        {
            "lang": lang,
            "phrase": phrases.flatten().view(pa.string()),
            "count": counts.view(np.int64),
        }
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "phrase"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})
