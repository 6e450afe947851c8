"""Exact token counts, with long documents split into overlapping chunks and encoded in parallel."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkvox.llm.batches import Step, broadcast, map_slices, with_computed_columns
from linkvox.llm.documents import text_or_empty
from linkvox.llm.encoders import TokenizerFile, EncodedUnits
from linkvox.session import default_task_count
from linkvox.storage.workspace import store_measuring

WIDENING_FACTOR = 8
# Use large slices because each distinct word is encoded once per slice.
COUNTING_BYTES = 32 << 20

# For each unit in a chunk overlap, maps a hash of its position and tokens to its token offset within the chunk.
_BOUNDARIES_SCHEMA = "map<long, int>"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 50_000,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each full text using `tokenizer_file`. Returns `(doc_id, n_bytes, n_tokens, n_chunks)`.

    No special tokens are added, and special-token strings in a text follow the tokenizer library's behavior.
    Texts longer than `chunk_chars` are split into chunks that overlap by `overlap_chars`. Chunks are encoded
    independently with offsets, then merged where both start the same pre-tokenization unit with the same tokens.
    This boundary is stable: tokens never span units, unit matching has no lookbehind, and the unit ends too far
    from the end of the left chunk to be affected by the split. The left chunk is therefore correct up to the
    boundary, and the right chunk after it. If any overlap has no such boundary, the text is retried with eight
    times the overlap. In the worst case, retries end when the text fits in a single chunk.

    A null or empty text has 0 bytes and 0 tokens. Each input row produces one output row regardless of its id, so
    duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_bc = broadcast(docs.sparkSession, TokenizerFile.read(tokenizer_file))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    needs_chunking = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)

    def make_count_step() -> Step:
        encoder = tokenizer_bc.value.encoder()
        return lambda batch: {
            "n_tokens": encoder.count(batch["text"]),
            "n_chunks": np.ones(batch.num_rows, np.int64),
        }

    count_dfs = [
        with_computed_columns(
            texts.filter(~needs_chunking),
            make_count_step,
            "n_tokens long, n_chunks long",
            COUNTING_BYTES,
        )
    ]
    long_texts = texts.filter(needs_chunking).withColumn(
        "row", F.monotonically_increasing_id()
    )
    pending, metrics = store_measuring(long_texts, pending=F.count("*"))
    while metrics["pending"]:
        merged = _merge_chunk_counts(
            _encode_chunks(
                pending, tokenizer_bc, max(chunk_chars, overlap_chars), overlap_chars
            )
        )
        merged, metrics = store_measuring(
            merged, pending=F.count_if(~F.col("is_aligned"))
        )
        count_dfs.append(pending.join(merged.filter("is_aligned"), "row"))
        pending = pending.join(merged.filter("not is_aligned"), "row", "left_semi")
        overlap_chars *= WIDENING_FACTOR
    return reduce(
        DataFrame.union,
        (df.select("doc_id", "n_bytes", "n_tokens", "n_chunks") for df in count_dfs),
    )


def _encode_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return `(row, start, n_tokens, head, tail)` per chunk; `head` and `tail` are unit boundaries in its overlaps."""

    def split_into_chunks(batch: pa.RecordBatch) -> dict:
        chunks = [
            (row_id, start, text[start : start + stride + overlap])
            for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        return dict(zip(["row", "start", "text"], zip(*chunks)))

    def make_encode_step() -> Step:
        encoder = tokenizer_bc.value.encoder()

        def encode(text: str) -> tuple[int, dict, dict]:
            units = encoder.units(text)
            safe_length = overlap - encoder.margin
            return (
                len(units.ids),
                _find_unit_boundaries(units, 0, safe_length),
                _find_unit_boundaries(units, stride, safe_length),
            )

        return lambda batch: dict(
            zip(
                ["n_tokens", "head", "tail"],
                zip(*map(encode, batch["text"].to_pylist())),
            )
        )

    chunks = map_slices(
        texts.select("row", "text"),
        split_into_chunks,
        "row long, start long, text string",
    )
    repartitioned = chunks.repartition(
        default_task_count(texts.sparkSession), "row", "start"
    )
    return with_computed_columns(
        repartitioned,
        make_encode_step,
        f"n_tokens long, head {_BOUNDARIES_SCHEMA}, tail {_BOUNDARIES_SCHEMA}",
    ).drop("text")


def _find_unit_boundaries(
    units: EncodedUnits, origin: int, length: int
) -> dict[int, int]:
    """Return the boundaries of the units fully contained in the `length` code points after `origin`."""
    return {
        xxhash.xxh3_64_intdigest(
            np.array([start - origin, end - origin, *units.ids[token_start:token_end]])
        )
        >> 1: token_start
        for (start, token_start), (end, token_end) in pairwise(
            zip(units.starts, units.first_tokens)
        )
        if origin < start and end <= origin + length
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per row without double-counting overlaps, and flag whether all adjacent chunks align."""
    window = Window.partitionBy("row").orderBy("start")
    with_next_head = chunks.withColumn("next_head", F.lead("head").over(window))
    boundary_key = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    non_overlap_tokens = F.try_element_at("tail", boundary_key) - F.try_element_at(
        "next_head", boundary_key
    )
    net_tokens = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(
        non_overlap_tokens
    )
    return with_next_head.groupBy("row").agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(net_tokens.isNotNull()).alias("is_aligned"),
    )
