"""Sample multiple SentencePiece segmentations per text, and decode piece ids back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkvox.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    concat_ranges,
)
from linkvox.llm.batches import Step, broadcast, with_computed_columns
from linkvox.llm.encoders import TokenizerFile
from linkvox.llm.gumbel_search import (
    PathSample,
    log_inclusion_probability,
    sample_paths,
)
from linkvox.llm.piece_lattice import UNKNOWN, Lattice, Vocabulary

SAMPLES_SCHEMA = "array<struct<ids: array<int>, log_probability: double, inclusion_score: double, round_trip: boolean>>"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add a `samples` column of distinct segmentations of the full `text`, using the pieces in `model_file`.

    A segmentation's probability is proportional to the product of its piece probabilities raised to `alpha`,
    so 0 samples uniformly. Samples are drawn without replacement and listed in draw order. Each contains:

    - `ids`: the piece ids. Out-of-vocabulary characters use byte fallback if available, otherwise the unknown id.
    - `log_probability`: normalized over all segmentations of the text.
    - `inclusion_score`: the log inclusion probability. Weighting each sample by `exp(log_probability -
      inclusion_score)` makes sums over samples unbiased estimates of expectations over all segmentations.
    - `round_trip`: whether decoding reproduces the exact text. True unless the model's normalization changes it.

    Samples depend only on `seed`, `doc_id` and the text, so retries and duplicate rows give identical results. A
    null id is treated like any other. Ties between equally probable segmentations are broken by the seeded noise.
    A text with too few segmentations returns all of them with a score of 0. A null or empty text returns one sample
    with no ids. There is no shuffle, empty input gives empty output, and an existing `samples` column is replaced.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    model_proto = TokenizerFile.read(model_file).content
    vocabulary = Vocabulary.of(SentencePieceProcessor(model_proto=model_proto), alpha)
    model_bc = broadcast(docs.sparkSession, (_Codec(model_proto), vocabulary))

    def make_sample_step() -> Step:
        return lambda batch: {"samples": _sample_batch(batch, *model_bc.value, samples)}

    row_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return with_computed_columns(
        docs, make_sample_step, f"samples {SAMPLES_SCHEMA}", seed=row_seed
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the piece ids in `ids_col` as `sentencepiece` would, adding or replacing `text_col`.

    An empty list decodes to an empty string. The result is null if the list is null or contains a null or
    out-of-range id. Long lists are not truncated. Rows are processed independently without a shuffle, so
    duplicates are preserved, empty input gives empty output, and all other columns pass through.
    """
    codec_bc = broadcast(
        df.sparkSession, _Codec(TokenizerFile.read(model_file).content)
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return df.withColumn(text_col, decode.asNondeterministic()(ids_col))


class _Codec:
    """Converts lattice paths to piece ids, and piece ids to text."""

    def __init__(self, model_proto: bytes) -> None:
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_bytes = model.is_byte(int(self.byte_ids[0]))
        piece_ids = range(model.get_piece_size())
        self.is_plain = np.array(
            [
                not model.is_control(piece_id) and not model.is_unknown(piece_id)
                for piece_id in piece_ids
            ]
        )
        self.surfaces = pa.array(map(self._surface, piece_ids), pa.large_binary())
        self.drops_first_space = model.decode_pieces(["▁"]) == ""

    def ids(self, lattice: Lattice, sample: PathSample) -> pa.Array:
        """Return the list of sampled piece ids for each text in the lattice."""
        ids = lattice.piece.take(sample.edges)
        unknown_idx = np.flatnonzero(ids == UNKNOWN)
        if not self.has_bytes:
            return to_list_array(
                np.where(ids == UNKNOWN, self.model.unk_id(), ids), sample.bounds
            )
        code_points = lattice.points[sample.positions[unknown_idx]]
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        shifts = lengths_to_offsets(extra_bytes)
        ids = np.insert(ids, np.repeat(unknown_idx, extra_bytes), UNKNOWN)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(unknown_idx + shifts[:-1], extra_bytes + 1)] = self.byte_ids[
            utf8_bytes
        ]
        return to_list_array(
            ids, sample.bounds + shifts[np.searchsorted(unknown_idx, sample.bounds)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode by concatenating piece bytes, falling back to the model's decoder for rare edge cases."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        id_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        clipped_ids = np.clip(ids, 0, len(self.surfaces) - 1)
        data, byte_offsets = get_bytes_and_offsets(self.surfaces.take(clipped_ids))
        fallback_idx = np.flatnonzero(
            (ids != clipped_ids) | ~self.is_plain.take(clipped_ids)
        )
        is_plain = np.diff(np.searchsorted(fallback_idx, id_offsets)) == 0

        texts = []
        for row, raw in enumerate(
            to_binary_array(data, byte_offsets[id_offsets]).to_pylist()
        ):
            text = raw.decode(errors="replace")
            row_slice = slice(id_offsets[row], id_offsets[row + 1])
            if is_plain[row] and "�" not in text and not text.startswith("  "):
                texts.append(text.removeprefix(" ") if self.drops_first_space else text)
            else:
                texts.append(
                    self.model.decode(ids[row_slice].tolist())
                    if np.array_equal(ids[row_slice], clipped_ids[row_slice])
                    else None
                )
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _surface(self, piece_id: int) -> bytes:
        piece = self.model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )


def _sample_batch(
    batch: pa.RecordBatch, codec: _Codec, vocabulary: Vocabulary, num_samples: int
) -> pa.Array:
    lattice = Lattice.of(
        [codec.model.normalize(text) for text in batch["text"].to_pylist()], vocabulary
    )
    samples, threshold = sample_paths(
        lattice, batch["seed"].to_numpy().view(np.uint64), num_samples
    )

    def build_sample_structs(sample: PathSample) -> pa.Array:
        ids = codec.ids(lattice, sample)
        fields = {
            "ids": ids,
            "log_probability": sample.log_probability,
            "inclusion_score": log_inclusion_probability(
                sample.log_probability, threshold
            ),
            "round_trip": pc.equal(codec.decode(ids), batch["text"]),
        }
        return pa.record_batch(fields).to_struct_array()

    flat_idx = np.concatenate(
        [
            sample_idx * batch.num_rows + sample.texts
            for sample_idx, sample in enumerate(samples)
        ]
    )
    row_idx = flat_idx % batch.num_rows
    samples_by_row = pa.concat_arrays(
        [build_sample_structs(sample) for sample in samples]
    ).take(flat_idx[np.argsort(row_idx, kind="stable")])
    return to_list_array(samples_by_row, lengths_to_offsets(np.bincount(row_idx)))
