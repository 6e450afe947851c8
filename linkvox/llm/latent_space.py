"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD (Halko et al., 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linkvox.llm.arrays import lengths_to_offsets
from linkvox.llm.batches import broadcast, slice_batches, sum_partition_arrays
from linkvox.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    NUM_TERMS,
    Passages,
    compute_tfidf_norms,
)

OVERSAMPLING = 8
ROW_BATCH_SIZE = 256
# Terms of a larger vocabulary share columns (modulo this limit), which bounds the model size.
MAX_COLUMNS = 1 << 15


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA projection.

    Each occurrence of term `t` adds `idf[t] * loadings[row_of[t]]` to a passage's vector. Out-of-vocabulary
    terms map to row 0, which is all zeros.
    """

    row_of: np.ndarray
    idf: np.ndarray
    loadings: np.ndarray
    singular_values: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of `terms` onto the singular vectors."""
        return _weighted_sum(
            self.loadings, self.row_of.take(terms), self.idf.take(terms)
        )

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector. Blocks shared by two passages are projected once."""
        block_vectors = self.project(passages.blocks)
        norms = compute_tfidf_norms(passages.terms(), self.idf)
        return (block_vectors[:-1] + block_vectors[1:])[passages.first] / norms[:, None]


def fit_latent_space(
    passages: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    texts: DataFrame | None = None,
    power_iterations: int = 1,
) -> LatentSpace:
    """Compute the top `rank` right singular vectors of the matrix A built from `passages(terms, weight)`.

    Each row is a passage's TF-IDF vector, scaled to an L2 norm of `weight` and then restricted to the distinct
    terms in `vocabulary`. A random basis is multiplied by A'A `power_iterations` times, and A is decomposed
    within the resulting subspace. Each product takes one pass over the passages and does not shuffle them.
    A also has a row for every passage of `texts(text, weight)`. These are recomputed on each pass and never stored.
    """
    term_to_row = np.zeros(NUM_TERMS, np.int32)
    term_to_row[vocabulary] = 1 + np.arange(len(vocabulary)) % MAX_COLUMNS
    term_lookup_bc = broadcast(passages.sparkSession, (term_to_row, idf))

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        padded = np.pad(basis, ((1, 0), (0, 0)))
        text_product = (
            0 if texts is None else _text_gram_product(texts, term_lookup_bc, padded)
        )
        return (_gram_product(passages, term_lookup_bc, padded) + text_product)[1:]

    random_matrix = np.random.default_rng(0).standard_normal(
        (term_to_row.max(), rank + OVERSAMPLING), np.float32
    )
    basis = np.linalg.qr(random_matrix).Q
    for _ in range(power_iterations):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    term_lookup_bc.destroy()
    loadings = np.pad(basis @ eigenvectors[:, ::-1][:, :rank], ((1, 0), (0, 0)))
    return LatentSpace(
        term_to_row, idf, loadings, np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0))
    )


def _gram_product(
    passages: DataFrame, term_lookup_bc: Broadcast, basis: np.ndarray
) -> np.ndarray:
    basis_bc = broadcast(passages.sparkSession, basis)

    def accumulate(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        term_to_row, idf = term_lookup_bc.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
                part = batch.slice(start, ROW_BATCH_SIZE)
                terms = part["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
                scale = part["weight"].to_numpy() / compute_tfidf_norms(terms, idf)
                active_rows, col_idx = np.unique(
                    term_to_row[terms], return_inverse=True
                )
                matrix = np.zeros((len(terms), len(active_rows)), np.float32)
                np.add.at(
                    matrix,
                    (np.arange(len(terms))[:, None], col_idx),
                    idf[terms] * scale[:, None],
                )
                total[active_rows] += matrix.T @ (matrix @ basis_bc.value[active_rows])

    product = sum_partition_arrays(
        passages.select("terms", "weight"), accumulate, basis.shape, np.float32
    )
    basis_bc.destroy()
    return product


def _text_gram_product(
    texts: DataFrame, term_lookup_bc: Broadcast, basis: np.ndarray
) -> np.ndarray:
    """Multiply A'A by `basis` for the passages of `texts`. Blocks shared by two passages are multiplied once."""
    basis_bc = broadcast(texts.sparkSession, basis)

    def accumulate(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        term_to_row, idf = term_lookup_bc.value
        for part in slice_batches(batches):
            passages = Passages.of(part["text"])
            rows = term_to_row.take(passages.blocks).ravel()
            first_block = passages.first
            known_idx = np.flatnonzero(rows)
            row_idx = rows[known_idx].astype(np.uint16)
            block_idx = known_idx // STRIDE
            weights = idf[passages.blocks.ravel()[known_idx]]
            scale = part["weight"].to_numpy()[passages.text] / compute_tfidf_norms(
                passages.terms(), idf
            )
            squared_scales = np.zeros((len(passages.blocks), 1), np.float32)
            squared_scales[first_block, 0] = scale**2

            block_vectors = np.zeros((len(passages.blocks), total.shape[1]), np.float32)
            _add_product(block_vectors, block_idx, row_idx, weights, basis_bc.value)
            passage_vectors = (block_vectors[:-1] + block_vectors[1:]) * squared_scales[
                :-1
            ]
            block_vectors[:-1], block_vectors[-1:] = passage_vectors, 0
            block_vectors[1:] += passage_vectors
            order = np.argsort(row_idx, kind="stable")
            _add_product(
                total, row_idx[order], block_idx[order], weights[order], block_vectors
            )

    product = sum_partition_arrays(
        texts.select("text", "weight"), accumulate, basis.shape, np.float32
    )
    basis_bc.destroy()
    return product


def _add_product(
    total: np.ndarray,
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add the product of a sparse COO matrix and `dense` to `total` in place.

    Entries must be sorted by `row_idx`. Rows with a similar number of entries are batched together.
    """
    row_sizes = np.bincount(row_idx)
    starts = lengths_to_offsets(row_sizes)
    widths = np.where(row_sizes > STRIDE, 1 << np.frexp(row_sizes - 1)[1], row_sizes)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        positions = np.arange(width)
        entry_idx = starts[rows, None] + positions
        padded_values = values.take(entry_idx, mode="clip") * (
            positions < row_sizes[rows, None]
        )
        total[rows] += _weighted_sum(
            dense, col_idx.take(entry_idx, mode="clip"), padded_values
        )


def _weighted_sum(
    vectors: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum `weights[i] @ vectors[indices[i]]` for each row `i`."""
    sums = np.empty((len(indices), 1, vectors.shape[1]), np.float32)
    chunk_size = ROW_BATCH_SIZE * STRIDE // indices.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(indices), chunk_size)
    ):
        np.matmul(
            weights[chunk, None], vectors.take(indices[chunk], axis=0), out=sums[chunk]
        )
    return sums[:, 0]
