"""Transformations on the `features` vector column."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkvox.functions.vectors import to_matrix_chunks, to_arrow


def map_vectors(
    records: DataFrame,
    func: Callable[[np.ndarray], np.ndarray | pa.Array],
    output_ddl: str,
) -> DataFrame:
    """Drop `features` and append the column declared in `output_ddl`, computed by `func`.

    `func` takes a byte matrix and returns one value per row. A scalar UDF is avoided because Spark would
    buffer a copy of every vector until its result is returned.
    """
    schema = StructType(
        [*records.drop("features").schema, *StructType.fromDDL(output_ddl)]
    )
    output_col = schema.names[-1]

    def replace_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if results := [
                pa.array(func(matrix)) for matrix in to_matrix_chunks(batch["features"])
            ]:
                yield batch.drop_columns("features").append_column(
                    output_col, pa.concat_arrays(results)
                )

    return records.mapInArrow(replace_vectors, schema)


def unpack_features(records: DataFrame) -> DataFrame:
    """Convert packed `features` to `array<smallint>`."""
    return map_vectors(
        records,
        lambda matrix: to_arrow(matrix, packed=False),
        "features array<smallint>",
    )


def checksum_features(records: DataFrame) -> DataFrame:
    """Replace `features` with an order-sensitive `checksum`: the sum of each value times its 1-based position."""

    def compute_checksums(matrix: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j", matrix, np.arange(1, matrix.shape[1] + 1))

    return map_vectors(records, compute_checksums, "checksum long")
