"""Helpers for running vectorised transforms over text batches with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import find_run_starts
from linkvox.llm.documents import text_or_empty
from linkvox.session import default_task_count

SLICE_BYTES = 1 << 20
SLAB_VALUES = 1 << 15
TASKS_PER_TEAM = 1_000

# Maps a batch slice to a dict of output columns, keyed by name. Values must be convertible to Arrow arrays.
Step = Callable[[pa.RecordBatch], dict]


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles to the unwrapped value."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size` bytes of `text`. Texts are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // size), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def map_slices(
    rows: DataFrame, step: Step, schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply `step` to each slice of `rows` and return all output rows. The `text` column must not contain nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, size):
            yield pa.record_batch(step(batch_slice), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def with_computed_columns(
    rows: DataFrame,
    start: Callable[[], Step],
    schema: str,
    size: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in `schema`. Each task calls `start` once to create a step that returns one row per input row.

    Only `inputs`, which include `text` by default, are sent to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = None
        for batch_slice in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), size
        ):
            step = step or start()
            yield pa.record_batch(
                step(batch_slice), schema=arrow_schema
            ).to_struct_array()

    input_struct = F.struct(
        *(
            column.alias(name)
            for name, column in {"text": text_or_empty(), **inputs}.items()
        )
    )
    result_col = make_unique_column_name(rows, "computed")
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    computed_df = rows.withColumn(
        result_col, compute.asNondeterministic()(input_struct)
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def sum_partition_arrays(
    rows: DataFrame,
    accumulate_fn: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition's batches into an array with `accumulate_fn`, then sum the arrays element-wise.

    Spark sums the arrays in chunks, using two-level aggregation on large clusters, so only the total is collected.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulate_fn(batches, partial_sum := np.zeros(shape, dtype))
        for start in range(0, partial_sum.size, SLAB_VALUES):
            if (chunk := partial_sum.ravel()[start : start + SLAB_VALUES]).any():
                yield pa.record_batch({"start": [start], "slab": [chunk.tobytes()]})

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer(), dtype)
            for batch in batches
            for chunk in batch["slab"]
        )
        yield pa.record_batch({"start": [key[0]], "slab": [total.tobytes()]})

    schema = "start long, slab binary"
    num_tasks = default_task_count(rows.sparkSession)
    chunks_df = rows.coalesce(num_tasks).mapInArrow(aggregate_partition, schema)
    if num_tasks > TASKS_PER_TEAM:
        salted_df = chunks_df.withColumn(
            "team", F.floor(F.spark_partition_id() / TASKS_PER_TEAM)
        )
        chunks_df = salted_df.groupBy("start", "team").applyInArrow(sum_chunks, schema)
    result = np.zeros(shape, dtype)
    for start, chunk in (
        chunks_df.groupBy("start").applyInArrow(sum_chunks, schema).collect()
    ):
        result.ravel()[start : start + SLAB_VALUES] = np.frombuffer(chunk, dtype)
    return result
