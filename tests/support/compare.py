"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_non_float_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_is_close, actual_row, expected_row)
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def read_part_files(directory: Path) -> list[list[str]]:
    """Return the lines of each Spark text part file in a directory, ordered by file name."""
    return [
        part.read_text(encoding="utf-8").split("\n")[:-1]
        for part in sorted(directory.glob("part-*"))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
