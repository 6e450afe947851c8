"""Naming helpers for temporary columns."""

from pyspark.sql import DataFrame


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix `base_name` with underscores until it differs from every lowercased column name in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name
