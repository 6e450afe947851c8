"""Column expressions for document text and keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_FIELD = "document struct<doc_id: long, text_hash: long>"
# Language code for texts whose language is unknown.
UNDETERMINED_LANGUAGE = "und"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def document_key() -> Column:
    """Return a composite key of document id and text hash. It is never null, and duplicate rows share it."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `document_key` as `document`, and `text` with nulls replaced by the empty string."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def is_sampled(fraction: float, *keys: Column | str) -> Column:
    """Return a deterministic, hash-based predicate that samples `fraction` of the values of `keys`."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 48)) < float(fraction) * (1 << 48)
