"""Column expressions for tokenizing page text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTITY_PATTERN = "&#?[0-9A-Za-z]+;"
_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def extract_distinct_words(text: Column) -> Column:
    """Extract distinct lowercased runs of Unicode letters, marks and decimal digits. HTML entities are delimiters."""
    words = F.regexp_extract_all(
        F.regexp_replace(text, _ENTITY_PATTERN, " "), F.lit(_WORD_PATTERN), 0
    )
    # This collation applies Unicode case mapping regardless of the system locale.
    lowercased = F.lower(F.collate(F.array_join(words, " "), "UNICODE"))
    return F.array_remove(
        F.array_distinct(F.split(lowercased.cast("binary").cast("string"), " ")), ""
    )
