import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """answer bid computed count digest document dropped expected_grade file found grade kept lang_pred leaks
    n_lines n_tokens n_words phrase position rank row samples score searched seed selected set_id spans stays weight
    _salt _slice""".split()


@pytest.fixture
def cluttered(frame):
    """Return a factory for DataFrames with extra columns that have conflicting or edge-case names and types."""

    def create_df(rows, schema: str = DOCS_SCHEMA):
        extra_columns = {
            name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "Computed_", "a.b c"]
        }
        return frame(schema, rows).withColumns(
            {**extra_columns, "notes": F.create_map(F.lit("k"), F.lit(1))}
        )

    return create_df
