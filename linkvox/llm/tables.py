"""Schemas, readers and tokenizer file names for corpus tables, stored as `<name>.parquet` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from linkvox.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# File names relative to the directory set by the TOKENIZER_DIR environment variable.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the `benchmark` table, which may include an `answer` column of any type."""
    return spark.read.parquet(table_path(data_dir, "benchmark"), mergeSchema=True)
