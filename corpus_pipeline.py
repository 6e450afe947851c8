"""Corpus pipeline from raw documents to token IDs: language filtering, cleaning, dedup, decontamination, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables.
All stages except the last return the `documents` schema. Extra columns are dropped regardless of name. Texts are
never truncated, empty input produces empty output, and rows are never dropped because of a null `doc_id`, `lang`,
`source` or `n_chars`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.llm.decontamination import find_leaks
from linkvox.llm.jaccard_join import jaccard_join
from linkvox.llm.language_id import filter_by_language_score, train_language_model
from linkvox.llm.line_dedup import LineIndex
from linkvox.llm.sentence_pieces import sample_segmentations
from linkvox.llm.tables import PIECE_MODEL, read_benchmark, read_corpus_table
from linkvox.session import ensure_min_partitions, default_task_count
from linkvox.storage.workspace import new_work_folder, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    A document does not need its own label to be kept. If no document is labelled, all that contain a letter are kept.
    Null texts, empty texts and ties between two languages are dropped. Duplicate rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs.select(COLUMNS))
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\pL"))
    return filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    Documents that end up null, empty or whitespace-only are dropped. Duplicate rows count as
    one document and are not deduplicated.
    """
    docs = ensure_min_partitions(docs.select(COLUMNS))
    index = LineIndex(
        spark,
        new_work_folder(spark, "lines"),
        min_documents=10,
        shards=default_task_count(spark),
    ).insert(docs)
    cleaned_df = index.drop_lines(docs).filter(F.col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard threshold 0.8 on five-word shingles) and keep the lowest ID in each cluster.

    Duplicate rows collapse to one, and ties on ID are broken by text hash. Null, empty and blank texts
    never match anything, so they are all kept.
    """
    docs = ensure_min_partitions(docs.select(COLUMNS))
    return jaccard_join(docs, width=5, threshold=0.8).keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim, reworded or reordered passage from the `benchmark` table.

    The `answer` column is also used if present. Null and empty texts are kept. Duplicate rows get the same outcome.
    """
    checked_df = find_leaks(
        ensure_min_partitions(docs.select(COLUMNS)), read_benchmark(spark, sf_dir)
    )
    return checked_df.filter(F.size("leaks") == 0).select(COLUMNS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `samples`: two distinct SentencePiece segmentations and their scores.

    A null or empty text gets one segmentation with no token IDs. Duplicate rows get the same samples.
    """
    return sample_segmentations(
        ensure_min_partitions(docs.select(COLUMNS)), PIECE_MODEL
    ).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage and reading it back."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
