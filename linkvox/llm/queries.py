"""Predefined queries that each apply one operator to a full table. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.llm import pii
from linkvox.llm.collocations import mine_collocations
from linkvox.llm.decontamination import find_leaks
from linkvox.llm.exact_dedup import deduplicate_stream, sha256
from linkvox.llm.hashed_features import fit_hasher
from linkvox.llm.html_extraction import extract_main_text
from linkvox.llm.jaccard_join import jaccard_join
from linkvox.llm.language_id import identify_languages, train_language_model
from linkvox.llm.line_dedup import LineIndex
from linkvox.llm.near_dedup import find_near_duplicates
from linkvox.llm.quality import grade_documents, train_quality_model
from linkvox.llm.resampling import (
    resample_documents,
    fit_importance,
    compute_importance_weights,
)
from linkvox.llm.sentence_pieces import sample_segmentations
from linkvox.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_benchmark,
    read_corpus_table,
)
from linkvox.llm.token_counts import count_tokens
from linkvox.session import ensure_min_partitions, default_task_count
from linkvox.sources.tables import read_table, table_path
from linkvox.storage.workspace import new_work_folder
from linkvox.streaming.feeds import replay_table

CONTEXT_TOKENS = 1024
CLEAN_GRADE = 2


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return per-document line counts and a hash of the remaining text."""
    docs = _read_documents(spark, sf_dir)
    index = LineIndex(
        spark,
        new_work_folder(spark, "lines"),
        min_documents=10,
        shards=default_task_count(spark),
    ).insert(docs)
    return index.drop_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256")
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked `held_out` are excluded from training."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _is_held_out())
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document and check that both decode to the original text."""
    sampled = sample_segmentations(_read_documents(spark, sf_dir), PIECE_MODEL)
    return sampled.select(
        "doc_id", "samples", F.array_min("samples.round_trip").alias("round_trip")
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        ensure_min_partitions(read_table(spark, sf_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(_read_documents(spark, sf_dir), width=3, threshold=0.9).groups()


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those exceeding a 1,024-token context window."""
    counts = count_tokens(_read_documents(spark, sf_dir), BYTE_TOKENIZER)
    is_over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", is_over_limit, "n_chunks")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the documents as a stream, deduplicate by text, and map each document to the copy that is kept."""
    stream = replay_table(
        spark, table_path(sf_dir, "documents"), "doc_id long, text string", batches=2
    )
    decisions = deduplicate_stream(stream, new_work_folder(spark, "digests")).catch_up()
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and top-grade probability, training on labels that are not `held_out`.

    Labels map to three grades: 0 for toxic, 1 for non-toxic but low quality, and 2 for clean.
    """
    docs = _read_documents(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, 1 + F.col("quality")
    )
    train_labels = labels.filter(~_is_held_out()).select("doc_id", grade.alias("grade"))
    graded = grade_documents(
        docs, train_quality_model(docs, train_labels), min_grade=CLEAN_GRADE
    )
    return graded.select(
        "doc_id",
        "selected",
        "expected_grade",
        "tail_probability",
        _is_held_out().alias("held_out"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item ids, maximum overlap and maximum cosine."""
    docs_with_leaks = find_leaks(
        _read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.coalesce(F.round(F.array_max("leaks.cosine"), 2), F.lit(0.0)).alias("cosine"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the email, IP, card and phone number spans.

    `scores` holds the confidence of each span, adjusted for the surrounding context words.
    """
    base_kinds = [
        recognizer.kind for recognizer in (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE)
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha256(pii.format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2-5 words that occur at least 100 times.

    `a` is the phrase count, `n` the total word count, and `l` and `r` the counts of both sides of its weakest split.
    """
    collocations = mine_collocations(
        _read_documents(spark, sf_dir), min_count=100, longest=5, per_language=2000
    )
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard threshold of 0.8 on two-word shingles, and flag the documents to keep."""
    groups = find_near_duplicates(
        _read_documents(spark, sf_dir), width=2, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, then draw and rank a 10% sample."""
    docs = _read_documents(spark, sf_dir)
    model = fit_importance(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), fit_hasher(docs, longest=1)
    )
    weighted_docs = compute_importance_weights(docs, model).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return resample_documents(weighted_docs, share=0.1, min_words=20, seed=2024).drop(
        "n_words"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
