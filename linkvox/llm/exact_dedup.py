"""Stateful streaming exact deduplication, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.llm.documents import text_or_empty
from linkvox.llm.locators import LOCATOR, fetch_texts, locator_columns
from linkvox.operators.ordering import latest_per_key
from linkvox.operators.skew import lookup
from linkvox.storage.commits import CommitLog
from linkvox.storage.workspace import write_table
from linkvox.streaming.jobs import StreamJob

_COLLISIONS_SCHEMA = "digest string, file string, row long, variant string"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r ](?:[\t-\r ]++|(?<! ))"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def deduplicate_stream(
    docs: DataFrame, output_dir: str, digest: Callable[[Column], Column] = sha256
) -> StreamJob:
    """Group duplicate texts in a stream of Parquet files, however far apart they arrive.

    Texts are duplicates if they are identical after `normalise_whitespace`; null is treated as empty. For each
    digest, Spark's on-disk state store indefinitely retains the smallest `doc_id`, the row count, and the file
    and row of the first text, but not the text itself. When a digest recurs, both texts are fetched by these
    locators and compared in full, so the source files must stay in place. No other text is shuffled. Hash
    collisions are split into separate groups, so the result is exact for any `digest`.

    The result has one row per input row so far: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, and the
    source `file` and `row`. Exactly one row per group is kept: the one with the smallest id, with nulls last and
    ties broken by file and row. A smaller id that arrives later replaces it. Texts are never truncated, an empty
    stream produces no rows, and other columns are ignored.
    """
    new_docs = docs.select(
        "doc_id",
        digest(normalise_whitespace(text_or_empty())).alias("digest"),
        *locator_columns(docs),
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, so it is stable across replays.
    timestamped = new_docs.withColumn("at", F.current_timestamp())
    first_seen = F.min(F.struct("at", *LOCATOR)).dropFields("at")
    groups = timestamped.groupBy("digest").agg(
        *_group_aggregates(), first_seen.alias("witness")
    )
    changes = new_docs.unionByName(groups, allowMissingColumns=True)
    log = CommitLog(docs.sparkSession, f"{output_dir}/table")

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with log.attempt(batch_id, replayable=True) as attempt:
            stored = write_table(batch, log.path(attempt, "changes"))
            _find_hash_collisions(
                _select_new_documents(stored), _select_group_states(stored), digest
            ).write.parquet(log.path(attempt, "collisions"))

    def read_result() -> DataFrame:
        batch_ids = list(log.commits())
        stored = log.read(changes.schema.toDDL(), "changes", batch_ids)
        return _build_dedup_decisions(
            _select_new_documents(stored),
            _select_group_states(stored),
            log.read(_COLLISIONS_SCHEMA, "collisions", batch_ids),
        )

    return StreamJob(changes, output_dir, commit_batch, read_result)


def _group_aggregates() -> list[Column]:
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *LOCATOR)
    )
    return [canonical_row.alias("keeper"), F.count("*").alias("group_size")]


def _select_new_documents(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnull("group_size")).select("doc_id", "digest", *LOCATOR)


def _select_group_states(changes: DataFrame) -> DataFrame:
    """Select the states of digests seen more than once. Singletons need no collision check and are always kept."""
    return changes.filter("group_size > 1").select(
        "digest", "keeper", "group_size", "witness"
    )


def _find_hash_collisions(
    new_docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return new documents whose text differs from their digest's first text (`witness`), with their text as `variant`."""
    candidates = lookup(new_docs, groups.select("digest"), "digest").select(
        *LOCATOR, F.lit(False).alias("is_marked")
    )
    texts = fetch_texts(candidates.union(groups.select("witness.*", F.lit(True))))
    texts = texts.withColumn("digest", digest(normalise_whitespace(F.col("text"))))
    first_texts = texts.filter("is_marked").select(
        "digest", F.col("text").alias("first")
    )
    pairs = lookup(
        texts.filter("not is_marked"), first_texts, "digest", skewed_like=new_docs
    )
    text, first_text = F.col("text"), F.col("first")
    collisions = pairs.filter(
        (text != first_text)
        & (normalise_whitespace(text) != normalise_whitespace(first_text))
    )
    return collisions.select(
        "digest",
        *LOCATOR,
        F.concat(F.lit("="), normalise_whitespace(text)).alias("variant"),
    )


def _build_dedup_decisions(
    docs: DataFrame, states: DataFrame, collisions: DataFrame
) -> DataFrame:
    groups = latest_per_key(states.drop("witness"), ["digest"], ["group_size"])
    keys = ["digest"]
    if not collisions.isEmpty():
        keys = ["digest", "variant"]
        colliding_digests = collisions.select("digest").distinct()
        docs = docs.join(collisions, ["digest", *LOCATOR], "left").fillna(
            {"variant": ""}
        )
        variant_groups = (
            lookup(docs, colliding_digests, "digest")
            .groupBy(keys)
            .agg(*_group_aggregates())
        )
        groups = (
            groups.join(colliding_digests, "digest", "left_anti")
            .withColumn("variant", F.lit(""))
            .unionByName(variant_groups)
        )

    is_singleton = F.isnull("group_size")
    return lookup(docs, groups, keys, "left").select(
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_singleton | F.expr("keeper.file = file and keeper.row = row")).alias(
            "kept"
        ),
        "digest",
        *LOCATOR,
    )
