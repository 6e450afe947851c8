"""Near-duplicate document detection with b-bit MinHash.

1. Documents with identical shingle sets are collapsed into one distinct set, which has a signature and an LSH
   bucket in each band. Sets that share a bucket are candidates; the rest need no comparison.
2. A set's popularity is the total size of its shared buckets, and a bucket's most popular set is its *hub*. Each set
   is first compared only with its most popular hub, which connects most of a near-duplicate group in linear time.
3. Buckets that still span several components are compared pairwise, using signatures only.
4. The few sets with a candidate match from step 3 are verified by exact Jaccard similarity.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import to_binary_array, to_list_array
from linkvox.llm.batches import broadcast, map_slices
from linkvox.llm.bloom import BloomFilter
from linkvox.llm.documents import DOCUMENT_KEY_FIELD, select_keyed_texts, document_key
from linkvox.llm.minhash import MinHasher
from linkvox.llm.minhash_teams import verify_candidate_links, find_candidate_members
from linkvox.llm.shingles import ShingleSets
from linkvox.operators.components import connected_components
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import (
    store,
    store_measuring,
    materialize_and_clean_shuffle,
)

_SKETCH_SCHEMA = f"{DOCUMENT_KEY_FIELD}, digest binary, n_shingles long, signature binary, buckets array<long>"


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    hasher: MinHasher | None = None,
) -> DataFrame:
    """Return `(document, doc_id, n_shingles, component_id, group_size, kept)` per row; `document` is its `document_key`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    Every link is verified on the full sets, and `hasher` (by default `tuned` to the threshold) bounds the false
    negative rate. Bucket sizes are not capped. `component_id` is the smallest id in the connected component, and
    rows with that id are marked `kept`.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and are never truncated. A text of fewer than `width`
    words is a single shingle. Null texts and texts without words are never linked. The threshold is inclusive.
    Duplicate rows belong to the same group and get the same result. A null id is a group's smallest only if the
    group has no other id. Empty input gives empty output, and other columns are ignored.
    """
    if width < 1:
        raise ValueError("a shingle must have a word")
    texts, hasher = select_keyed_texts(docs), hasher or MinHasher.tuned(threshold)
    sketches = store(
        map_slices(
            texts, lambda batch: _compute_sketches(batch, width, hasher), _SKETCH_SCHEMA
        )
    )
    distinct_sets = _group_identical_sets(sketches)
    bucket_members = _find_shared_buckets(distinct_sets)
    shingles = _recompute_shingle_sets(
        texts,
        distinct_sets.join(bucket_members.select("set_id").distinct(), "set_id"),
        width,
    )
    components = _components(
        bucket_members, shingles, hasher, Fraction(threshold).limit_denominator(10**6)
    )

    duplicate_sets = distinct_sets.join(components, "set_id", "left").filter(
        "rows > 1 or component is not null"
    )
    duplicate_sets = store(
        duplicate_sets.select(
            "digest",
            "first_id",
            "rows",
            F.coalesce("component", "set_id").alias("component"),
        )
    )
    group_stats = duplicate_sets.groupBy("component").agg(
        F.min("first_id").alias("least_id"), F.sum("rows").alias("group_size")
    )
    stats_by_digest = lookup(duplicate_sets, group_stats, "component").select(
        "digest", "least_id", "group_size"
    )
    component_id = F.coalesce("least_id", "document.doc_id")
    return lookup(
        sketches.select("document", "digest", "n_shingles"),
        stats_by_digest,
        "digest",
        "left",
    ).select(
        "document",
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `find_near_duplicates` marked as not `kept`, preserving all columns."""
    key_col = make_unique_column_name(docs, "document")
    keep_flags = dedup_results.select(F.col("document").alias(key_col), "kept")
    duplicate_keys = keep_flags.filter("not kept").select(key_col).distinct()
    return lookup(
        docs.withColumn(key_col, document_key()),
        duplicate_keys,
        key_col,
        "left_anti",
        skewed_like=keep_flags,
    ).drop(key_col)


def _compute_sketches(batch: pa.RecordBatch, width: int, hasher: MinHasher) -> dict:
    sets = ShingleSets.of_texts(batch["text"], width)
    row_offsets = np.arange(batch.num_rows + 1)
    signatures, buckets = hasher.sketch(sets)
    return {
        "document": batch["document"],
        "digest": list(map(xxhash.xxh3_128_digest, sets.pack().to_pylist())),
        "n_shingles": sets.sizes,
        "signature": to_binary_array(
            signatures.ravel(), row_offsets * signatures.shape[1]
        ),
        "buckets": to_list_array(buckets.ravel(), row_offsets * hasher.bands),
    }


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with its sketch, `set_id`, count (`rows`), smallest id (`first_id`) and one `document`."""
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature", "buckets"
    )
    distinct_sets = distinct_sets.agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("first_id"),
        F.count("*").alias("rows"),
    )
    return materialize_and_clean_shuffle(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return `(bucket, set_id, n_shingles, hub)` for buckets with multiple sets. `hub` structs sort by popularity."""
    members = distinct_sets.select(
        F.explode("buckets").alias("bucket"), "set_id", "n_shingles"
    )
    members = lookup(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    members = materialize_and_clean_shuffle(
        members.withColumn(
            "popularity", F.sum("count").over(Window.partitionBy("set_id"))
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("popularity", "set_id", "n_shingles")).alias("hub")
    )
    return store(lookup(members.drop("count", "popularity"), hubs, "bucket"))


def _recompute_shingle_sets(
    texts: DataFrame, candidate_sets: DataFrame, width: int
) -> DataFrame:
    """Return `(set_id, signature, shingles)` for `candidate_sets`, recomputing the shingles from their texts.

    A Bloom filter drops nearly all other texts during the scan, so that only the candidate sets are shuffled.
    """

    def get_text_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return batch["document"].field("text_hash").to_numpy().view(np.uint64)

    def pack_shingles(batch: pa.RecordBatch) -> dict:
        hits = batch.filter(broadcast_filter.value.holds(get_text_hashes(batch)))
        return {
            "document": hits["document"],
            "shingles": ShingleSets.of_texts(hits["text"], width).pack(),
        }

    candidate_sets, metrics = store_measuring(
        candidate_sets.select("document", "set_id", "signature"), rows=F.count("*")
    )
    bloom_filter = BloomFilter.empty(metrics["rows"]).including(
        candidate_sets.select("document"), partial(map, get_text_hashes)
    )
    broadcast_filter = broadcast(texts.sparkSession, bloom_filter)
    packed = map_slices(
        texts, pack_shingles, f"{DOCUMENT_KEY_FIELD}, shingles binary"
    ).dropDuplicates(["document"])
    return materialize_and_clean_shuffle(
        packed.join(candidate_sets.hint("merge"), "document").drop("document")
    )


def _components(
    bucket_members: DataFrame,
    shingles: DataFrame,
    hasher: MinHasher,
    threshold: Fraction,
) -> DataFrame:
    """Return `(set_id, component)` for each set with at least one verified link."""
    links = materialize_and_clean_shuffle(
        verify_candidate_links(
            store(_build_hub_groups(bucket_members)), shingles, hasher, threshold
        )
    )
    components = connected_components(links).toDF("set_id", "component")

    labeled_sets = shingles.select("set_id", "signature").join(
        components, "set_id", "left"
    )
    component = F.coalesce("component", "set_id")
    member_columns = {
        "team": F.col("bucket"),
        "hub": F.col("hub.set_id"),
        "component": component,
        "party": component,
    }
    candidates = find_candidate_members(
        store(bucket_members.join(labeled_sets, "set_id").withColumns(member_columns)),
        hasher,
    )
    candidate_groups, metrics = store_measuring(
        candidates.distinct().withColumnRenamed("hub", "team"), rows=F.count("*")
    )
    if not metrics["rows"]:
        return components
    extra_links = verify_candidate_links(
        candidate_groups.withColumn("party", F.col("component")),
        shingles,
        hasher,
        threshold,
    )
    return connected_components(
        links.union(materialize_and_clean_shuffle(extra_links))
    ).toDF("set_id", "component")


def _build_hub_groups(bucket_members: DataFrame) -> DataFrame:
    """Group each set with its most popular hub. The hub forms one subgroup (`party`) and its assigned sets the other."""
    hub_assignments = (
        bucket_members.filter("hub.set_id != set_id")
        .groupBy("set_id", "n_shingles")
        .agg(F.max("hub").alias("hub"))
    )
    set_and_hub = F.array(
        F.struct("set_id", "n_shingles"), F.col("hub").dropFields("popularity")
    )
    members = hub_assignments.select(
        F.col("hub.set_id").alias("team"), F.inline(set_and_hub)
    ).distinct()
    return members.withColumns(
        {"component": F.col("set_id"), "party": F.col("set_id") == F.col("team")}
    )
