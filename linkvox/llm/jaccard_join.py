"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate: documents with the same shingle set form one equivalence class, which is processed once.
2. Filter: for each size band a set is assigned to (a *visit*), split the set into parts and hash each part
   to a signature. A set with more unique signatures than the differences the threshold allows (its *slack*)
   cannot match. Most sets are pruned here, so their shingles are never shuffled.
3. Generate candidates: any two similar sets share one of their rarest signatures. Sets with such a signature
   are grouped into a *tile*, keyed by the band and the smallest set id, so that near-duplicates are grouped
   once rather than once per signature.
4. Verify: split tiles into blocks of bounded size. Within each block pair, bitmaps give an upper bound on
   each overlap, and the exact intersection is computed for the remaining pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import to_binary_array, lengths_to_offsets, to_list_array
from linkvox.llm.batches import map_slices
from linkvox.llm.documents import DOCUMENT_KEY_FIELD, select_keyed_texts, document_key
from linkvox.llm.shingles import ShingleSets, Visits, find_similar_pairs
from linkvox.operators.components import connected_components
from linkvox.operators.skew import lookup
from linkvox.storage.workspace import (
    store,
    store_measuring,
    materialize_and_clean_shuffle,
)

TILE = ["band", "anchor"]
# Target number of shingles per block. Each set counts as at least SET_WEIGHT shingles.
BLOCK_SHINGLES = 1 << 20
SET_WEIGHT = 1 << 10

_MEMBERS = f"{DOCUMENT_KEY_FIELD}, n_shingles long, digest binary, visits array<struct<visit: long, slack: long>>"


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized state of a join, used to compute either all similar pairs or their connected components.

    `members` has one row per input row and `classes` one per distinct shingle set. `shingles` holds the
    candidate sets, and `seats` holds their tile assignments with each tile's number of `blocks`.
    """

    threshold: Fraction
    members: DataFrame
    classes: DataFrame
    shingles: DataFrame
    seats: DataFrame

    def membership(self) -> DataFrame:
        """Return `(doc_id, n_shingles, class_id)` for each input row.

        `class_id` is the smallest id with the same shingle set, or the row's own id if its set is empty.
        """
        duplicate_classes = self.classes.filter("rows > 1").select(
            "digest", F.col("first.doc_id").alias("class_id")
        )
        joined = lookup(self.members, duplicate_classes, "digest", "left")
        return joined.select(
            "document.doc_id",
            "n_shingles",
            F.coalesce("class_id", "document.doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return `(left_id, right_id, intersection, union)` for every pair of similar classes.

        The output can be large when there are many near-duplicates.
        """
        block_pairs = _replicate_to_block_pairs(
            self.seats.withColumn("block", _assign_block("blocks")),
            open_blocks=F.col("blocks"),
        )
        edges = self._compare(block_pairs).distinct()
        for endpoint in ("src", "dst"):
            doc_ids = self.classes.select(
                F.col("set_id").alias(endpoint),
                F.col("first.doc_id").alias(f"{endpoint}_id"),
            )
            edges = edges.join(doc_ids, endpoint)
        sorted_ids = F.array_sort(F.array("src_id", "dst_id"))
        return edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        )

    def groups(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id, group_size)` for each input row.

        `component_id` is the smallest id in the row's connected component, and `group_size` is its row count.
        """
        return self._grouped("left").select(
            "document.doc_id",
            "n_shingles",
            F.coalesce("keeper.doc_id", "document.doc_id").alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input `docs`, keeping one row with the smallest id per group, even if ids tie."""
        key_col = make_unique_column_name(docs, "document")
        keep_col = make_unique_column_name(docs, "stays")
        is_representative = F.col("document") == F.col("keeper").dropFields("lacks_id")
        keep_flags = (
            self._grouped("inner")
            .groupBy(
                F.col("document").alias(key_col), is_representative.alias(keep_col)
            )
            .count()
        )
        keep_flags, metrics = store_measuring(
            keep_flags.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count"),
            repeated=F.count_if(keep_col),
        )
        keys = self.members.select(F.col("document").alias(key_col))
        flagged = lookup(
            docs.withColumn(key_col, document_key()),
            keep_flags,
            key_col,
            "left",
            skewed_like=keys,
        )
        deduplicated = flagged.filter(F.isnull(keep_col))
        if metrics["repeated"]:
            deduplicated = deduplicated.union(
                flagged.filter(keep_col).dropDuplicates([key_col])
            )
        return deduplicated.drop(key_col, keep_col)

    def _grouped(self, how: str) -> DataFrame:
        """Join `members` with the representative (`keeper`) and `group_size` of each multi-row group."""
        components = self._components().withColumnRenamed("id", "set_id")
        classes = self.classes.join(components, "set_id", "left").filter(
            "rows > 1 or component is not null"
        )
        classes = store(
            classes.select(
                "digest",
                "first",
                "rows",
                F.coalesce("component", "set_id").alias("component"),
            )
        )
        groups = classes.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("rows").alias("group_size")
        )
        groups_by_digest = lookup(classes, groups, "component").select(
            "digest", "keeper", "group_size"
        )
        return lookup(self.members.drop("visits"), groups_by_digest, "digest", how)

    def _components(self) -> DataFrame:
        """Return `(id, component)` for the matched sets, without comparing all block pairs of a large group.

        The first pass compares sets only within each block, splitting multi-block tiles twice with different
        salts. This connects most of a near-duplicate group in linear time. The second pass compares only the
        sets outside a tile's largest component against all others.
        """
        salt = F.explode(F.sequence(F.lit(1), F.least(F.col("blocks"), F.lit(2))))
        block = F.col("division") * F.col("blocks") + _assign_block(
            "blocks", "division"
        )
        self_pair_cols = {
            "block": block,
            "left": block,
            "right": block,
            "component": F.col("set_id"),
        }
        edges = store(
            self._compare(
                self.seats.withColumn("division", salt).withColumns(self_pair_cols)
            )
        )
        components = connected_components(edges)
        multi_block_rows = self.seats.filter("blocks > 1").drop("blocks")
        if multi_block_rows.isEmpty():
            return components

        multi_block_rows = multi_block_rows.join(
            components.withColumnRenamed("id", "set_id"), "set_id", "left"
        )
        multi_block_rows = store(
            multi_block_rows.withColumn("component", F.coalesce("component", "set_id"))
        )
        component_weights = multi_block_rows.groupBy(*TILE, "component").agg(
            F.sum("weight").alias("weight")
        )
        tiles = component_weights.groupBy(TILE).agg(
            F.max(F.struct("weight", "component"))["component"].alias("core"),
            _num_blocks(F.max("weight")).alias("core_blocks"),
            _num_blocks(F.sum("weight") - F.max("weight")).alias("open_blocks"),
        )
        open_blocks = F.col("open_blocks")
        in_largest_component = F.col("component") == F.col("core")
        block_cols = {
            "block": F.when(
                in_largest_component, open_blocks + _assign_block("core_blocks")
            ).otherwise(_assign_block("open_blocks")),
            "blocks": open_blocks + F.col("core_blocks"),
        }
        unresolved = lookup(
            multi_block_rows, tiles.filter(open_blocks > 0), TILE
        ).withColumns(block_cols)
        return connected_components(
            edges.union(
                store(self._compare(_replicate_to_block_pairs(unresolved, open_blocks)))
            )
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Return the edges between similar sets within each block pair.

        If `assignments` has a `component` column, return only enough edges to connect those components.
        """
        threshold = self.threshold

        def compare_block_pair(block_pair: pa.Table) -> pa.Table:
            block_pair = block_pair.take(
                pc.sort_indices(pc.binary_length(block_pair["shingles"]))
            )
            sets = ShingleSets.unpack(block_pair["shingles"].combine_chunks())
            ids = block_pair["set_id"].to_numpy()
            side = (
                ids
                if block_pair["left"][0] == block_pair["right"][0]
                else block_pair["block"].to_numpy()
            )
            component = (
                block_pair["component"].to_numpy()
                if "component" in block_pair.column_names
                else None
            )
            matches = np.array(
                list(find_similar_pairs(sets, threshold, side, component)), np.int64
            )
            src_idx, dst_idx, intersection = matches.reshape(-1, 3).T
            union = sets.sizes[src_idx] + sets.sizes[dst_idx] - intersection
            return pa.table(
                {
                    "src": ids[src_idx],
                    "dst": ids[dst_idx],
                    "intersection": intersection,
                    "union": union,
                }
            )

        block_pairs = assignments.join(self.shingles, "set_id").groupBy(
            *TILE, "left", "right"
        )
        edges = block_pairs.applyInArrow(
            compare_block_pair, "src long, dst long, intersection long, union long"
        )
        return edges.withColumns(
            {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
        )


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hashes. There
    are no false negatives, and the threshold is inclusive. A text with fewer than `width` words is a single
    shingle. A null text or one without words has an empty set and matches nothing. Repeated rows are treated
    like any other duplicates. A null id represents a group only if the group has no other id, and sharing an
    id does not make rows match. Empty input gives empty results, and extra columns are ignored.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle must have a word"
        )
    texts = select_keyed_texts(docs)
    members = store(
        map_slices(
            texts,
            lambda part: _summarise_shingle_sets(part, width, exact_threshold),
            _MEMBERS,
        )
    )
    first_doc = F.min(
        F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document.*")
    )
    classes = members.filter("n_shingles > 0").groupBy("digest", "visits")
    classes = classes.agg(first_doc.alias("first"), F.count("*").alias("rows"))
    classes = store(classes.withColumn("set_id", F.monotonically_increasing_id()))

    def pack_shingles(part: pa.RecordBatch) -> dict:
        return {
            "set_id": part["set_id"],
            "shingles": ShingleSets.of_texts(part["text"], width).pack(),
        }

    signatures = map_slices(
        texts,
        lambda part: _compute_signatures(part, width, exact_threshold),
        "signature long, visit long",
    )
    candidates = lookup(
        texts,
        materialize_and_clean_shuffle(_find_candidate_sets(classes, signatures)),
        "document",
        skewed_like=members,
    )
    shingles = store(
        map_slices(
            candidates, pack_shingles, "set_id long, shingles binary"
        ).dropDuplicates(["set_id"])
    )
    return JaccardJoin(
        exact_threshold,
        members,
        classes,
        shingles,
        _assign_tiles(shingles, exact_threshold),
    )


def _build_sets_and_visits(
    texts: pa.Array, width: int, threshold: Fraction
) -> tuple[ShingleSets, np.ndarray, Visits, np.ndarray]:
    """Return the shingle sets of `texts`, their 128-bit digests, their visits, and a 64-bit id for each visit."""
    sets = ShingleSets.of_texts(texts, width)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets.pack().to_pylist())), np.int64
    )
    visits = Visits.of(sets.sizes, threshold)
    return sets, digests, visits, digests[2 * visits.visitor] ^ visits.band


def _summarise_shingle_sets(
    part: pa.RecordBatch, width: int, threshold: Fraction
) -> dict:
    sets, digests, visits, visit_ids = _build_sets_and_visits(
        part["text"], width, threshold
    )
    visit_structs = pa.StructArray.from_arrays(
        [visit_ids, visits.slack], ["visit", "slack"]
    )
    return {
        "document": part["document"],
        "n_shingles": sets.sizes,
        "digest": to_binary_array(digests, 2 * np.arange(part.num_rows + 1)),
        "visits": to_list_array(
            visit_structs,
            lengths_to_offsets(np.bincount(visits.visitor, minlength=part.num_rows)),
        ),
    }


def _compute_signatures(part: pa.RecordBatch, width: int, threshold: Fraction) -> dict:
    sets, _, visits, visit_ids = _build_sets_and_visits(part["text"], width, threshold)
    return {
        "signature": visits.signatures(sets),
        "visit": np.repeat(visit_ids, visits.parts),
    }


def _find_candidate_sets(classes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return `(document, set_id)` for the classes that share enough signatures in some band to possibly match."""
    signature_stats = signatures.groupBy("signature").agg(
        F.min("visit").alias("visit"), F.max("visit").alias("last")
    )
    unshared_counts = (
        signature_stats.filter("visit = last")
        .groupBy("visit")
        .agg(F.count("*").alias("unshared"))
    )
    visits = classes.select(
        F.col("first").dropFields("lacks_id").alias("document"),
        "set_id",
        F.inline("visits"),
    )
    # If two visit ids collide, their counts are combined and cannot be used for pruning.
    visits = visits.withColumn(
        "is_mixed", F.count("*").over(Window.partitionBy("visit")) > 1
    )
    candidates = visits.join(unshared_counts, "visit", "left").filter(
        "is_mixed or coalesce(unshared, 0) <= slack"
    )
    return candidates.select("document", "set_id").distinct()


def _assign_tiles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the tiles of its `slack + 1` rarest signatures per band.

    Return `(band, anchor, set_id, weight, blocks)` for each assignment.
    """

    def build_signature_rows(part: pa.RecordBatch) -> dict:
        sets = ShingleSets.unpack(part["text"])
        visits = Visits.of(sets.sizes, threshold)
        visit_cols = {
            "set_id": part["set_id"].to_numpy()[visits.visitor],
            "weight": np.maximum(sets.sizes[visits.visitor], SET_WEIGHT),
            "band": visits.band,
            "spare": visits.parts - visits.slack - 1,
        }
        return {"signature": visits.signatures(sets)} | {
            key: np.repeat(visit_cols[key], visits.parts) for key in visit_cols
        }

    schema = "signature long, set_id long, weight long, band int, spare int"
    signatures = map_slices(
        shingles.withColumnRenamed("shingles", "text"), build_signature_rows, schema
    )
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("anchor")
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("holders"), "anchor", "signature"
    )
    ranked = lookup(signatures, signature_stats.filter("holders > 1"), "signature")
    ranked = ranked.withColumn("rank", F.row_number().over(frequency_window))
    assignments = store(
        ranked.filter("rank > spare").select(*TILE, "set_id", "weight").distinct()
    )
    tiles = assignments.groupBy(TILE).agg(
        F.count("*").alias("sets"), _num_blocks(F.sum("weight")).alias("blocks")
    )
    return lookup(assignments, tiles.filter("sets > 1").drop("sets"), TILE)


def _num_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _assign_block(blocks: str, *salt: str) -> Column:
    return F.pmod(F.xxhash64("set_id", *TILE, *salt), blocks)


def _replicate_to_block_pairs(assignments: DataFrame, open_blocks: Column) -> DataFrame:
    """Replicate each row to every block pair `left <= right` that contains its block and has `left < open_blocks`."""
    num_partners = F.when(F.col("block") < open_blocks, F.col("blocks")).otherwise(
        open_blocks
    )
    replicated = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return replicated.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
