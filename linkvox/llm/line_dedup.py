"""Line-level deduplication across documents, backed by an index that supports incremental inserts and deletes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_starts,
)
from linkvox.llm.batches import broadcast, map_slices, with_computed_columns
from linkvox.llm.cuckoo import CuckooFilter
from linkvox.llm.documents import (
    DOCUMENT_KEY_FIELD,
    select_keyed_texts,
    document_key,
    text_or_empty,
)
from linkvox.operators import skew
from linkvox.session import default_task_count
from linkvox.storage.commits import CommitLog
from linkvox.storage.files import list_names, create_marker
from linkvox.storage.workspace import write_table

# A line key is stored as the two halves of its 128-bit hash. `high` selects the shard, `low` is the filter key.
KEY_COLUMNS = ["high", "low"]
KEY_BYTES = 16
_ENTRIES_SCHEMA = f"{DOCUMENT_KEY_FIELD}, keys array<struct<high: long, low: long>>"
_LINES_SCHEMA = f"{DOCUMENT_KEY_FIELD}, line int, high long, low long"
_COUNTS_SCHEMA = "high long, low long, documents long"
_FILTERS_SCHEMA = "shard int, cuckoo binary"


@dataclass(frozen=True)
class LineIndex:
    """Tracks which lines appear in at least `min_documents` indexed documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; a line with an empty key is never counted or dropped. A document is identified by its id
    and text, so duplicate rows count as one document, and a null id is treated like any other id.

    Each update is one atomic commit of four tables under `folder`:

    - `entries`: the keys of each inserted or deleted document, so that a delete needs only its id;
    - `counts`: the exact change in document count for each key;
    - `frequent`: the exact document count for every key that has reached `min_documents`;
    - `filters`: a cuckoo filter of the frequent keys per shard, which lets nearly all other lines skip the join.

    Choose `shards` so that each shard has at most a few million frequent keys.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 10
    shards: int = 64

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.shards < 1:
            raise ValueError("min_documents and shards must be positive")
        settings = f"min_documents={self.min_documents},shards={self.shards}"
        stored_settings = list_names(self.spark, f"{self.folder}/_settings")
        if not stored_settings:
            create_marker(self.spark, f"{self.folder}/_settings/{settings}")
        elif stored_settings != [settings]:
            raise ValueError(
                f"the index in {self.folder} was built with {stored_settings[0]}"
            )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the counts, skipping documents that are already indexed."""
        entries = map_slices(
            select_keyed_texts(docs), _collect_distinct_keys, _ENTRIES_SCHEMA
        ).dropDuplicates(["document"])
        return self._commit(entries.join(self._held(), "document", "left_anti"), sign=1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove all documents with a `doc_id` in `docs` from the index. Unknown ids are ignored."""
        ids = docs.select(F.col("doc_id").alias("leaving")).distinct()
        to_delete = self._held().join(
            ids, F.col("document.doc_id").eqNullSafe(F.col("leaving")), "left_semi"
        )
        entries = (
            self._entries()
            .drop("sign")
            .join(to_delete, "document", "left_semi")
            .dropDuplicates(["document"])
        )
        return self._commit(entries, sign=-1)

    def frequent_keys(self) -> DataFrame:
        """Return `(high, low, documents)` for each key whose lines are dropped."""
        return self._latest(_COUNTS_SCHEMA, "frequent")

    def filters(self) -> DataFrame:
        """Return `(shard, cuckoo)` for each shard that has frequent keys."""
        return self._latest(_FILTERS_SCHEMA, "filters")

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

        A null or empty text counts as one empty line. It becomes an empty string, as does a text whose lines
        are all dropped. `docs` need not be in the index. The `min_documents` threshold is inclusive, and texts
        are never truncated. Duplicate rows are preserved, empty input gives empty output, and other columns
        pass through unless they are named `n_lines` or `n_dropped`.
        """
        dropped_col = make_unique_column_name(docs, "dropped")
        can_broadcast = self.frequent_keys().count() * KEY_BYTES <= skew.BROADCAST_BYTES
        marked = (
            self._marked_in_place(docs, dropped_col)
            if can_broadcast
            else self._marked_by_join(docs, dropped_col)
        )
        lines = F.split(text_or_empty(), "\n")
        dropped_indices = F.coalesce(dropped_col, F.array())
        output_columns = {
            "text": F.when(F.col(dropped_col).isNull(), text_or_empty()).otherwise(
                _remove_lines(lines, F.col(dropped_col))
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.size(dropped_indices).cast("long"),
        }
        return marked.withColumns(output_columns).drop(dropped_col)

    def _marked_in_place(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each text's frequent line numbers (null if none) in one pass by broadcasting the filters and exact keys."""
        keys = self.frequent_keys().select(KEY_COLUMNS).toArrow()
        shards = self.shards
        broadcast_index = broadcast(
            self.spark,
            (self._loaded_filters(), np.sort(_pack_keys(keys["high"], keys["low"]))),
        )

        def mark_frequent_lines(part: pa.RecordBatch) -> dict:
            (filters, frequent), (rows, line_numbers, hashes) = (
                broadcast_index.value,
                _hash_lines(part["text"]),
            )
            hits = _probe_all(
                {"row": rows, "line": line_numbers, **dict(zip(KEY_COLUMNS, hashes.T))},
                filters,
                shards,
            )
            candidates = _pack_keys(hits["high"], hits["low"])
            is_frequent = (
                frequent.take(np.searchsorted(frequent, candidates), mode="clip")
                == candidates
            )
            counts = np.bincount(hits["row"][is_frequent], minlength=part.num_rows)
            return {
                output_col: pc.if_else(
                    counts > 0,
                    to_list_array(
                        hits["line"][is_frequent], lengths_to_offsets(counts)
                    ),
                    None,
                )
            }

        return with_computed_columns(
            docs, lambda: mark_frequent_lines, f"{output_col} array<int>"
        )

    def _marked_by_join(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Like `_marked_in_place`, for any number of frequent keys: verify filter hits with a join, then join back."""
        key_col = make_unique_column_name(docs, "document")
        line_numbers = F.sort_array(F.collect_set("line"))
        confirmed = skew.lookup(
            self._suspects(select_keyed_texts(docs)),
            self.frequent_keys().select(KEY_COLUMNS),
            KEY_COLUMNS,
        )
        lines_by_doc = confirmed.groupBy(F.col("document").alias(key_col)).agg(
            line_numbers.alias(output_col)
        )
        return skew.lookup(
            docs.withColumn(key_col, document_key()), lines_by_doc, key_col, "left"
        ).drop(key_col)

    def _loaded_filters(self) -> dict[int, CuckooFilter]:
        return {
            shard: CuckooFilter.from_bytes(cuckoo)
            for shard, cuckoo in self.filters().collect()
        }

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _latest(self, schema: str, table: str) -> DataFrame:
        return self._log.read(schema, table, numbers=list(self._log.commits())[-1:])

    def _entries(self) -> DataFrame:
        return self._log.read(f"{_ENTRIES_SCHEMA}, sign int", "entries")

    def _held(self) -> DataFrame:
        return (
            self._entries()
            .groupBy("document")
            .agg(F.sum("sign").alias("held"))
            .filter("held > 0")
            .drop("held")
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shards)).cast("int")

    def _commit(self, entries: DataFrame, sign: int) -> "LineIndex":
        log = self._log
        old_frequent = self.frequent_keys()
        with log.attempt(log.last_number() + 1) as attempt_name:
            entries = write_table(
                entries.withColumn("sign", F.lit(sign)),
                log.path(attempt_name, "entries"),
            )
            deltas = (
                entries.select(F.inline("keys"), "sign")
                .groupBy(KEY_COLUMNS)
                .agg(F.sum("sign").alias("documents"))
            )
            totals = deltas = write_table(deltas, log.path(attempt_name, "counts"))
            if log.commits():
                prior_deltas = log.read(_COUNTS_SCHEMA, "counts").join(
                    deltas, KEY_COLUMNS, "left_semi"
                )
                totals = (
                    prior_deltas.union(deltas)
                    .groupBy(KEY_COLUMNS)
                    .agg(F.sum("documents").alias("documents"))
                )
            new_frequent = old_frequent.join(deltas, KEY_COLUMNS, "left_anti").union(
                totals.filter(F.col("documents") >= self.min_documents)
            )
            new_frequent = write_table(new_frequent, log.path(attempt_name, "frequent"))

            changes = old_frequent.withColumn("move", F.lit(-1)).union(
                new_frequent.withColumn("move", F.lit(1))
            )
            changes = (
                changes.groupBy(KEY_COLUMNS)
                .agg(F.sum("move").alias("move"))
                .withColumn("shard", self._shard())
            )
            cogrouped = changes.groupBy("shard").cogroup(
                self.filters().groupBy("shard")
            )
            cogrouped.applyInArrow(_update_filter, _FILTERS_SCHEMA).write.parquet(
                log.path(attempt_name, "filters")
            )
        return self

    def _suspects(self, keyed_texts: DataFrame) -> DataFrame:
        """Return the lines that hit a cuckoo filter. Broadcast the filters if small, else shuffle lines by shard."""
        filters, shards = self.filters(), self.shards
        if (
            filters.agg(F.sum(F.octet_length("cuckoo"))).first()[0] or 0
        ) <= skew.BROADCAST_BYTES:
            broadcast_filters = broadcast(self.spark, self._loaded_filters())
            return map_slices(
                keyed_texts,
                lambda part: _probe_all(
                    _explode_line_keys(part), broadcast_filters.value, shards
                ),
                _LINES_SCHEMA,
            )

        # A single line may appear in a third of all documents, so salt each shard to spread the skew across tasks.
        n_salts = max(8, default_task_count(self.spark) // shards)
        lines = map_slices(keyed_texts, _explode_line_keys, _LINES_SCHEMA).withColumns(
            {
                "shard": self._shard(),
                "salt": F.pmod(F.hash("document", "line"), F.lit(n_salts)),
            }
        )
        salted_filters = filters.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        partitioned = lines.unionByName(
            salted_filters, allowMissingColumns=True
        ).repartition("shard", "salt")
        return partitioned.sortWithinPartitions("shard", F.isnull("cuckoo")).mapInArrow(
            _probe_sorted, _LINES_SCHEMA
        )


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and `(high, low)` hash of each line with a non-empty key."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
        pa.large_binary()
    )
    non_empty = np.flatnonzero(pc.binary_length(keys).to_numpy())
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(non_empty).to_pylist()))
    rows = lines.value_parent_indices().to_numpy()
    line_numbers = concat_ranges(0, lines.value_lengths().to_numpy())
    return (
        rows[non_empty],
        line_numbers[non_empty],
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


def _pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.column_stack([high, low]).view(f"S{KEY_BYTES}")[:, 0]


def _explode_line_keys(part: pa.RecordBatch) -> dict:
    rows, line_numbers, keys = _hash_lines(part["text"])
    return {
        "document": part["document"].take(rows),
        "line": line_numbers,
        "high": keys[:, 0],
        "low": keys[:, 1],
    }


def _collect_distinct_keys(part: pa.RecordBatch) -> dict:
    rows, _, keys = _hash_lines(part["text"])
    rows, high, low = np.unique(np.column_stack([rows, keys]), axis=0).T
    offsets = lengths_to_offsets(np.bincount(rows, minlength=part.num_rows))
    return {
        "document": part["document"],
        "keys": to_list_array(
            pa.StructArray.from_arrays([high, low], KEY_COLUMNS), offsets
        ),
    }


def _update_filter(moves: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter with the keys that crossed the threshold. If it is full, rebuild it from the exact keys."""
    keys = moves["low"].to_numpy().view(np.uint64)
    deltas = moves["move"].to_numpy()
    if not (deltas >= 0).any():
        return stored.slice(0, 0)
    cuckoo = (
        CuckooFilter.from_bytes(stored["cuckoo"][0].as_py())
        if stored.num_rows
        else CuckooFilter.holding(keys[:0])
    )
    cuckoo.delete(keys[deltas < 0])
    if not cuckoo.insert(keys[deltas > 0]):
        cuckoo = CuckooFilter.holding(keys[deltas >= 0])
    return pa.table({"shard": moves["shard"][:1], "cuckoo": [cuckoo.to_bytes()]})


def _probe_all(lines: dict, filters: dict[int, CuckooFilter], shards: int) -> dict:
    shard_ids = lines["high"] % shards
    keys = lines["low"].view(np.uint64)
    order = np.argsort(shard_ids)
    is_hit = np.zeros(len(shard_ids), bool)
    for shard_rows in np.split(order, find_run_starts(shard_ids[order]))[1:]:
        if cuckoo := filters.get(shard_ids[shard_rows[0]]):
            is_hit[shard_rows] = cuckoo.contains(keys[shard_rows])
    return {name: column.take(np.flatnonzero(is_hit)) for name, column in lines.items()}


def _probe_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that hit their shard's filter. Input must be sorted by shard, with any filter row first."""
    loaded_filters = {}
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise([*find_run_starts(shard_ids), batch.num_rows]):
            shard_batch = batch.slice(start, stop - start)
            if shard_batch["cuckoo"][0].is_valid:
                loaded_filters = {
                    shard_ids[start]: CuckooFilter.from_bytes(
                        shard_batch["cuckoo"][0].as_py()
                    )
                }
            if cuckoo := loaded_filters.get(shard_ids[start]):
                lines = shard_batch.filter(shard_batch["cuckoo"].is_null()).select(
                    ["document", "line", *KEY_COLUMNS]
                )
                yield lines.filter(
                    cuckoo.contains(lines["low"].to_numpy().view(np.uint64))
                )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    """Rebuild the text from `lines`, omitting those at `dropped_indices`, which must be sorted."""

    def slice_remaining_lines(all_lines: Column) -> Column:
        prev_dropped = F.concat(F.array(F.lit(-1)), dropped_indices)
        stops = F.concat(dropped_indices, F.array(F.size(all_lines)))
        return F.flatten(
            F.zip_with(
                prev_dropped,
                stops,
                lambda prev, stop: F.slice(all_lines, prev + 2, stop - prev - 1),
            )
        )

    # Bind `lines` to a lambda argument so that the text is split only once.
    return F.array_join(F.transform(F.array(lines), slice_remaining_lines)[0], "\n")
