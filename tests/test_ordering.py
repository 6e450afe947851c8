import random
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkvox.operators import ordering
from linkvox.operators.ordering import (
    number_sliced_rows,
    sort_into_slices,
    top_rows,
    with_position,
    with_running_share,
)
from linkvox.operators.skew import lookup
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(frame):
    """Return a skewed DataFrame with about 75% of its rows on one hot key."""
    rng = random.Random(0)
    rows = [
        (rng.choice([7, 7, 7, rng.randrange(20)]), rng.random()) for _ in range(600)
    ]
    return frame("key int, value double", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("key_type", ["smallint", "int", "long"])
def test_salted_lookup_matches_plain_join(frame, skewed, as_if_huge, how, key_type):
    lookup_df = frame(
        f"key {key_type}, name string", [(key, f"n{key}") for key in range(5, 30)]
    )
    assert sorted(collect_rows(lookup(skewed, lookup_df, "key", how))) == sorted(
        collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_lookup_broadcasts_small_tables_and_otherwise_salts_hot_keys(
    frame, skewed, many_tasks, request
):
    lookup_df = frame("key int, name string", [(7, "hot")])
    assert "Broadcast" in get_physical_plan(lookup(skewed, lookup_df, "key"))
    request.getfixturevalue("as_if_huge")
    joined_df = lookup(skewed, lookup_df, "key")
    rows_per_partition = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and max(rows_per_partition) < sum(rows_per_partition) / 2
    )


def test_lookup_size_estimate_includes_nested_columns(frame, skewed, monkeypatch):
    monkeypatch.setattr("linkvox.operators.skew.BROADCAST_BYTES", 1_000)
    schema = "key int, notes array<struct<note: string>>"
    assert "Broadcast" in get_physical_plan(
        lookup(skewed, frame(schema, [(7, [{"note": "short"}])]), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed, frame(schema, [(7, [{"note": "long" * 500}])]), "key")
    )


def test_positions_are_consecutive_across_slices(skewed, many_tasks):
    expected = [
        (*row, position)
        for position, row in enumerate(
            sorted(collect_rows(skewed), reverse=True), start=1
        )
    ]
    assert_same_rows(with_position(skewed, [F.desc("key"), F.desc("value")]), expected)


def test_row_numbers_and_running_shares_span_slices_of_large_group(skewed, many_tasks):
    sliced_df = sort_into_slices(skewed, ["key", "value"])
    assert sliced_df.filter("key = 7").select("_slice").distinct().count() > 3
    rows = sorted(
        collect_rows(
            number_sliced_rows(
                with_running_share(sliced_df, "value", ["key"], "share"), ["key"]
            )
        )
    )
    for key in {row[0] for row in rows}:
        _, values, shares, positions = zip(*(row for row in rows if row[0] == key))
        assert positions == tuple(range(1, len(values) + 1))
        assert (
            shares == approx([total / sum(values) for total in accumulate(values)])
            and shares[-1] == 1
        )


def test_top_rows_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_rows(skewed, ["value"], 3, within=["key"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_rows_has_same_schema_for_small_and_large_limits(skewed):
    small_limit_df, large_limit_df = (
        top_rows(skewed.select("value", "key"), ["value"], limit, ["key"])
        for limit in (1_000, 1_001)
    )
    assert (
        small_limit_df.dtypes == large_limit_df.dtypes
        and large_limit_df.sparkSession is skewed.sparkSession
    )
    assert_same_rows(small_limit_df, large_limit_df)


def test_top_rows_applies_large_limit_before_shuffle(spark):
    with patch.object(ordering, "store", wraps=ordering.store) as store_spy:
        top_df = top_rows(
            spark.range(0, 30_000, 1, 3).selectExpr("id", "id % 2 AS key"),
            ["id"],
            2_000,
            within=["key"],
        )
    assert (
        "WindowGroupLimit"
        in get_physical_plan(store_spy.call_args_list[0].args[0]).split("Exchange")[-1]
    )
    assert_same_rows(
        top_df, [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(4_000)]
    )


def test_sort_evaluates_input_once_and_caps_slice_count(spark, many_tasks, monkeypatch):
    monkeypatch.setattr("linkvox.operators.ordering.MAX_SLICES", 3)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(500).mapInArrow(count_rows, "id long")
    sliced_rows = sorted(
        collect_rows(sort_into_slices(df, [F.desc("id")])), key=lambda row: row[2]
    )
    assert [row[0] for row in sliced_rows] == list(range(499, -1, -1))
    assert {row[1] for row in sliced_rows} == {0, 1, 2} and row_counter.value == 500
