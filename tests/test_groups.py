"""Tests that groups too large for one task are split across tasks without changing the results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.operators.groups import (
    GroupSizeSplit,
    SegmentedGroups,
    apply_over_groups,
    join_group_stats,
)
from tapemill.operators.keyed import (
    anti_join_null_safe,
    get_latest_by_key,
    top_n_per_group,
    upsert,
    assign_surrogate_ids,
)
from tapemill.operators.ticks import compute_tick_ema
from tests.builders import collect_as_dict, max_partition_fraction, rows, table

SCHEMA = {"key": "string", "at": "int", "value": "int"}


@pytest.fixture
def records():
    rng = random.Random(3)
    group_sizes = {"hot": 400, "warm": 70, "cold": 5, "": 1}
    return [
        (key, at, rng.choice([None] * 30 + [1, 2, 3]))
        for key, size in group_sizes.items()
        for at in rng.sample(range(10_000), size)
    ]


def test_skewed_group_is_split_into_balanced_ordered_segments(
    spark, records, tiny_segments
):
    small_groups, large_groups = GroupSizeSplit.split(
        table(spark, SCHEMA, records), ["key"]
    )
    assert rows(small_groups.select("key").distinct()) == [("",), ("cold",)]
    groups = SegmentedGroups.of(large_groups, ["key"], ["at"])
    segments = [
        segment
        for key, _, segment in rows(groups.rows, "key", "at", "_segment")
        if key == "hot"
    ]
    assert segments == sorted(segments)
    assert max(Counter(segments).values()) <= 40


def test_small_groups_are_not_split(spark, records):
    df = table(spark, SCHEMA, records)
    assert GroupSizeSplit.split(df, ["key"]) == (df, None)


def test_running_sums_totals_and_forward_fill_span_segments(
    spark, records, tiny_segments
):
    def transform(groups):
        return (
            groups.running_sums(row_no=F.lit(1), so_far="at")
            .totals(F.max, latest="at")
            .carry_forward("value")
        )

    expected = []
    for key, at, _ in records:
        window_rows = sorted((a, v) for k, a, v in records if k == key and a <= at)
        filled_value = next(
            (value for _, value in reversed(window_rows) if value is not None), None
        )
        latest = max(a for k, a, _ in records if k == key)
        expected.append(
            (
                key,
                at,
                filled_value,
                len(window_rows),
                sum(a for a, _ in window_rows),
                latest,
            )
        )
    assert rows(
        apply_over_groups(table(spark, SCHEMA, records), ["key"], ["at"], transform)
    ) == sorted(expected)


@pytest.mark.parametrize("tickers", [1, 200])
def test_tick_ema_scales_out_across_partitions(
    spark, tiny_segments, tiny_tasks, tickers
):
    ticks = spark.range(40_000).selectExpr(
        "id AS tick_id",
        f"string(id % {tickers}) AS ticker",
        "timestamp_seconds(id) AS ts",
        "double(id % 7) AS price",
    )
    ema_df = compute_tick_ema(ticks, period=2)
    expected = {}
    for tick_id in range(40_000):
        expected[tick_id] = (
            expected.get(tick_id - tickers, tick_id % 7) + 2 * (tick_id % 7)
        ) / 3
    assert max_partition_fraction(ema_df) < 0.25
    assert collect_as_dict(ema_df, "tick_id", "ema_2") == pytest.approx(expected)


@pytest.mark.parametrize("max_broadcast", [2, 100])
def test_group_stats_join_to_every_row_regardless_of_broadcast_limit(
    spark, records, max_broadcast
):
    df = table(spark, SCHEMA, records)
    joined_df = join_group_stats(
        df, df.groupBy("key").count(), ["key"], "count", max_broadcast
    )
    group_sizes = Counter(key for key, _, _ in records)
    assert rows(joined_df, "key", "at", "count") == sorted(
        (key, at, group_sizes[key]) for key, at, _ in records
    )


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(3_000).selectExpr("id", "id < 2 AS key")
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], limit)
    assert collect_as_dict(top_df, "id", "row_no") == {0: 2, 1: 1} | {
        3_000 - rank: rank for rank in range(1, limit + 1)
    }


def test_get_latest_by_key_preserves_nulls_in_latest_record(spark):
    versions = table(
        spark, SCHEMA, [("a", 1, 5), ("a", 2, None), ("a", 2, None), ("A", 1, 7)]
    )
    assert rows(get_latest_by_key(versions, ["key"], "at")) == [
        ("A", 1, 7),
        ("a", 2, None),
    ]


def test_upsert_overwrites_matched_rows_and_preserves_selected_columns(spark):
    existing_df = table(spark, SCHEMA, [("kept", 1, 1), ("both", None, 1)])
    incoming_df = table(spark, SCHEMA, [("both", 2, None), ("new", 2, 2)])
    assert rows(upsert(existing_df, incoming_df, ["key"], keep=["at"])) == [
        ("both", None, None),
        ("kept", 1, 1),
        ("new", 2, 2),
    ]


def test_null_safe_anti_join_matches_null_keys(spark):
    existing_df = table(spark, SCHEMA, [("a", None, 0)])
    incoming_df = table(spark, SCHEMA, [("a", None, 1), ("a", 0, 2)])
    assert rows(anti_join_null_safe(incoming_df, existing_df, ["key", "at"])) == [
        ("a", 0, 2)
    ]


@pytest.mark.parametrize("taken", [[], [5, 9_000], [-3, 2**63 - 2_000]])
def test_surrogate_ids_avoid_collisions_and_are_independent_of_partitioning(
    spark, taken
):
    existing_df = table(spark, {"entry": "bigint"}, [(entry,) for entry in taken])
    input_dfs = (
        spark.range(9_000, numPartitions=num_partitions) for num_partitions in (1, 5)
    )
    single_partition_ids, multi_partition_ids = (
        collect_as_dict(
            assign_surrogate_ids(df, ["id"], existing_df, "entry"), "id", "entry"
        )
        for df in input_dfs
    )
    assert single_partition_ids == multi_partition_ids
    assert len({*single_partition_ids.values(), *taken} - {None}) == 9_000 + len(taken)
