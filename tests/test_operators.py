"""Tests comparing DataFrame operators with plain Python on skewed input with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    floor,
    lit,
    spark_partition_id,
)

from tallyward.operators import groups, joins, ordering, sequences, sketches
from tallyward.operators.components import connected_components
from tallyward.operators.similarity import fuzzy_match_names
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def key_of(number):
    return "hot" if number % 2 else None if number % 3 == 0 else str(number % 500)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a sixth have a null key."""
    return spark.createDataFrame(
        [(n, key_of(n)) for n in range(9000)], "id bigint, key string"
    )


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_group_aggregate_join_is_correct_and_avoids_partition_skew(skewed, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    sizes = skewed.groupBy("key").count()
    joined = joins.join_group_aggregates(
        skewed, sizes, ["key"], size="count", spread_by=["id"]
    )
    expected = Counter(map(key_of, range(9000)))
    assert_same_rows(joined, [(n, key_of(n), expected[key_of(n)]) for n in range(9000)])
    assert largest_partition_fraction(joined.filter("count > 0")) < 0.3


def test_hot_groups_beyond_broadcast_limit_are_still_joined(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_GROUPS", 1)
    sizes = skewed.groupBy("key").count()
    joined = joins.join_group_aggregates(
        skewed, sizes, ["key"], size="count", spread_by=["id"]
    )
    assert_same_rows(joined.filter("key IS NULL").select("count"), [(1500,)] * 1500)


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_THRESHOLD_BYTES])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed, configure, limit
):
    configure(NO_AUTOMATIC_BROADCAST)
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("2", 3)], "key string, value int"
    )
    joined = joins.join_lookup(
        skewed, lookup, ["key"], "left", spread_by=["id"], broadcast_bytes=limit
    )
    assert ("Broadcast" in get_executed_plan(joined)) == (limit > 0)
    assert_same_rows(joined, collect_tuples(skewed.join(lookup, "key", "left")))
    assert largest_partition_fraction(joined) < 0.45


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_THRESHOLD_BYTES])
def test_semi_join_is_null_safe_and_does_not_duplicate_rows(
    spark, skewed, configure, limit
):
    configure(NO_AUTOMATIC_BROADCAST)
    keys = ["hot", "hot", None, "2", "absent"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    matched = joins.semi_join_keys(
        skewed, keys_df, spread_by=["id"], broadcast_bytes=limit
    )
    assert_same_rows(
        matched, [(n, key_of(n)) for n in range(9000) if key_of(n) in keys]
    )
    assert largest_partition_fraction(matched) < 0.4


def test_full_outer_join_and_union_by_name(spark):
    tables = {
        key: spark.range(n, n + 2).withColumn(key, lit(n))
        for n, key in enumerate("abc")
    }
    assert_same_rows(
        joins.full_outer_join_all(list(tables.values()), ["id"]),
        [(0, 0, None, None), (1, 0, 1, None), (2, None, 1, 2), (3, None, None, 2)],
    )
    unioned = joins.union_sources(tables, "source").filter("id = 1")
    assert_same_rows(unioned, [("a", 1, 0, None, None), ("b", 1, None, 1, None)])


@pytest.mark.parametrize("count", [3, 2000])
def test_top_rows_per_group(skewed, count):
    ids_by_key = defaultdict(list)
    for number in reversed(range(9000)):
        ids_by_key[key_of(number)].append(number)
    assert_same_rows(
        groups.top_per_group(skewed, ["key"], [desc("id")], count, "place"),
        [
            (n, key, rank)
            for key, ids in ids_by_key.items()
            for rank, n in enumerate(ids[:count], 1)
        ],
    )


def test_row_numbers_are_consecutive_across_slices(skewed):
    order = [desc_nulls_last("key"), desc("id")]
    ranked = sorted(((key_of(n) or "", n) for n in range(9000)), reverse=True)
    assert (
        ordering.sort_into_slices(skewed, order)
        .select(ordering.SLICE_ID_COLUMN)
        .distinct()
        .count()
        == 4
    )
    assert_same_rows(
        ordering.number_rows(skewed, order),
        [(n, key or None, row_number) for row_number, (key, n) in enumerate(ranked, 1)],
    )


@pytest.mark.parametrize(
    ("row_count", "names"),
    [
        (0, []),
        (3, ["page"] * 3),
        (4, ["1. page"] * 3 + ["2. page"]),
        (6, ["1. page"] * 3 + ["2. page"] * 3),
    ],
)
def test_paginate_fills_and_names_pages(spark, row_count, names):
    pages = ordering.paginate(spark.range(row_count), ["id"], 3)
    assert pages.count == max(1, len(set(names)))
    assert_same_rows(
        pages.rows, [(n, n // 3 + 1, n % 3 + 1, name) for n, name in enumerate(names)]
    )


@pytest.mark.parametrize(
    ("skip", "take"), [(0, 0), (5, 3), (8998, 5), (8990, 20_000), (9500, 5)]
)
def test_slice_rows_truncates_at_last_row(skewed, skip, take):
    expected = [
        (row_number, n, key_of(n))
        for row_number, n in enumerate(reversed(range(9000)), 1)
    ]
    sliced = ordering.slice_rows(skewed, [desc("id")], skip, take)
    assert_same_rows(sliced, expected[skip : skip + take])


def test_run_numbers_and_running_totals_continue_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, n, int(rng.random() < 0.1))
        for key in "ab"
        for n in range(400)
        if n % 70 < 50
    ]
    df = spark.createDataFrame(rows, "key string, n int, value int")
    window_args = {"bucket": floor(col("n") / 7), "order": "n"}
    df = sequences.with_running_total(
        df, ["key"], **window_args, value=col("value"), name="total"
    )
    df = sequences.number_runs(
        df,
        ["key"],
        **window_args,
        value="value",
        breaks=lambda a, b: a != b,
        name="run",
    )
    expected = []
    for _, key_rows in groupby(rows, lambda row: row[0]):
        total = 0
        for run_no, (_, run) in enumerate(groupby(key_rows, lambda row: row[2]), 1):
            expected += [(*row, total := total + row[2], run_no) for row in run]
    assert_same_rows(df, expected)


def generate_timestamped_rows(seed, count):
    hours = random.Random(seed).sample(range(0, 6000, 6), count)
    return [
        (key, datetime(1969, 9, 1) + timedelta(hours=h), h)
        for key in "ab"
        for h in hours
    ]


def test_backward_asof_join_has_unbounded_lookback(spark):
    events = generate_timestamped_rows(1, 300)
    readings = generate_timestamped_rows(1, 12)[:12]
    joined = sequences.join_asof_backward(
        spark.createDataFrame(events, "key string, at timestamp_ntz, n int"),
        spark.createDataFrame(
            readings, "key string, measured timestamp_ntz, value int"
        ),
        ["key"],
        event_time="at",
        reading_time="measured",
    )

    def get_latest_reading(key, ts):
        return max(
            (r[1:] for r in readings if r[0] == key and r[1] <= ts),
            default=(None, None),
        )

    assert_same_rows(
        joined, [(key, ts, n, *get_latest_reading(key, ts)) for key, ts, n in events]
    )


def test_bidirectional_asof_join_matches_across_buckets(spark):
    rng = random.Random(5)
    start = datetime(2021, 1, 1)
    events = [(key, start + timedelta(days=day)) for key in "ab" for day in range(120)]
    readings = [
        (*event, value) for value, event in enumerate(rng.sample(events[20:100], 9))
    ]
    joined = sequences.join_asof_bidirectional(
        spark.createDataFrame(events, "key string, at timestamp_ntz"),
        spark.createDataFrame(readings, "key string, taken timestamp_ntz, value int"),
        ["key"],
        event_time="at",
        reading_time="taken",
    )

    def build_expected_row(key, ts):
        key_readings = [
            (reading_ts, value)
            for reading_key, reading_ts, value in readings
            if reading_key == key
        ]
        before = max((r for r in key_readings if r[0] <= ts), default=(None, None))
        after = min((r for r in key_readings if r[0] > ts), default=(None, None))
        return key, ts, before[1], after[1]

    expected = [build_expected_row(*event) for event in events]
    assert_same_rows(
        joined.select("key", "at", "before.value", "after.value"), expected
    )


@pytest.mark.parametrize("hours", [24, 480])
def test_rolling_sum_excludes_window_start(spark, hours):
    rows = generate_timestamped_rows(2, 400)
    window = timedelta(hours=hours)
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, n int")
    totals = sequences.with_rolling_sum(
        df, ["key"], time="at", value="n", seconds=hours * 3600, name="total"
    )

    def sum_window(key, ts):
        return sum(
            n
            for row_key, row_ts, n in rows
            if row_key == key and ts - window < row_ts <= ts
        )

    assert_same_rows(totals, [(key, ts, n, sum_window(key, ts)) for key, ts, n in rows])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(2500, leaf) for leaf in range(1000, 2200)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *star, (5000, 5000)], "a int, b int"
    )
    expected = [(node, 0, 300) for node in chain]
    expected += [(node, 1000, 1201) for node in [2500, *range(1000, 2200)]]
    assert_same_rows(connected_components(edges), expected)


def test_fuzzy_match_agrees_with_brute_force(spark):
    rng = random.Random(4)

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos] + rng.choice(["", "a", "🛠"]) + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [0, 1, 2, 3, 5, 8, 20, 46, 47, 48, 49, 50, 51, 90]
    targets = {"".join(rng.choices("abş", k=length)) for length in lengths}
    names = {
        apply_random_edits(target) for target in sorted(targets) for _ in range(12)
    }
    matches = fuzzy_match_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame([(target,) for target in targets], "target string"),
    )
    pairs = [(n, t, edit_distance(n, t)) for n in names for t in targets]
    assert_same_rows(matches, [pair for pair in pairs if pair[2] <= 2])


@pytest.mark.parametrize(
    ("count", "offset"), [(0, 0), (5, 0), (3000, -(10**6)), (500, 2**62)]
)
def test_key_ranges_are_balanced_despite_gaps(spark, count, offset):
    keys = [offset + n + (n // 100) ** 6 for n in range(count)]
    df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    ranges = sorted(collect_tuples(sketches.compute_key_ranges(df, "id", 16)))
    assert [number for number, *_ in ranges] == list(range(1, min(count, 16) + 1))
    assert sum(row_count for *_, row_count in ranges) == count
    for _, low, high, row_count in ranges:
        assert row_count == sum(low <= key <= high for key in keys)
        assert abs(row_count - count / 16) <= 0.005 * count + 1


def test_heavy_hitters_are_detected_in_long_tailed_data(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "14"})
    rows = [("big", f"rare {n}") for n in range(8100)] + [("big", "borderline")] * 500
    rows += (
        [("big", "heavy")] * 1000
        + [("big", "light")] * 400
        + [("small", "only"), (None, "x")]
    )
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "shop string, item string")
    actual = {
        row[1]: row
        for row in collect_tuples(sketches.heavy_hitters(df, "shop", "item", 0.05))
    }
    assert set(actual) == {"heavy", "borderline", "only"}
    assert actual["only"] == ("small", "only", 1, 1)
    assert actual["heavy"][2] == 10_000 and 950 < actual["heavy"][3] < 1000
