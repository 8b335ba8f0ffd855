"""Chunked operators match plain window functions regardless of chunk boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumflow.operators import ordered
from forumflow.operators.ordered import Ordering, Streak
from tests.support import assert_rows, collect_rows


def unchunked_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def data():
    """Generate a hot key, a null key and many small groups, with gaps in the sort column."""
    rng = random.Random(7)
    group_sizes = {0: 400, None: 30} | {key: rng.randint(1, 25) for key in range(1, 60)}
    return [
        (key, position, rng.choice([None, 1, 5, 9]), rng.random() < 0.6)
        for key, size in group_sizes.items()
        for position in sorted(rng.sample(range(-20, 3 * size), size))
    ]


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(data, "key int, place int, value int, miss boolean")


@pytest.fixture(params=[1, 4, 17, 10_000], ids="width={}".format)
def order(request):
    return Ordering(["key"], ["place"], F.floor(F.col("place") / request.param))


def test_with_previous_matches_lag(rows, order):
    expected_df = rows.withColumn(
        "previous", F.lag(F.struct("place", "value")).over(unchunked_window())
    )
    assert_rows(
        ordered.with_previous(rows, order, "place", "value"), collect_rows(expected_df)
    )


def test_running_sum_matches_window_sum(rows, order):
    value = F.zeroifnull("value")
    expected_df = rows.withColumn("sum", F.sum(value).over(unchunked_window()))
    assert_rows(
        ordered.with_running_sum(rows, order, "sum", value), collect_rows(expected_df)
    )


def test_running_max_matches_window_max(rows, order):
    value = F.col("value") * F.col("place")
    expected_df = rows.withColumn("max", F.max(value).over(unchunked_window()))
    assert_rows(
        ordered.with_running_max(rows, order, "max", value), collect_rows(expected_df)
    )


def test_global_sort_numbering_matches_row_number(rows):
    partitioned_df, order = ordered.order_by_global_sort(rows, ["key"], "place")
    expected_df = rows.withColumn("number", F.row_number().over(unchunked_window()))
    numbered_df = ordered.with_row_number(partitioned_df, order, "number").select(
        expected_df.columns
    )
    assert_rows(numbered_df, collect_rows(expected_df))


def test_finds_first_streak_per_key(rows, data, order):
    streaks = {
        "blanks": Streak(F.col("value").isNull(), F.when(F.col("key") > 30, 2)),
        "misses": Streak(F.col("miss"), F.coalesce(9 - F.col("key") % 9, F.lit(3))),
    }
    expected, streak_lengths = {}, {}
    for key, position, value, miss in data:
        blanks, misses = streak_lengths.get(key, (0, 0))
        blanks, misses = streak_lengths[key] = (blanks + 1) * (value is None), (
            misses + 1
        ) * miss
        if (key or 0) > 30 and blanks == 2:
            expected.setdefault(key, (key, position, "blanks"))
        if misses == (3 if key is None else 9 - key % 9):
            expected.setdefault(key, (key, position, "misses"))
    assert_rows(ordered.find_first_streak(rows, order, streaks), expected.values())
