"""Tests comparing the generic operators with naive implementations on skewed data."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from tallymill.operators import edit_distance, skew
from tallymill.operators.components import connected_components, build_star_edges
from tallymill.operators.gaps import find_missing_ranges, find_consecutive_runs
from tallymill.operators.ordered import OrderedGroups, add_row_numbers
from tallymill.operators.quantiles import exact_quantiles, build_histogram
from tallymill.session import BROADCAST_LIMIT_BYTES, temporary_settings
from tests.support import assert_same_rows, physical_plan, texts

pytestmark = pytest.mark.usefixtures("small_hot_keys")

ROW_COUNT = 24_000


@pytest.fixture
def lopsided(spark):
    """Skewed data: half the rows share one key, a sixth have a null key, and a third are identical except for `id`."""
    row_id = col("id")
    key = when(row_id % 6 < 3, "hot").when(
        row_id % 6 > 3, concat(lit("k"), row_id % 499)
    )
    sort_key = when(row_id % 6 < 2, 500).when(
        row_id % 50 > 0, pmod(F.hash(row_id), lit(1000))
    )
    value = when(row_id % 6 < 2, 1).otherwise(row_id % 11 - 5)
    return spark.range(ROW_COUNT, numPartitions=24).withColumns(
        {"key": key, "place": sort_key, "value": value}
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition. All columns are hashed so no step is optimised away."""
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in sizes) / sum(row[1] for row in sizes)


@pytest.fixture
def wide_shuffles(spark, many_tasks):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    labels = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4), ("unused", 5)], ["key", "label"]
    )
    salted = skew.salted_join(lopsided, labels, ["key"], how)
    assert "_salt" in physical_plan(salted)
    assert texts(salted) == texts(lopsided.join(labels, "key", how))


@pytest.mark.usefixtures("no_broadcasts", "wide_shuffles")
def test_salted_join_spreads_hot_key_across_partitions(lopsided):
    totals = lopsided.groupBy("key").count()
    assert get_max_partition_fraction(lopsided.join(totals, "key", "left")) >= 0.5
    assert (
        get_max_partition_fraction(skew.salted_join(lopsided, totals, ["key"], "left"))
        < 0.2
    )
    assert (
        get_max_partition_fraction(
            skew.salted_join(lopsided.select("key"), totals, ["key"], "left")
        )
        < 0.2
    )
    assert (
        get_max_partition_fraction(
            skew.salted_join(lopsided.coalesce(2), totals, ["key"], "left")
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("no_broadcasts", "wide_shuffles")
def test_fan_out_join_spreads_right_side_hot_key_across_partitions(
    spark, lopsided, how
):
    labels = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4), ("unused", 5)], ["key", "label"]
    )
    salted = skew.salted_join(labels, lopsided, ["key"], how, fans_out=True)
    assert get_max_partition_fraction(salted) < 0.2
    assert texts(salted) == texts(labels.join(lopsided, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_handles_hot_key_on_both_sides(lopsided):
    left = lopsided.where("id < 900").select("key", "id")
    right = left.withColumnRenamed("id", "other")
    salted = skew.salted_join(left, right, ["key"], "left", fans_out=True)
    assert "_salt" in physical_plan(salted) and "_share" in physical_plan(salted)
    assert_same_rows(salted, left.join(right, "key", "left").toArrow())


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(lopsided, lopsided, ["key"], "full")


def test_dimension_is_broadcast_only_within_size_limit(spark, lopsided):
    labels = spark.createDataFrame([("hot", "x" * 1000)], "key string, label string")
    assert "_salt" not in physical_plan(skew.join_dimension(lopsided, labels, ["key"]))
    with temporary_settings(spark, {BROADCAST_LIMIT_BYTES.key: "1000"}):
        assert "_salt" in physical_plan(skew.join_dimension(lopsided, labels, ["key"]))


@pytest.mark.parametrize("limit", ["0", "1000"])
def test_semi_and_anti_joins_are_complementary_with_or_without_broadcast(
    spark, lopsided, limit
):
    keys = spark.createDataFrame([("hot",), ("hot",), ("k7",), (None,)], "key string")
    has_match = col("key").isin("hot", "k7").eqNullSafe(True)
    with temporary_settings(spark, {BROADCAST_LIMIT_BYTES.key: limit}):
        assert texts(skew.semi_join_keys(lopsided, keys)) == texts(
            lopsided.where(has_match)
        )
        assert texts(skew.anti_join_keys(lopsided, keys)) == texts(
            lopsided.where(~has_match)
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(lopsided, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    sparse_id = when(col("id") % 997 == 3, col("id"))
    inclusive_sum = F.sum(value).over(window)
    exclusive_sum = inclusive_sum - F.sum(value).over(
        Window.partitionBy(*keys, "place")
    )
    total = F.sum(value).over(Window.partitionBy(*keys))
    expected = lopsided.select(
        "*", inclusive_sum, exclusive_sum, total, F.max(sparse_id).over(window)
    )
    result = (
        OrderedGroups.of(lopsided, keys, ["place"])
        .running_sums(sum=value)
        .running_max("peak", sparse_id)
    )
    assert texts(result.rows) == texts(expected)


def test_previous_and_following_match_lag_and_lead_when_filter_empties_blocks(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    predicate = ~col("id").between(5_000, 17_000)
    lagged = lopsided.withColumn("before", lag("id").over(window))
    expected = lagged.where(predicate).withColumn("after", lead("id").over(window))
    groups = OrderedGroups.of(lopsided, ["key"], ["id"]).previous("before", col("id"))
    assert texts(groups.where(predicate).following("after", col("id")).rows) == texts(
        expected
    )


@pytest.mark.usefixtures("wide_shuffles")
def test_large_groups_and_tied_rows_are_split_across_partitions(lopsided):
    groups = OrderedGroups.of(lopsided, ["key"], ["place"])
    assert get_max_partition_fraction(groups.running_sums(sum=col("value")).rows) < 0.2
    assert (
        get_max_partition_fraction(
            add_row_numbers(lopsided.drop("id"), ["key", "place"], "number", ["key"])
        )
        < 0.2
    )


def test_duplicate_rows_get_consecutive_row_numbers(lopsided):
    df = lopsided.select("key", "place")
    expected = df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("place"))
    )
    assert texts(add_row_numbers(df, ["key", "place"], "number", ["key"])) == texts(
        expected
    )


def test_exact_quantiles_match_nearest_rank_values(lopsided):
    df = lopsided.dropna(subset=["place"])
    result = exact_quantiles(
        build_histogram(df, ["key"], "place"),
        ["key"],
        "place",
        {"p1": 1, "p50": 50, "p100": 100},
    )
    groups = df.groupBy("key").agg(sort_array(collect_list("place"))).collect()
    expected = {
        key: (len(v), *(v[-(-len(v) * percent // 100) - 1] for percent in (1, 50, 100)))
        for key, v in groups
    }
    assert {row[0]: row[1:] for row in result.collect()} == expected


def test_finds_missing_ranges_within_and_across_buckets_at_every_level(spark):
    boundary_values = [
        boundary + offset
        for boundary in (2**6, 2**16, 2**17, 2**32, 2**48)
        for offset in (-3, -1, 0, 2)
    ]
    values = sorted({0, *boundary_values, *range(120, 200), 2**63 - 1})
    result = find_missing_ranges(
        spark.createDataFrame([(value,) for value in values * 2], "n long"), "n"
    )
    assert sorted(map(tuple, result.collect())) == [
        (a + 1, b - 1) for a, b in itertools.pairwise(values) if b > a + 1
    ]
    assert find_missing_ranges(
        spark.createDataFrame([(5,), (5,)], "n long"), "n"
    ).isEmpty()


def test_finds_consecutive_runs_across_bitmap_word_boundaries(spark):
    cases = {
        "edge": [63, 64, 65, 127, 128],
        "long": range(60, 200),
        "around_zero": [-1, 0, 1],
        "loose": [1, 3, 4, 6],
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in cases.items() for n in values] * 2,
        "key string, n int",
    )
    assert texts(find_consecutive_runs(df, ["key"], "n", 3)) == [
        "around_zero -1 1",
        "edge 63 65",
        "long 60 199",
    ]


def compute_edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "min_crowd", "short"),
    [(2, 16, 48), (2, 10**6, 48), (1, 2, 48), (2, 4, 3)],
)
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, max_edits, min_crowd, short
):
    monkeypatch.setattr(edit_distance, "SHORT_TEXT", short)
    monkeypatch.setattr(edit_distance, "MIN_CROWD", min_crowd)
    rng = random.Random(5)
    words = {
        "".join(rng.choices("ab\U0001f33f", k=rng.randint(0, 8))) for _ in range(200)
    }
    words |= {f"firm no {rng.randrange(3000)}" for _ in range(80)}
    rows = [
        (block, word) for word in sorted(words) for block in rng.sample([1, 1, 1, 2], 2)
    ]
    df = spark.createDataFrame(rows, "block int, word string")
    result = edit_distance.find_similar_text_pairs(df, ["block"], "word", max_edits)
    pairs = (
        (block_a, a, b)
        for (block_a, a), (block_b, b) in itertools.combinations(sorted(set(rows)), 2)
        if block_a == block_b
    )
    expected = [
        (block, a, b, distance)
        for block, a, b in pairs
        if (distance := compute_edit_distance(a, b)) <= max_edits
    ]
    assert (
        sorted(
            (block, min(a, b), max(a, b), distance)
            for block, a, b, distance in result.collect()
        )
        == expected
    )


def test_long_texts_with_shared_segments_avoid_all_pairs_comparison(spark):
    rng = random.Random(5)
    suffixes = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(160)]
    suffixes += [suffix[1:] for suffix in suffixes[:10]]
    prefix = (
        "the trustees of the benevolent society of the parish and borough of upper "
    )
    names = [prefix + suffix for suffix in suffixes] + [
        prefix[1:] + suffix for suffix in suffixes[20:30]
    ]
    df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(names)], "id long, text string, block long"
    )
    candidates = set(edit_distance._candidate_pairs(df, 1).collect())
    expected_pairs = {(i, 160 + i) for i in range(10)} | {
        (20 + i, 170 + i) for i in range(10)
    }
    # Each text also pairs with the ten shorter same-prefix texts, as their bucket is small. Brute force gives 16,110 pairs.
    assert expected_pairs <= candidates and len(candidates) <= 10 * len(names)


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_resolve_long_chains_across_partitions(spark):
    nodes = random.Random(1).sample(range(10_000), 600)
    chain = nodes[:300]
    ring = nodes[300:400]
    star = nodes[400:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(ring + ring[:1]),
        *((max(star), node) for node in star),
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2 + [(1, None)], "a long, b long"),
        edges_per_chunk=1,
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_build_star_edges_emits_one_edge_per_group_member(lopsided):
    assert (
        build_star_edges(lopsided.where("key = 'hot'"), ["key"], "id").count()
        == ROW_COUNT // 2
    )
