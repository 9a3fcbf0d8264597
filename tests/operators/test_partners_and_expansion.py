import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators import partners
from daymill.operators.expansion import explode_pairs, explode_range
from daymill.operators.partners import top_partners
from tests.support import to_multiset


def brute_force_top_partners(rows, n):
    memberships = {row for row in rows if None not in row}
    cooccurrences = Counter(
        (a, b)
        for group_a, a in memberships
        for group_b, b in memberships
        if group_a == group_b and a != b
    )
    top_pairs = []
    for item in {a for a, _ in cooccurrences}:
        ranked = sorted(
            (-count, b) for (a, b), count in cooccurrences.items() if a == item
        )
        top_pairs += [
            (item, partner, -negated_count, rank)
            for rank, (negated_count, partner) in enumerate(ranked[:n], 1)
        ]
    return top_pairs


@pytest.mark.parametrize(
    ("seed", "small_group"), [(0, 0), (1, 3), (2, 3), (3, 12), (4, 1000)]
)
def test_top_partners_match_brute_force_for_any_small_group_threshold(
    spark, seed, small_group
):
    rng = random.Random(seed)
    group_sizes = [1, 2, 2, 3, 4] * 8 + [10, 25, 40, 60]
    rows = [
        (group, rng.randrange(70))
        for group, size in enumerate(group_sizes)
        for _ in range(size)
    ]
    rows += [(None, 1), (None, 2), (0, None)]
    actual_df = top_partners(
        create_literal_df(spark, rows, "basket int, product int"),
        "basket",
        "product",
        3,
        small_group,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_partners(rows, 3))


@pytest.mark.parametrize("block_kinds", [7, 1000])
def test_top_partners_match_brute_force_for_large_overlapping_groups(
    spark, monkeypatch, block_kinds
):
    monkeypatch.setattr(partners, "BLOCK_KINDS", block_kinds)
    rng = random.Random(5)
    rows = [
        (group, int(300 * rng.random() ** 2))
        for group in range(60)
        for _ in range(50 if group < 20 else 3)
    ]
    actual_df = top_partners(
        create_literal_df(spark, rows, "basket int, product int"),
        "basket",
        "product",
        4,
        small_group=5,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_partners(rows, 4))


def test_pruning_larger_groups_preserves_top_partners(spark, monkeypatch):
    monkeypatch.setattr(partners, "BLOCK_KINDS", 10)
    rng = random.Random(6)
    rows = [
        (group, f"item {item}")
        for group in range(80)
        for item in range(50)
        if rng.random() < group / 80
    ]
    actual_df = top_partners(
        create_literal_df(spark, rows, "basket int, product string"),
        "basket",
        "product",
        3,
        small_group=2,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_partners(rows, 3))


def test_top_partners_avoid_pair_explosion_for_huge_group(spark):
    huge_group_df = spark.range(200_000).select(F.lit("robot").alias("basket"), "id")
    df = huge_group_df.union(
        create_literal_df(
            spark, [("shopper", 500), ("shopper", 900)], "basket string, id bigint"
        )
    )
    actual_df = top_partners(df, "basket", "id", 2)
    assert actual_df.count() == 400_000
    assert to_multiset(actual_df.filter("item IN (0, 500)")) == to_multiset(
        [(0, 1, 1, 1), (0, 2, 1, 2), (500, 900, 2, 1), (500, 0, 1, 2)]
    )


def test_explode_pairs_returns_all_pairs_across_blocks(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [5]),
        (3, [2, 1, 3]),
        (4, [9, 3, 7, 1]),
        (5, list(range(11))),
    ]
    pairs_df = explode_pairs(
        create_literal_df(spark, rows, "id int, members array<int>"),
        "members",
        "a",
        "b",
        block_size=3,
    )
    expected = [
        (key, *pair)
        for key, members in rows
        for pair in combinations(sorted(members or []), 2)
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_explode_range_returns_all_values_across_blocks(spark):
    ranges = [(10, 0), (20, 1), (30, 3), (40, 4), (50, 9)]
    df = create_literal_df(spark, ranges, "first bigint, length bigint")
    exploded_df = explode_range(
        df, F.col("first"), F.col("length"), "number", block_size=3
    )
    assert to_multiset(exploded_df) == to_multiset(
        [
            (first, length, first + offset)
            for first, length in ranges
            for offset in range(length)
        ]
    )
