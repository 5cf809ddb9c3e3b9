"""Test operators against brute-force references and check how they handle data skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from tallycart.operators import itemsets
from tallycart.operators.components import connected_components
from tallycart.operators.distinct import count_ids
from tallycart.operators.joins import join_null_safe, lookup
from tallycart.operators.ranking import (
    RunningAggregate,
    sort_with_salt,
    with_running_aggregates,
    with_running_totals,
)
from tallycart.sources.scratch import materialize
from tests.support import assert_same_rows, collect_rows, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_largest_partition_share(df):
    row_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(row_counts.values()) / sum(row_counts.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    keys = [1] * 60 + [None] * 30 + [9] * 30 + [2, 3, 3, 4]
    fact_df = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key long, n int"
    )
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "e")], "key long, label string"
    )
    result_df = lookup(fact_df, dim_df, "key", how)
    expected_df = fact_df.join(dim_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


def test_lookup_matches_int_and_long_join_keys(spark):
    fact_df = spark.range(0, 400, numPartitions=4).selectExpr("int(id % 2) AS key")
    assert lookup(fact_df, spark.range(3).toDF("key"), "key").count() == 400


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = materialize(
        spark.range(0, 4000, numPartitions=4).selectExpr("id * 0 AS key")
    )
    dim_df = spark.range(10).toDF("key")
    assert get_largest_partition_share(skewed_df.join(dim_df, "key")) == 1
    assert get_largest_partition_share(lookup(skewed_df, dim_df, "key")) <= 0.5


def test_lookup_distributes_hot_key_from_single_input_partition(spark):
    items = spark.range(0, 4000, numPartitions=1).selectExpr(
        "id AS order_id", "0L AS product_id"
    )
    products = spark.range(10).toDF("product_id")
    counts_df = spark.createDataFrame([(0, 4000)], "product_id long, count long")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        for key_counts in (None, counts_df):
            joined_df = lookup(
                materialize(items), products, "product_id", key_counts=key_counts
            )
            assert get_largest_partition_share(joined_df) < 0.3


def test_blockwise_running_aggregates_match_window_functions(spark):
    df = spark.range(200).selectExpr(
        "id % 3 AS key", "id div 20 AS block", "id", "nullif(id * 7 % 11, 3) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    value = col("value")
    preceding = window.rowsBetween(-200, -1)
    following = window.rowsBetween(1, 200)
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding), lit(0)),
        F.min(value).over(following),
    )
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "least": RunningAggregate(F.min, value, later=True),
    }
    result_df = with_running_aggregates(df, "key", "block", "id", **aggregates)
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


def test_lookup_distributes_dimension_side_duplicates(spark):
    dim_df = materialize(
        spark.range(0, 4000, numPartitions=4).selectExpr("id * 0 AS key")
    )
    assert (
        get_largest_partition_share(
            lookup(spark.range(10).toDF("key"), dim_df, "key", copies_from=dim_df)
        )
        <= 0.5
    )
    skewed_fact_df = spark.range(0, 40, numPartitions=4).selectExpr("id % 2 AS key")
    assert (
        lookup(skewed_fact_df, dim_df, "key", copies_from=dim_df).count() == 20 * 4000
    )


def test_salted_sort_distributes_duplicates_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 2000) AS n"
    )
    sorted_df = sort_with_salt(df, desc("n"))
    assert collect_rows(sorted_df) == sorted(collect_rows(df), reverse=True)
    assert get_largest_partition_share(sorted_df) < 0.4


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("", 2), ("a", 3)], "label string, x int"
    )
    right_df = spark.createDataFrame([(None, 4), ("a", 5)], "label string, y int")
    result = collect_rows(join_null_safe(left_df, right_df, ["label"], "left"))
    assert_same_rows(result, [(None, 1, 4), ("", 2, None), ("a", 3, 5)])


def test_count_ids_matches_count_distinct(spark):
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        -65,
        -64,
        -1,
        0,
        0,
        63,
        63,
        64,
        *range(100, 300, 3),
    ]
    rows = [(n % 3 or None, id_, n) for n, id_ in enumerate(ids * 2)] + [
        (7, None, None)
    ]
    df = spark.createDataFrame(rows, "label int, id long, amount long")
    expected_df = df.groupBy("label").agg(F.sum("amount"), count_distinct("id"))
    result_df = count_ids(df, "id", ["label"], amount=F.sum("amount"))
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


def test_running_totals_match_sequential_cumulative_sum(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.choice([7, 7, 7, -2, None, n]))
        for n in range(400)
    ]
    expected = []
    for group in ("a", "b", None):
        group_rows = sorted(
            (r for r in rows if r[0] == group),
            key=lambda r: (r[2] is None, -(r[2] or 0), r[1]),
        )
        amounts = [row[2] or 0 for row in group_rows]
        expected += [
            (*row, rank, sum(amounts[:rank]), len(group_rows), sum(amounts))
            for rank, row in enumerate(group_rows, 1)
        ]
    df = spark.createDataFrame(rows, "label string, id long, amount long")
    result_df = with_running_totals(df, [desc("amount"), "id"], "amount", by=["label"])
    assert_same_rows(collect_rows(result_df), expected)


def test_running_totals_distribute_tied_amounts_across_partitions(spark):
    ties_df = spark.range(4000).withColumn("amount", col("id") * 0 + 5)
    ranked_df = with_running_totals(ties_df, [desc("amount"), "id"], "amount")
    assert get_largest_partition_share(ranked_df) < 0.35


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket long, item long")


@pytest.mark.parametrize("width, min_baskets", [(1, 2), (4, 3), (9, 5), (100, 3)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, width, min_baskets
):
    monkeypatch.setattr(itemsets, "BASKET_WIDTH", width)
    rng = random.Random(width)
    baskets = [rng.choices(range(-3, 13), k=rng.randint(1, 8)) for _ in range(45)]
    baskets += [list(range(-3, 20)), list(range(5, 16)), [2] * 30]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = [(list(items), n) for items, n in counts.items() if n >= min_baskets]
    result_df = itemsets.find_frequent_itemsets(
        create_basket_items_df(spark, baskets), min_baskets, 4
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_finds_pairs_at_min_support_in_large_baskets(spark):
    rng = random.Random(9)
    baskets = [rng.sample(range(25), rng.randint(2, 9)) for _ in range(40)]
    baskets += [[100, 101, 102, 103]] * 3
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_support.items()
        if n >= 3
    ]
    assert_same_rows(
        collect_rows(
            itemsets.find_frequent_pairs(create_basket_items_df(spark, baskets), 3)
        ),
        expected,
    )


def test_full_catalogue_baskets_avoid_pair_explosion(spark):
    # Enumerating all pairs in these two baskets would produce ten billion rows.
    large_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    df = large_baskets_df.union(
        create_basket_items_df(spark, [[1, 2], [1, 2], [2, 3], [5, -5]])
    )
    result = collect_rows(itemsets.find_frequent_pairs(df, 3))
    assert_same_rows(result, [(1, 2, 4, 4, 5), (2, 3, 3, 5, 3)])


def test_full_catalogue_baskets_of_frequent_items_avoid_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    singletons_df = spark.range(100_000).selectExpr("-3 - id AS basket", "id AS item")
    df = large_baskets_df.union(singletons_df).union(
        create_basket_items_df(spark, [[1, 2]])
    )
    assert_same_rows(
        collect_rows(itemsets.find_frequent_pairs(df, 3)), [(1, 2, 3, 4, 4)]
    )


def test_infrequent_items_are_pruned_before_pair_generation(spark, monkeypatch):
    searched_items = []
    original_search = itemsets._PairSearch

    def spy_search(members, *args, **kwargs):
        searched_items.extend(row.item for row in members.collect())
        return original_search(members, *args, **kwargs)

    monkeypatch.setattr(itemsets, "_PairSearch", spy_search)
    df = create_basket_items_df(spark, [[1, 2, 7], [1, 2, 8], [1, 2, 8, 9]])
    assert_same_rows(
        collect_rows(itemsets.find_frequent_itemsets(df, 3, 2)), [([1, 2], 3)]
    )
    assert set(searched_items) == {1, 2}


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, rows = set(neighbours), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        unvisited -= component
        rows += [(node, min(component), len(component)) for node in component]
    return rows


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(8)
    chain_edges = list(pairwise(range(1000, 1120)))
    star_edges = [(2**50, 2**50 - n) for n in range(1, 60)]
    random_edges = [tuple(rng.sample(range(-60, 60), 2)) for _ in range(55)]
    edges = chain_edges + star_edges + random_edges
    result_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert_same_rows(collect_rows(result_df), find_connected_components(edges))
