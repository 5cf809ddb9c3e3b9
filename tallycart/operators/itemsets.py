"""Exact frequent itemset mining for baskets of any size.

The input has one row per ``basket`` and ``item``, both non-null; duplicates do not affect the
result. Items below the minimum support, the long tail of a catalogue, are pruned first.

Pairs in a narrow basket (at most ``BASKET_WIDTH`` rows) are enumerated directly, at a bounded cost
per row. A wide basket may contain most of the catalogue, so it uses prefix filtering instead
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006). Each item's
``min_support - 1`` widest baskets form its suffix, and the rest form its prefix. If two items share
``min_support`` baskets, the narrowest of those is in both prefixes. Candidates are therefore
generated from the prefixes only, then verified against the few baskets in their items' suffixes.

Larger itemsets are built one item at a time: the items that extend the same frequent itemset (the
``stem``) in the same basket form a conditional basket, whose frequent pairs give the itemsets of
the next size.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tallycart.operators.joins import lookup
from tallycart.sources.scratch import materialize

BASKET_WIDTH = 256

_lookup = partial(lookup, spread_by=["basket", "item", "first", "second"])


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs ``first`` < ``second`` that occur in at least ``min_support`` baskets.

    ``baskets`` is the pair's support count; ``first_baskets`` and ``second_baskets`` are those of
    its items. The item counts are computed in the same pass, by pairing each item with itself.
    """
    basket_items = _drop_infrequent_items(basket_items, min_support)
    pair_counts = materialize(
        _PairSearch(basket_items, [], min_support, with_itself=True).frequent
    )
    is_self_pair = col("first") == col("second")
    item_counts = pair_counts.filter(is_self_pair).select("first", "baskets")
    pairs = pair_counts.filter(~is_self_pair)
    for item_col in ("first", "second"):
        item_support = item_counts.toDF(item_col, f"{item_col}_baskets")
        pairs = _lookup(pairs, item_support, item_col, keys_from=pair_counts)
    return pairs.select("first", "second", "baskets", "first_baskets", "second_baskets")


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find the itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets.

    Returns ``items``, sorted ascending, and the support count ``baskets``.
    """
    if max_size < 2:
        raise ValueError("a set has at least two items")
    basket_items = _drop_infrequent_items(basket_items, min_support)
    levels, stem, all_narrow = [], [], False
    for size in range(2, max_size + 1):
        has_next_level = size < max_size
        search = _PairSearch(
            basket_items,
            stem,
            min_support,
            all_narrow=all_narrow,
            read_again=has_next_level,
        )
        frequent = materialize(search.frequent) if has_next_level else search.frequent
        levels.append(frequent.select(array(*search.pair).alias("items"), "baskets"))
        if has_next_level:
            stem = [*stem, f"stem_{size - 1}"]
            pair_counts = frequent.withColumnRenamed("baskets", "count")
            frequent_occurrences = _lookup(
                search.occurrences,
                frequent,
                search.pair,
                "left_semi",
                key_counts=pair_counts,
            )
            basket_items = materialize(
                frequent_occurrences.select(*search.pair, "basket").toDF(
                    *stem, "item", "basket"
                )
            )
            # A conditional basket is never wider than its parent basket.
            all_narrow = not search.wide_baskets
    return reduce(DataFrame.union, levels)


def _drop_infrequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Drop items whose row count, an upper bound on their support, is below ``min_support``."""
    candidate_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    return materialize(
        _lookup(
            basket_items,
            candidate_items,
            "item",
            "left_semi",
            key_counts=candidate_items,
        )
    )


class _PairSearch:
    """A search for the frequent item pairs that share a stem.

    ``frequent`` holds each ``pair`` with its support count, ``baskets``. ``occurrences`` has one
    row per pair and ``basket``, and may include infrequent pairs. Set ``read_again`` if
    ``occurrences`` will also be used.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        stem: Sequence[str],
        min_support: int,
        *,
        with_itself: bool = False,
        all_narrow: bool = False,
        read_again: bool = False,
    ):
        if min_support < 2:
            raise ValueError("a frequent set has to be in at least two baskets")
        self.pair = [*stem, "first", "second"]
        self._stem = stem
        self._basket = [*stem, "basket"]
        self._min_baskets = min_support
        self._with_itself = with_itself
        self._read_again = read_again

        wide_baskets = None if all_narrow else self._find_wide_baskets(basket_items)
        self.wide_baskets = 0 if all_narrow else wide_baskets.count()
        if self.wide_baskets:
            self.frequent, self.occurrences = self._filter_by_prefix(
                basket_items, wide_baskets
            )
        else:
            self.occurrences = self._pairs_of_narrow_baskets(basket_items)
            self.frequent = self._at_least(self.occurrences, min_support)

    def _find_wide_baskets(self, basket_items: DataFrame) -> DataFrame:
        widths = basket_items.groupBy(*self._basket).agg(count("*").alias("width"))
        return materialize(widths.filter(col("width") > BASKET_WIDTH))

    def _at_least(self, occurrences: DataFrame, min_support: int) -> DataFrame:
        counts = occurrences.groupBy(*self.pair).agg(count("*").alias("baskets"))
        return counts.filter(col("baskets") >= min_support)

    def _pairs_of_narrow_baskets(self, basket_items: DataFrame) -> DataFrame:
        """Enumerate the pairs in baskets known to have at most ``BASKET_WIDTH`` rows."""
        basket_keys = self._basket
        baskets = basket_items.groupBy(*basket_keys).agg(
            sort_array(collect_set("item")).alias("items")
        )
        if self._read_again:
            baskets = materialize(baskets.filter(F.size("items") > 1))
        second_items = F.slice(
            "items", col("place") + (1 if self._with_itself else 2), F.size("items")
        )
        first_items = baskets.select(
            *basket_keys, "items", posexplode("items").alias("place", "first")
        )
        return first_items.select(
            *basket_keys, "first", explode(second_items).alias("second")
        )

    def _filter_by_prefix(
        self, basket_items: DataFrame, wide_baskets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Count candidate pairs in prefix baskets, then add their occurrences in suffix baskets."""
        basket_keys = self._basket
        min_support = self._min_baskets
        wide_rows = materialize(
            _lookup(basket_items, wide_baskets, basket_keys).distinct()
        )
        widest_first = Window.partitionBy(*self._stem, "item").orderBy(
            desc("width"), "basket"
        )
        suffix_rows = materialize(
            wide_rows.withColumn("place", row_number().over(widest_first))
            .filter(col("place") < min_support)
            .select(*basket_keys, "item")
        )
        prefix_rows = materialize(
            wide_rows.drop("width").join(
                suffix_rows, [*basket_keys, "item"], "left_anti"
            )
        )

        narrow_rows = _lookup(basket_items, wide_baskets, basket_keys, "left_anti")
        prefix_pairs = self._pairs_of_narrow_baskets(narrow_rows).unionByName(
            self._pairs_by_tile(prefix_rows)
        )
        max_suffix_support = min(min_support - 1, self.wide_baskets)
        candidates = materialize(
            self._at_least(prefix_pairs, min_support - max_suffix_support)
        )

        # An uncounted basket is either in the first item's suffix or only in the second item's.
        suffix_pairs = self._shared(
            candidates, "first", suffix_rows, "second", wide_rows
        ).unionByName(
            self._shared(candidates, "second", suffix_rows, "first", prefix_rows)
        )
        frequent = (
            candidates.unionByName(
                suffix_pairs.select(*self.pair, lit(1).alias("baskets"))
            )
            .groupBy(*self.pair)
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        return frequent, prefix_pairs.unionByName(suffix_pairs)

    def _pairs_by_tile(self, basket_items: DataFrame) -> DataFrame:
        """Enumerate the pairs among the prefix rows of wide baskets, using a tiled self-join.

        Each basket is hashed into buckets (``strip``) of about ``BASKET_WIDTH`` items. Each pair of
        buckets is joined as a separate tile, which bounds how much of a basket one task holds.
        """
        basket_keys = self._basket
        bucket_counts = basket_items.groupBy(*basket_keys).agg(
            ceil(count("*") / BASKET_WIDTH).alias("strips")
        )
        buckets = (
            _lookup(basket_items, bucket_counts, basket_keys)
            .groupBy(
                *basket_keys,
                "strips",
                pmod(xxhash64("item"), col("strips")).alias("strip"),
            )
            .agg(collect_list("item").alias("items"))
            .withColumn("other", explode(sequence(lit(0), col("strips") - 1)))
        )
        left = buckets.select(
            *basket_keys, "strip", "other", col("items").alias("firsts")
        )
        right = buckets.select(
            *basket_keys,
            col("other").alias("strip"),
            col("strip").alias("other"),
            "items",
        )
        return (
            left.join(right.hint("merge"), [*basket_keys, "strip", "other"])
            .select(*basket_keys, "items", explode("firsts").alias("first"))
            .select(*basket_keys, "first", explode("items").alias("second"))
            .filter("first <= second" if self._with_itself else "first < second")
        )

    def _shared(
        self,
        candidates: DataFrame,
        item_col: str,
        suffix_rows: DataFrame,
        other_col: str,
        basket_items: DataFrame,
    ) -> DataFrame:
        """For each candidate pair, find one item's suffix baskets that also contain the other."""
        suffix_baskets = suffix_rows.withColumnRenamed("item", item_col)
        probes = materialize(
            _lookup(candidates.drop("baskets"), suffix_baskets, [*self._stem, item_col])
        )
        other_baskets = basket_items.withColumnRenamed("item", other_col)
        return _lookup(probes, other_baskets, [*self._basket, other_col], "left_semi")
