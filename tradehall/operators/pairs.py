"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Small baskets have a bounded size, so the cost of enumerating their pairs is bounded too. Large
baskets use prefix filtering instead (Chaudhuri, Ganti and Kaushik, 2006): if two items share n
baskets, at least one of those is not among either item's n - 1 largest. An item's largest baskets
are therefore skipped during candidate generation and only probed for candidates found elsewhere.
A very large basket is the largest for nearly all its items, so it generates almost no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.joins import aggregate, lookup, repartition_for_fanout
from tradehall.sources.scratch import checkpoint, scratch_table

SMALL_BASKET = 256


class Baskets:
    """(`basket`, `item`) rows, possibly with duplicates, prepared for co-occurrence counting.

    For each row of `contents`, `lines` must have at least one row with the same `basket`. It is
    used to classify baskets as large or small before any items are joined or collected.
    """

    def __init__(
        self, contents: DataFrame, lines: DataFrame, size_threshold: int = SMALL_BASKET
    ):
        self._tile = size_threshold
        sizes = aggregate(lines, "basket", size="count(*)")
        large_baskets = scratch_table(sizes.where(f"size > {size_threshold}"))
        small_basket_items = repartition_for_fanout(
            contents.join(large_baskets, "basket", "left_anti"), "basket"
        )
        self._small = checkpoint(
            aggregate(
                small_basket_items, "basket", items="sort_array(collect_set(item))"
            ).select("items")
        )
        self._large = (
            None
            if large_baskets.isEmpty()
            else checkpoint(contents.join(large_baskets, "basket").distinct())
        )

    def count(self) -> int:
        large_count = (
            0
            if self._large is None
            else self._large.select("basket").distinct().count()
        )
        return self._small.count() + large_count

    def popularity(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        items = self._small.selectExpr("explode(items) as item")
        if self._large is not None:
            items = items.unionByName(self._large.select("item"))
        return aggregate(items, "item", baskets="count(*)")

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return item pairs (`one` < `other`) with a shared `baskets` count of at least `min_baskets`."""
        cooccurrences = self._small.selectExpr(
            "items", "posexplode(items) as (at, one)"
        ).selectExpr("one", "explode(slice(items, at + 2, size(items))) as other")
        if self._large is None:
            pairs = aggregate(cooccurrences, ["one", "other"], baskets="count(*)")
        else:
            pairs = self._with_large_baskets(cooccurrences, min_baskets)
        return pairs.where(f"baskets >= {min_baskets:d}")

    def _with_large_baskets(
        self, cooccurrences: DataFrame, min_baskets: int
    ) -> DataFrame:
        rank_sql = (
            "row_number() over (partition by item order by size desc, basket) as place"
        )
        largest = self._large.selectExpr("*", rank_sql).where(f"place < {min_baskets}")
        prefix = self._large.join(largest, ["basket", "item"], "left_anti")
        cooccurrences = cooccurrences.unionByName(
            self._meet_in_tiles(checkpoint(prefix))
        )
        pairs = aggregate(cooccurrences, ["one", "other"], baskets="count(*)")

        skipped = scratch_table(
            aggregate(largest, "item", baskets="collect_list(basket)")
        )
        pairs = lookup(pairs, skipped, {"one": "item"}, of_one="baskets")
        pairs = lookup(pairs, skipped, {"other": "item"}, of_other="baskets")
        # A basket skipped for both items contains both. If skipped for only one, probe it for the other.
        left_skipped = "coalesce(of_one, array())"
        right_skipped = "coalesce(of_other, array())"
        probes = pairs.selectExpr(
            "one",
            "other",
            f"baskets + size(array_intersect({left_skipped}, {right_skipped})) as baskets",
            f"""concat(
                transform(array_except({left_skipped}, {right_skipped}), b -> struct(b as basket, other as item)),
                transform(array_except({right_skipped}, {left_skipped}), b -> struct(b as basket, one as item))
            ) as probes""",
        ).where(f"baskets + size(probes) >= {min_baskets}")
        probes = checkpoint(probes)
        matches = probes.selectExpr(
            "one", "other", "1L as baskets", "inline(probes)"
        ).join(self._large, ["basket", "item"], "left_semi")
        counts = probes.drop("probes").unionByName(matches.drop("basket", "item"))
        return aggregate(counts, ["one", "other"], baskets="sum(baskets)")

    def _meet_in_tiles(self, prefix: DataFrame) -> DataFrame:
        """Generate item pairs from the prefix-filtered large baskets using a tiled self-join.

        A basket's items are hashed into buckets (`stripes`). Each pair of buckets is a separate
        join key, which distributes the basket across many tasks.
        """
        bucket_counts = aggregate(
            prefix, "basket", stripes=f"ceil(count(*) / {self._tile})"
        )
        bucketed = lookup(
            prefix, bucket_counts, "basket", "inner", stripes="stripes"
        ).selectExpr(
            "basket",
            "item",
            "pmod(xxhash64(item), stripes) as own",
            "explode(sequence(0L, stripes - 1)) as facing",
        )
        join_keys = ["basket", "x", "y"]
        left = bucketed.selectExpr("basket", "own as x", "facing as y", "item as one")
        right = bucketed.selectExpr(
            "basket", "facing as x", "own as y", "item as other"
        )
        return (
            repartition_for_fanout(left, *join_keys)
            .join(right, join_keys)
            .where("one < other")
            .select("one", "other")
        )
