"""Exact Jaccard set-similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With members sorted by ascending frequency, two similar sets must share a member in their prefixes.
Only prefixes are joined, so very frequent members, which sort last, generate no candidate pairs.
No set is collected into a single row or task, and identical sets are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from devpulse.operators.joins import skew_join
from devpulse.sources.workspace import materialize

# Number of hash buckets used to break ties between equally frequent members.
_TIE_BREAKS = 64


def find_similar_sets(
    memberships: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Find all item pairs whose member sets have a Jaccard index of at least `min_jaccard`.

    Takes (item, member) pairs and returns item_a, item_b, shared and jaccard, with item_a < item_b.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {min_jaccard}"
        )
    pairs = materialize(memberships.select("item", "member").distinct())
    sets = materialize(_group_identical_sets(pairs, min_size))
    canonical_sets = sets.filter(col("item") == col("twin"))
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    canonical_matches = _find_similar_pairs(
        skew_join(pairs, canonical_sets, "item", "left_semi"), threshold
    )
    matches = canonical_matches.union(
        canonical_sets.select("item", "item", "size", lit(1.0))
    )
    for side, item_col in ("small", "a"), ("large", "b"):
        matches = skew_join(
            matches, sets.select("twin", "item").toDF(side, item_col), side
        )
    return matches.filter(
        (col("small") != col("large")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("item_a"),
        greatest("a", "b").alias("item_b"),
        "shared",
        "jaccard",
    )


def _group_identical_sets(pairs: DataFrame, min_size: int) -> DataFrame:
    """Return each item with at least `min_size` members, its size and its canonical item (`twin`).

    The canonical item is the minimum item with the same members. Sets are assumed identical if
    their digests match: the sums of two differently seeded 64-bit hashes of their members.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "member").cast("decimal(20)")) for seed in (0, 1)
    )
    sets = pairs.groupBy("item").agg(
        count("*").alias("size"), array(*hash_sums).alias("digest")
    )
    sets = sets.filter(col("size") >= min_size)
    canonical_items = sets.groupBy("digest").agg(F.min("item").alias("twin"))
    return skew_join(sets, canonical_items, "digest").drop("digest")


def _find_similar_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return small, large, shared and jaccard for each pair of sets that meets `threshold`."""

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    members = _rank_members_by_frequency(materialize(pairs))
    suffix_size, size = col("rest"), col("size")
    small_prefixes = members.filter(meets_threshold(suffix_size, size, size)).toDF(
        "member", "small", "n_small", "rest_s"
    )
    large_prefixes = members.filter(
        meets_threshold(suffix_size, size, suffix_size)
    ).toDF("member", "large", "n_large", "rest_l")
    sizes = col("n_small"), col("n_large")
    is_ordered = (sizes[0] < sizes[1]) | (sizes[0] == sizes[1]) & (
        col("small") < col("large")
    )
    candidates = (
        skew_join(small_prefixes, large_prefixes, "member")
        .filter(is_ordered & meets_threshold(least("rest_s", "rest_l"), *sizes))
        .select("small", "n_small", "large", "n_large")
        .distinct()
    )

    def select_members(side: str) -> DataFrame:
        return members.select(col("item").alias(side), "member")

    candidate_members = skew_join(candidates, select_members("small"), "small")
    overlaps = (
        skew_join(
            candidate_members, select_members("large"), ["large", "member"], "left_semi"
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared"))
    )
    return overlaps.filter(meets_threshold(col("shared"), *sizes)).select(
        "small",
        "large",
        "shared",
        (col("shared") / (sizes[0] + sizes[1] - col("shared"))).alias("jaccard"),
    )


def _rank_members_by_frequency(pairs: DataFrame) -> DataFrame:
    """Return member, item, set size and suffix size (`rest`) for each membership.

    `rest` counts the set's members in the same or a higher frequency tier. Counting by tier scales
    because even a large set has few tiers. Members that occur in only one set cannot be shared, so
    they are dropped after counting.
    """
    tier = count("*") * _TIE_BREAKS + pmod(xxhash64("member"), lit(_TIE_BREAKS))
    tiers = pairs.groupBy("member").agg(tier.alias("tier"))
    tiered = materialize(skew_join(pairs, tiers, "member"))
    item_window = Window.partitionBy("item")
    suffix_sizes = (
        tiered.groupBy("item", "tier")
        .count()
        .withColumn("size", F.sum("count").over(item_window))
        .withColumn("rest", F.sum("count").over(item_window.orderBy(desc("tier"))))
        .filter(col("tier") >= 2 * _TIE_BREAKS)
    )
    ranked = skew_join(tiered, suffix_sizes, ["item", "tier"])
    return materialize(ranked.select("member", "item", "size", "rest"))
