"""Exact top-k item co-occurrence, without generating every pair in each basket.

A self-join on basket is quadratic, and one basket may hold a third of all rows. Because only pairs that
share at least two baskets are needed, two optimizations avoid that cost without changing the result:

* Such a pair also shares a basket that is the largest of neither item. Each item's largest basket is
  therefore excluded from pair generation and only checked for pairs found in other baskets.
* Items in the same set of large baskets are interchangeable with respect to those baskets. They form an
  equivalence class (``kind``), and only its lowest few item ids can reach the top k on large baskets alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.lookups import aggregate_per_key
from waymark.operators.ordering import top_per_group
from waymark.runtime import materialize, materialize_with_metrics

# Baskets with more items than this count as large. The threshold affects performance, never the result.
LARGE_BASKET_SIZE = 1000

# The self-join is salted into blocks of about this many candidates to spread a basket across tasks.
_BLOCK_SIZE = 256


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = [("item", "other"), ("other", "item")]
    directed = F.array(
        *(
            F.struct(F.col(a).alias("item"), F.col(b).alias("other"))
            for a, b in directions
        )
    )
    return pairs.select(F.inline(directed), "n_shared")


def _with_basket_size(members: DataFrame) -> DataFrame:
    return members.join(
        aggregate_per_key(members, ["basket"], F.count("*").alias("size")), "basket"
    )


def _build_item_profiles(members: DataFrame) -> DataFrame:
    """Return each item's basket count, its sorted large baskets and, if it has none, its largest basket."""
    items = members.groupBy("item").agg(
        F.count("*").alias("n_baskets"),
        F.sort_array(F.collect_list(F.when(F.col("is_giant"), F.col("basket")))).alias(
            "giants"
        ),
        F.max(F.struct("size", "basket"))["basket"].alias("held_back"),
    )
    return materialize(
        items.withColumn("held_back", F.when(F.size("giants") == 0, F.col("held_back")))
    )


def _shared_counts(members: DataFrame, items: DataFrame) -> DataFrame:
    """Return (item, other, n_shared) once per pair that shares two or more baskets, not all of them large."""
    regular_members = members.filter(~F.col("is_giant"))
    profile = F.struct("item", "giants", "held_back")
    n_blocks = F.ceil(F.col("size") / _BLOCK_SIZE)
    candidates = regular_members.join(items, "item").filter(
        ~F.col("basket").eqNullSafe(F.col("held_back"))
    )
    left = candidates.select(
        "basket",
        profile.alias("a"),
        F.pmod(F.xxhash64("item"), n_blocks).alias("block"),
    )
    right = candidates.select(
        "basket",
        profile.alias("b"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
    )
    pairs = left.join(right, ["basket", "block"]).filter(
        F.col("a.item") < F.col("b.item")
    )
    pairs = pairs.groupBy("a", "b").count()

    # Only the smaller of the two excluded baskets can contain both items, so they add at most 1 to the count.
    for side, other_side in (("a", "b"), ("b", "a")):
        lookup = regular_members.select(
            F.col("basket").alias(f"{side}_basket"),
            F.col("item").alias(f"{side}_partner"),
        )
        contains_both = (F.col(f"{side}.held_back") == F.col(f"{side}_basket")) & (
            F.col(f"{other_side}.item") == F.col(f"{side}_partner")
        )
        pairs = pairs.join(lookup, contains_both, "left")
    n_shared_excluded = F.coalesce("a_basket", "b_basket").isNotNull().cast("long")
    n_shared_large = F.size(F.array_intersect("a.giants", "b.giants"))
    return pairs.select(
        F.col("a.item").alias("item"),
        F.col("b.item").alias("other"),
        (F.col("count") + n_shared_excluded + n_shared_large).alias("n_shared"),
    ).filter(F.col("n_shared") >= 2)


def _large_basket_partners(items: DataFrame, k: int) -> DataFrame:
    """Return (item, other, n_shared) candidates for each item's top ``k``, counting only large baskets."""
    items = items.filter(F.size("giants") >= 2).select("item", "giants")
    classes = materialize(
        aggregate_per_key(items, ["giants"], F.min("item").alias("kind"))
    )
    items = items.join(classes, "giants").select("item", "kind")
    class_baskets = classes.select(
        F.col("kind").alias("item"), F.explode("giants").alias("basket")
    )
    class_baskets = materialize(
        _with_basket_size(class_baskets).withColumn("is_giant", F.lit(False))
    )
    self_pairs = classes.select("kind", "kind", F.size("giants"))
    overlaps = _symmetrize_pairs(
        _shared_counts(class_baskets, _build_item_profiles(class_baskets))
    ).union(self_pairs)
    lowest = (
        top_per_group(items, ["kind"], ["item"], k + 1)
        .drop("rank")
        .toDF("other", "other_kind")
    )
    # A class is identified by its lowest item id, so the top-ranked items are in the top-ranked classes.
    nearest = top_per_group(
        overlaps.toDF("kind", "other_kind", "n_shared"),
        ["kind"],
        [F.desc("n_shared"), "other_kind"],
        k + 1,
    )
    top_partners = materialize(
        top_per_group(
            nearest.drop("rank").join(lowest, "other_kind"),
            ["kind"],
            [F.desc("n_shared"), "other"],
            k + 1,
        )
    )
    return (
        items.join(top_partners, "kind")
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", "n_shared")
    )


def top_cooccurring_items(
    members: DataFrame, k: int, giant: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return the top ``k`` co-occurring items per item, among those sharing at least two baskets with it.

    ``members`` has the integer columns ``basket`` and ``item``. Returns item, rank, other, n_shared,
    and n_baskets, the number of baskets containing the item. Ties are broken by lowest item id.
    """
    sized = _with_basket_size(members.select("basket", "item").distinct()).withColumn(
        "is_giant", F.col("size") > giant
    )
    members, metrics = materialize_with_metrics(sized, has_giants=F.bool_or("is_giant"))
    items = _build_item_profiles(members)
    pairs = _symmetrize_pairs(_shared_counts(members, items))
    if metrics["has_giants"]:
        pairs = pairs.unionByName(_large_basket_partners(items, k))
        pairs = pairs.groupBy("item", "other").agg(F.max("n_shared").alias("n_shared"))
    top_pairs = top_per_group(pairs, ["item"], [F.desc("n_shared"), "other"], k)
    return top_pairs.join(items, "item").select(
        "item", "rank", "other", "n_shared", "n_baskets"
    )
