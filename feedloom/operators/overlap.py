"""Exact overlap join between feeds that avoids pairing all feeds containing a frequent id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from feedloom.operators.skew import salted_join
from feedloom.workspace import materialize, scratch

_FEEDS_PER_BLOCK = 256
# An id is considered common if it appears in more than this many feeds.
_COMMON_ID_FEED_THRESHOLD = 16
# A feed with at most this many common ids excludes all of them from the single-id self-join.
_COMMON_ID_COUNT_THRESHOLD = 16
_IDS_PER_SIGNATURE = 3
_PAIR_COLUMNS = ("feed_a", "feed_b")


def find_overlapping_feeds(entries: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs of feeds that share at least ``min_shared`` ids, with exact counts.

    Candidate generation excludes each feed's ``min_shared - 1`` most frequent ids. The rarest id
    shared by a qualifying pair cannot be among them for either feed, so the remaining ids are
    enough to find every pair (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). An id
    present in all feeds thus generates no candidates, but still counts towards each overlap.

    Feeds that each draw a few stories from a common pool would still nearly all be paired, so they
    exclude all their common ids and become candidates only if they share several of them.
    """
    with scratch(entries.sparkSession) as materialize_temp:
        feed_items = materialize_temp(
            entries.filter(col("id").isNotNull()).select("feed", "id").distinct()
        )
        id_counts = (
            feed_items.groupBy("id")
            .agg(count("*").alias("reach"))
            .filter(col("reach") > 1)
        )
        shared = materialize(salted_join(feed_items, id_counts, ["id"]))

        # Spark also applies the rank limit before the shuffle, so large feeds do not cause skew.
        frequency_window = Window.partitionBy("feed").orderBy(desc("reach"), "id")
        ranked = shared.withColumn("rank", row_number().over(frequency_window))
        top_ids = materialize_temp(
            ranked.filter(
                col("rank") <= max(_COMMON_ID_COUNT_THRESHOLD + 1, min_shared - 1)
            )
            .withColumn("is_wide", col("reach") > _COMMON_ID_FEED_THRESHOLD)
            .withColumn("n_wide", count_if("is_wide").over(Window.partitionBy("feed")))
        )
        is_signature_id = (
            col("is_wide")
            & (col("n_wide") <= _COMMON_ID_COUNT_THRESHOLD)
            & lit(min_shared > 1)
        )
        excluded_ids = top_ids.filter(
            (col("rank") < min_shared) | is_signature_id
        ).select("feed", "id")
        feed_sizes = feed_items.groupBy("feed").agg(count("*").alias("n"))
        excluded_by_feed = excluded_ids.groupBy("feed").agg(
            collect_list("id").alias("held")
        )
        profiles = feed_sizes.join(excluded_by_feed, "feed", "left")

        rare_ids = materialize_temp(
            shared.join(excluded_ids, ["feed", "id"], "left_anti")
        )
        common_id_pairs = _find_candidate_pairs(
            top_ids.filter(is_signature_id), rare_ids, min_shared
        )
        all_pairs = _count_shared_ids(rare_ids).unionByName(
            common_id_pairs.withColumn("n_rare", lit(0))
        )
        pairs = materialize_temp(
            all_pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("n_rare").alias("n_rare"))
        )
        enriched = pairs
        for side in "ab":
            profile = profiles.toDF(f"feed_{side}", f"n_{side}", f"held_{side}")
            enriched = salted_join(enriched, profile, [f"feed_{side}"], keys_from=pairs)
        candidates = materialize(enriched)
    return _add_held_back(candidates, shared).filter(col("n_shared") >= min_shared)


def _find_candidate_pairs(
    common_ids: DataFrame, rare_ids: DataFrame, min_shared: int
) -> DataFrame:
    """Return candidate pairs whose rarest shared id may be in ``common_ids``.

    If both feeds exclude that id, they are joined on signatures of their rarest few shared ids.
    Enough more frequent ids must remain to reach ``min_shared``, which bounds the ranks to consider.
    """
    signature_size = min(_IDS_PER_SIGNATURE, min_shared)
    prefix = common_ids.filter(col("rank") > min_shared - signature_size)
    id_sets = prefix.groupBy("feed").agg(collect_list("id").alias("ids"))
    id_cols = [f"id{i}" for i in range(signature_size)]
    for id_col in id_cols:
        remaining_ids = F.filter("ids", lambda x: x > col(id_col))
        id_sets = id_sets.withColumn(id_col, explode("ids")).withColumn(
            "ids", remaining_ids
        )
    signatures = id_sets.select("feed", xxhash64(*id_cols).alias("id"))

    excluded_ids = common_ids.filter(col("rank") >= min_shared).select(
        "id", col("feed").alias("holder")
    )
    mixed_pairs = salted_join(
        excluded_ids, rare_ids.filter(col("reach") > _COMMON_ID_FEED_THRESHOLD), ["id"]
    )
    mixed_pairs = mixed_pairs.select(
        least("holder", "feed"), greatest("holder", "feed")
    )
    return _count_shared_ids(signatures).select(*_PAIR_COLUMNS).union(mixed_pairs)


def _count_shared_ids(feed_items: DataFrame) -> DataFrame:
    """Count the ids in ``feed_items`` shared by each pair of feeds, as ``n_rare``."""
    # Ids with the same set of feeds, identified by a 128-bit signature, are joined once and weighted.
    signature = [
        bit_xor(xxhash64(lit(seed), "feed")).alias(f"sign{seed}") for seed in (0, 1)
    ]
    distinct_sets = (
        feed_items.groupBy("id")
        .agg(count("*").alias("n_carriers"), *signature)
        .filter(col("n_carriers") > 1)
        .groupBy("n_carriers", "sign0", "sign1")
        .agg(F.min("id").alias("id"), count("*").alias("weight"))
    )
    weighted_items = salted_join(feed_items, distinct_sets, ["id"])

    # Split each id's feeds into blocks so that no single task generates all of its pairs.
    n_blocks = ceil(col("n_carriers") / _FEEDS_PER_BLOCK)
    feed_block = pmod(xxhash64("feed"), n_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), n_blocks - 1)).alias("block")
    left = weighted_items.select(
        "id", feed_block, col("feed").alias("feed_a"), "weight"
    )
    right = weighted_items.select("id", all_blocks, col("feed").alias("feed_b"))
    pairs = left.join(right, ["id", "block"]).filter(col("feed_a") < col("feed_b"))
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("weight").alias("n_rare"))


def _add_held_back(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Compute ``n_shared`` by looking up each feed's excluded ids in the other feed of the pair."""

    def build_lookup_keys(ids: Column, feed_col: str) -> Column:
        keys = transform(
            ids, lambda x: struct(col(feed_col).alias("feed"), x.alias("id"))
        )
        return coalesce(keys, array())

    keys_b = build_lookup_keys(col("held_a"), "feed_b")
    keys_a = build_lookup_keys(array_except("held_b", "held_a"), "feed_a")
    lookups = pairs.select(
        *_PAIR_COLUMNS, "n_a", "n_b", "n_rare", inline_outer(concat(keys_b, keys_a))
    )
    return (
        salted_join(lookups, shared, ["feed", "id"], "left")
        .groupBy(*_PAIR_COLUMNS, "n_a", "n_b")
        .agg((F.max("n_rare") + count("reach")).alias("n_shared"))
    )
