"""Exact top-k partners per business by shared customers, without enumerating all pairs.

A customer of n businesses produces n * (n - 1) ordered pairs. That is cheap for a low-degree
customer but infeasible for a high-degree (*wide*) one, such as an agency account. Low-degree
customers are therefore expanded directly, while high-degree ones only generate top-k candidates:

* Businesses with the same set of high-degree customers (``profile``) have the same high-degree
  overlap with any other business, so that overlap is computed per profile.
* Sort each business's high-degree customers by descending degree and take each prefix (``trail``).
  If the last customer that A shares with B ends a prefix of B, every business with that prefix
  shares at least as many with A. Ties go to the smaller id, so only the ``k + 1`` smallest
  business ids per prefix can reach any top k through high-degree customers alone.

* A business's k-th largest low-degree overlap is a lower bound (``floor``). Shorter prefixes are
  pruned, as are pairs that stay below it even if they share all their high-degree customers.

Sets are compared by fingerprint (size and 128-bit hash), so none is collected into a single row.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import salted_join, split_join, union_all
from tillbook.operators.ranking import top_per_group
from tillbook.session import store, materialize_in_small_tasks

_PAIR = ["business_id", "other_business_id"]
_PROFILES = ["smaller", "larger"]
# Number of hash buckets for a business's high-degree customers of equal degree.
USER_RANGES = 256
# Estimated number of pairs per customer row. Used only for task sizing.
PAIR_FAN_OUT = 8


def top_partners(customers: DataFrame, k: int, wide_above: int = 32) -> DataFrame:
    """Find each business's top ``k`` partners from distinct ``(business_id, user_id)`` rows.

    Returns ``business_id``, ``other_business_id``, ``shared_users`` and ``peer_rank``.
    Customers of more than ``wide_above`` businesses are high-degree. This affects only performance.
    """
    user_degrees = customers.groupBy("user_id").agg(count("*").alias("reach"))
    high_degree_users = store(user_degrees.filter(col("reach") > wide_above))
    if high_degree_users.isEmpty():
        overlaps = _count_low_degree_overlaps(customers)
    else:
        low_degree_pairs = _count_low_degree_overlaps(
            split_join(customers, high_degree_users, ["user_id"], "left_anti")
        )
        overlaps = _add_high_degree_overlaps(
            low_degree_pairs, split_join(customers, high_degree_users, ["user_id"]), k
        )
    return top_per_group(
        overlaps, ["business_id"], _partner_sort_order(), k, "peer_rank"
    )


def _partner_sort_order() -> list[Column]:
    return [desc("shared_users"), asc("other_business_id")]


def _count_low_degree_overlaps(customers: DataFrame) -> DataFrame:
    """Count shared customers per business pair. Each customer must have few businesses."""
    businesses_by_user = customers.groupBy("user_id").agg(
        collect_list("business_id").alias("merchants")
    )
    return (
        businesses_by_user.select(
            explode("merchants").alias("business_id"), "merchants"
        )
        .select("business_id", explode("merchants").alias("other_business_id"))
        .filter(col("business_id") != col("other_business_id"))
        .groupBy(*_PAIR)
        .agg(count("*").alias("shared_users"))
    )


def _add_high_degree_overlaps(
    low_degree_pairs: DataFrame, high_degree_customers: DataFrame, k: int
) -> DataFrame:
    """Add high-degree customers to the pair counts, and add the top pairs linked only by them."""
    profiles = store(
        high_degree_customers.groupBy("business_id").agg(
            _user_set_fingerprint().alias("profile")
        )
    )
    prefixes = store(
        split_join(
            _with_prefix_fingerprints(high_degree_customers), profiles, ["business_id"]
        )
    )
    members = prefixes.select("profile", "user_id").distinct()
    low_degree_pairs = store(low_degree_pairs)
    top_pairs = top_per_group(
        low_degree_pairs, ["business_id"], _partner_sort_order(), k, "position"
    )
    lower_bounds = top_pairs.filter(col("position") == k).select(
        "business_id", "shared_users"
    )
    business_bounds = split_join(
        profiles, lower_bounds.toDF("business_id", "floor"), ["business_id"], "left"
    )
    business_bounds = store(business_bounds.fillna(0, subset=["floor"]))
    lower_bound = col("floor")

    top_per_prefix = top_per_group(
        prefixes, ["trail"], ["business_id"], k + 1, "position"
    ).select(
        "user_id",
        col("business_id").alias("other_business_id"),
        col("profile").alias("other_profile"),
        col("trail.size").alias("other_length"),
    )
    profile_bounds = business_bounds.groupBy("profile").agg(
        F.min(lower_bound).alias("floor")
    )
    probes = split_join(prefixes, profile_bounds, ["profile"]).filter(
        col("trail.size") >= lower_bound
    )
    probes = probes.select("profile", "user_id", lower_bound).distinct()
    candidates = split_join(probes, top_per_prefix, ["user_id"])
    candidates = candidates.filter(col("other_length") >= lower_bound)
    candidates = candidates.select(
        "profile", "other_business_id", "other_profile"
    ).distinct()
    candidates = _with_shared_wide(candidates, members).withColumn(
        "shared_users", col("wide")
    )
    top_candidates = top_per_group(
        candidates, ["profile"], _partner_sort_order(), k + 1, "position"
    )
    high_degree_pairs = split_join(profiles, top_candidates, ["profile"])

    other_profiles = profiles.toDF("other_business_id", "other_profile")
    low_degree_pairs = split_join(
        low_degree_pairs, business_bounds, ["business_id"], "left"
    )
    low_degree_pairs = split_join(
        low_degree_pairs, other_profiles, ["other_business_id"], "left"
    )
    max_profile_overlap = least("profile.size", coalesce("other_profile.size", lit(0)))
    low_degree_pairs = low_degree_pairs.filter(
        lower_bound.isNull()
        | (col("shared_users") + max_profile_overlap >= lower_bound)
    )
    total_overlap = col("shared_users") + col("wide")
    pair_totals = _with_shared_wide(low_degree_pairs, members).withColumn(
        "shared_users", total_overlap
    )

    return (
        union_all(
            pairs.select(*_PAIR, "shared_users")
            for pairs in (pair_totals, high_degree_pairs)
        )
        .filter(col("business_id") != col("other_business_id"))
        .groupBy(*_PAIR)
        .agg(F.max("shared_users").alias("shared_users"))
    )


def _with_prefix_fingerprints(high_degree_customers: DataFrame) -> DataFrame:
    """Add ``trail``, the fingerprint of the prefix ending at each row's customer.

    A business's customers are split into buckets that are sorted independently. Only one summary
    row per bucket enters the business-level window.
    """
    keys = ["business_id", "reach", "stretch"]
    bucketed = high_degree_customers.withColumn(
        "stretch", pmod(xxhash64("user_id"), lit(USER_RANGES))
    )
    business_window = Window.partitionBy("business_id").orderBy(
        desc("reach"), "stretch"
    )
    preceding_window = business_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_prefixes = (
        bucketed.groupBy(*keys)
        .agg(_user_set_fingerprint().alias("users"))
        .select(
            *keys, _merge_fingerprints(col("users"), preceding_window).alias("users")
        )
    )
    running_window = Window.partitionBy(*keys).orderBy(col("user_id").asc_nulls_first())
    return (
        union_all([bucketed.withColumn("users", _user_fingerprint()), bucket_prefixes])
        .select(
            "business_id",
            "user_id",
            _merge_fingerprints(col("users"), running_window).alias("trail"),
        )
        .dropna(subset=["user_id"])
    )


def _user_fingerprint() -> Column:
    """Fingerprint the set containing only this row's user. Fingerprints sort by set size first."""
    hashes = [xxhash64(lit(half), "user_id").alias(half) for half in ("high", "low")]
    return struct(lit(1).cast("long").alias("size"), *hashes)


def _user_set_fingerprint() -> Column:
    return _merge_fingerprints(_user_fingerprint())


def _merge_fingerprints(
    fingerprints: Column, window: WindowSpec | None = None
) -> Column:
    """Fingerprint the union of the disjoint sets in a group or window frame."""
    agg_funcs = {"size": F.sum, "high": bit_xor, "low": bit_xor}
    fields = {
        name: agg_func(fingerprints[name]) for name, agg_func in agg_funcs.items()
    }
    return struct(
        *((c.over(window) if window else c).alias(name) for name, c in fields.items())
    )


def _with_shared_wide(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``wide``, the number of users in both ``profile`` and ``other_profile``.

    The smaller profile's users are looked up in the larger, once for each pair of profiles.
    """
    left = col("profile")
    right = col("other_profile")
    both_present = left.isNotNull() & right.isNotNull()
    ordered_profiles = {
        "smaller": when(both_present, least(left, right)),
        "larger": greatest(left, right),
    }
    pairs = materialize_in_small_tasks(
        pairs.withColumns(ordered_profiles), PAIR_FAN_OUT
    )
    profile_pairs = pairs.select(*_PROFILES).distinct()
    smaller_members = split_join(
        profile_pairs, members.toDF("smaller", "user_id"), ["smaller"]
    )
    larger_members = members.toDF("larger", "user_id")
    shared_members = split_join(
        smaller_members, larger_members, larger_members.columns, "left_semi"
    )
    counts = store(shared_members.groupBy(*_PROFILES).agg(count("*").alias("wide")))
    # Salt the join to avoid skew: most pairs have the same few profiles, or a null profile.
    return salted_join(pairs, counts, _PROFILES, "left").fillna(0, subset=["wide"])
