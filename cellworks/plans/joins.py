"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.plans.sizing import SizedFrame, checkpoint_sized, shuffle_partitions
from cellworks.plans.skew import HotKeys

MAX_LITERAL_KEYS = 32
MAX_FAN_OUT_IN_PLACE = 10_000
MAX_COMMON_KEYS = 500_000


def lookup_join(
    facts: DataFrame, lookup: SizedFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise each hot key of ``facts`` is
    salted across tasks in proportion to its row count, and only those keys' lookup rows are
    replicated. That path reads ``facts`` twice. ``how`` is inner, left, left_semi or left_anti.
    """
    if lookup.fits_broadcast:
        return facts.join(lookup.join_side(), list(join_keys), how)
    hot_keys = HotKeys(facts, join_keys)
    if not hot_keys:
        return facts.join(lookup.join_side(), list(join_keys), how)
    replicated_lookup = hot_keys.replicate(lookup.frame).hint("merge")
    return (
        hot_keys.scatter(facts)
        .join(replicated_lookup, [*join_keys, "salt"], how)
        .drop("salt")
    )


def is_common_key(facts: SizedFrame) -> Column:
    """Return an ``is_common`` aggregate that flags up to ``MAX_COMMON_KEYS`` frequent ``facts`` keys."""
    return (F.count("*") >= facts.rows / MAX_COMMON_KEYS).alias("is_common")


def long_tail_join(
    facts: DataFrame, lookup: SizedFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join materialized ``facts`` to a lookup with one row per key, such as a growing vocabulary.

    Only the rows flagged by ``is_common_key`` are broadcast, and they match most of the facts.
    The remaining keys, none of which is hot, use a sort-merge join.
    """
    common_lookup = checkpoint_sized(lookup.frame.where("is_common"))
    joined = lookup_join(facts, common_lookup, join_keys)
    if common_lookup.rows == lookup.rows:
        return joined
    rare_lookup = lookup.frame.where(~F.col("is_common")).hint("merge")
    return joined.unionByName(
        lookup_join(facts, common_lookup, join_keys, "left_anti").join(
            rare_lookup, list(join_keys)
        )
    )


def push_down_prefix_filter(
    facts: DataFrame, key: str, requests: SizedFrame, prefix: str
) -> DataFrame:
    """Filter ``facts`` to rows whose key starts with a requested ``prefix``.

    The predicate uses literals so that it is pushed down to the scan, where a table sorted by key
    reads only the row groups that can match. With more than ``MAX_LITERAL_KEYS`` requests,
    ``facts`` is returned unchanged.
    """
    if requests.rows > MAX_LITERAL_KEYS:
        return facts
    prefixes = requests.frame.select(prefix).dropna().head(MAX_LITERAL_KEYS)
    predicates = (F.startswith(key, F.lit(value)) for (value,) in prefixes)
    return facts.where(reduce(or_, predicates, F.lit(False)))


def filter_requested_keys(
    facts: DataFrame, requests: SizedFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``facts`` whose key appears in ``requests``. Both sides may have hot keys."""
    if not requests.fits_broadcast:
        requests = checkpoint_sized(requests.frame.select(*join_keys).distinct())
    return lookup_join(facts, requests, join_keys, "left_semi")


def fan_out_join(
    results: DataFrame, requests: SizedFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each request to all ``results`` with the same key. Both sides may have hot keys.

    If ``requests`` is too large to broadcast, it is hashed into buckets, and results are replicated
    only to the buckets that request their key. Replicas therefore never outnumber the output rows.
    """
    num_partitions = shuffle_partitions(results.sparkSession)
    if requests.fits_broadcast:
        # Spark sizes tasks by their input, but here a few input rows can produce a large output.
        has_high_fan_out = requests.rows > MAX_FAN_OUT_IN_PLACE
        return lookup_join(
            results.repartition(num_partitions) if has_high_fan_out else results,
            requests,
            join_keys,
        )
    bucket = F.pmod(F.xxhash64(*requests.frame.columns), F.lit(num_partitions))
    bucketed_requests = requests.select("*", bucket.alias("lane"))
    key_buckets = checkpoint_sized(
        bucketed_requests.frame.select(*join_keys, "lane").distinct()
    )
    replicated_results = lookup_join(
        checkpoint_sized(results).frame, key_buckets, join_keys
    )
    return lookup_join(
        replicated_results, bucketed_requests, [*join_keys, "lane"]
    ).drop("lane")
