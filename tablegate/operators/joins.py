"""Skew-tolerant joins for data where one bucket, folder or key accounts for a large share of the rows."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, xxhash64

from tablegate.sources.workspace import (
    can_broadcast,
    is_small,
    materialize,
    materialize_if_large,
)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join that stays eligible for adaptive query execution's skew handling.

    Spark splits a skewed partition only if both sides come directly from their own shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the same keys, before or
    after the join, silently disables this. Adding a hash of the keys to the join condition gives the join a
    partitioning that no other operator shares, and sorts faster than keys with long common prefixes.
    In a left join, put the potentially skewed side on the left. A small side is still broadcast.
    """
    aliases = {name: f"_right_{name}" for name in on}
    right = right.withColumnsRenamed(aliases)
    equal = equal_null if nulls_match else operator.eq
    hash_condition = xxhash64(*on) == _hash_keys_with_cast(
        left, on, right, list(aliases.values())
    )
    key_conditions = [equal(col(name), col(alias)) for name, alias in aliases.items()]
    return left.join(right, [hash_condition, *key_conditions], how).drop(
        *aliases.values()
    )


def prefilter_facts(
    facts: DataFrame, probes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most facts whose join keys are not in ``probes``, if that is possible without shuffling the facts.

    If the hashes of the probe keys are small enough to broadcast, a semi-join filters the facts at the
    scan. Otherwise the facts are returned unchanged. Matching facts are never dropped.
    """
    key_hashes = probes.select(
        _hash_keys_with_cast(facts, on, probes, on).alias("_wanted")
    )
    if not is_small(key_hashes):
        key_hashes = materialize(key_hashes.distinct())
    return (
        facts.join(key_hashes, xxhash64(*on) == col("_wanted"), "left_semi")
        if can_broadcast(key_hashes)
        else facts
    )


def can_prefilter(probes: DataFrame, on: Sequence[str]) -> bool:
    """Return whether ``probes`` has few enough keys for :func:`prefilter_facts` to filter by them."""
    return prefilter_facts(probes, probes, on) is not probes


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a lookup table to a large fact table, preserving duplicate facts.

    The lookup's size is checked first. If it is too large to broadcast, its key hashes may still be small enough
    to filter out most unmatched facts before the shuffle.
    """
    lookup = materialize_if_large(lookup)
    if how != "left" and not (is_small(facts) or can_broadcast(lookup)):
        facts = prefilter_facts(facts, lookup, on)
    return spread_join(facts, lookup, on, how, nulls_match)


def join_fact_summary(
    probes: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join ``probes`` to the summary of the facts with the same join keys. Unmatched rows get nulls."""
    return spread_join(
        probes, summarize(prefilter_facts(facts, probes, on)), on, "left"
    )


def anti_join(df: DataFrame, history: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose keys are not in ``history``. If ``df`` is small, a large history is scanned but not shuffled."""
    if not is_small(history):
        df = materialize_if_large(df)
        history = prefilter_facts(history, df, on)
    return spread_join(df, history, on, "left_anti")


def _hash_keys_with_cast(
    model: DataFrame, model_keys: Sequence[str], df: DataFrame, keys: Sequence[str]
) -> Column:
    """Hash the keys of ``df`` cast to the key types of ``model``, since equal int and long values hash differently."""
    source_types = dict(df.dtypes)
    model_types = dict(model.dtypes)
    key_types = (
        (name, model_types[model_key]) for name, model_key in zip(keys, model_keys)
    )
    return xxhash64(
        *(
            name if source_types[name] == dtype else col(name).try_cast(dtype)
            for name, dtype in key_types
        )
    )
