"""Skew-aware joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.runtime.scratch import materialize
from tenderhouse.runtime.sizing import (
    SPLITS_PER_PARTITION,
    estimated_bytes,
    shuffle_partitions,
)

# Tables up to this size are worth broadcasting even when automatic broadcast joins are disabled.
TINY_TABLE_BYTES = 256 * 1024

# Maximum size of a broadcast Bloom filter, in 64-bit words.
BLOOM_WORDS = 1 << 20


def is_broadcastable(df: DataFrame, broadcast_bytes: int = TINY_TABLE_BYTES) -> bool:
    """Return whether ``df`` fits the session's broadcast threshold or ``broadcast_bytes``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= max(broadcast_bytes, threshold)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the key columns from the left side."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_key: str | None = None,
    broadcast_bytes: int = TINY_TABLE_BYTES,
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, avoiding skew: broadcast a small lookup, otherwise salt.

    A lookup estimated to be too large is materialized and measured first. Filters and aggregates
    often produce far less data than estimated, and a broadcast avoids shuffling ``df``.
    """
    if not is_broadcastable(lookup_df, broadcast_bytes):
        lookup_df = materialize(lookup_df)
        if not is_broadcastable(lookup_df, broadcast_bytes):
            return salted_join(df, lookup_df, on, how, row_key, size)
    return df.join(F.broadcast(lookup_df), list(on), how)


def bounded_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``df``, already bounded by a limit, to a ``lookup_df`` with one row per key.

    A large lookup is filtered with a broadcast semi join, so it is never shuffled.
    """
    if not is_broadcastable(lookup_df):
        df = materialize(df)
        lookup_df = lookup_df.join(F.broadcast(df), list(on), "left_semi")
    return df.join(F.broadcast(lookup_df), list(on), "left")


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is missing from ``lookup_df`` ahead of a shuffle join.

    Uses a fixed-size Bloom filter, so matching rows are never dropped, but the false positive rate
    rises beyond roughly ten million lookup keys. ``how="anti"`` returns the dropped rows instead.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _find_hot_keys(counts_df: DataFrame, on: Sequence[str], size: str) -> DataFrame:
    """Return the hot keys and the number of salt buckets (``_salts``) each needs.

    A hot key holds over ``1 / num_splits`` of the rows, so fewer than ``num_splits`` are returned.
    """
    num_splits = SPLITS_PER_PARTITION * shuffle_partitions(counts_df.sparkSession)
    share = F.col(size) / counts_df.agg(F.sum(size)).scalar()
    return counts_df.select(*on, F.ceil(share * num_splits).alias("_salts")).filter(
        F.col("_salts") > 1
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_key: str | None = None,
    size: str | None = None,
) -> DataFrame:
    """Shuffle join ``df`` to ``lookup_df``, salting each hot key in proportion to its row count.

    Only lookup rows for hot keys are replicated. Null keys never match, but an outer join still
    shuffles them, so they are salted too. The salt is a hash rather than a random number, which
    keeps task retries deterministic. Pass a unique ``row_key`` column to avoid hashing all
    columns. If ``lookup_df`` already has the row count per key, pass that column as ``size`` to
    skip counting ``df``.
    """
    counts_df = lookup_df if size else df.groupBy(*on).agg(F.count("*").alias("_rows"))
    hot_keys_df = F.broadcast(
        materialize(_find_hot_keys(counts_df, on, size or "_rows"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(row_key or "*", F.spark_partition_id()), num_salts)
    salted_df = null_safe_join(df, hot_keys_df, on, "left").withColumn("_salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = null_safe_join(lookup_df, hot_keys_df, on, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
