"""Join helpers that decide whether to broadcast based on measured data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_KEY = "spark.shelfcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of numeric, date and string columns."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return F.zeroifnull(F.sum(sum(string_sizes, F.lit(16 * len(df.columns)))))


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is within the broadcast threshold.

    Larger DataFrames use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    if size_bytes is None:
        size_bytes = df.agg(estimate_size_bytes(df)).first()[0]
    return (
        F.broadcast(df)
        if size_bytes <= _get_broadcast_threshold(df)
        else df.hint("merge")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join against a materialized ``keys_df`` without shuffling most rows.

    If the keys are too large to broadcast, a Bloom filter with two bits set per key is broadcast instead.
    Only rows that pass the filter can match, so only those go through the exact sort-merge join.
    """
    join_keys = keys_df.columns
    threshold = _get_broadcast_threshold(df)
    if keys_df.agg(estimate_size_bytes(keys_df)).first()[0] <= threshold:
        return df.join(F.broadcast(keys_df), join_keys, how)
    if df.select(join_keys).dtypes != keys_df.dtypes:
        return df.join(keys_df.hint("merge"), join_keys, how)
    key_hash = F.xxhash64(*join_keys)
    one = F.expr("1L")
    bit1, bit2 = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        for shift in (52, 58)
    )
    word_index = F.pmod(key_hash, F.lit(threshold // 32 + 1)).alias("_word")
    mask = bit1.bitwiseOR(bit2)
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(bloom_filter, "_word", "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    joined = (
        probed.filter(may_match)
        .drop("_word", "_bits")
        .join(keys_df.hint("merge"), join_keys, how)
    )
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(probed.filter(~may_match).drop("_word", "_bits"))
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
