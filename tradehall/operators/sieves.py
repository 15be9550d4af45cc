"""Bloom filters that drop most non-matching rows of a large table at scan time, before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tradehall.operators.joins import Keys, aggregate, key_pairs
from tradehall.settings import block_rows, broadcast_bytes

# Each bitmap word is broadcast with its index. A bitmap below `_MIN_WORDS` is not worth the extra stages.
_WORD_BYTES = 16
_MIN_WORDS = 1024


def bloom_filter_bits(spark: SparkSession) -> int:
    """Return the bitmap size in bits that fits the session's broadcast limit, or 0 if the limit is too low."""
    num_words = broadcast_bytes(spark) // _WORD_BYTES
    return 64 * num_words if num_words >= _MIN_WORDS else 0


def bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Keys, num_partitions: int | None = None
) -> DataFrame:
    """Filter `df` to rows whose key may occur in `keys_df`, keeping all or none of each key's rows.

    Keys are hashed into a fixed-size bitmap, so more keys only raise the false positive rate.
    Key types must match on both sides. If `num_partitions` is given, the bitmap is built with
    that many partitions, regardless of the session's shuffle partition count.
    """
    if not (num_bits := bloom_filter_bits(df.sparkSession)):
        return df
    keys = key_pairs(on)
    probe_hash, build_hash = (
        f"pmod(xxhash64({', '.join(side)}), {num_bits})"
        for side in (keys, keys.values())
    )
    set_bits = keys_df.selectExpr(f"{build_hash} as bit").selectExpr(
        "bit", "shiftright(bit, 6) as sieve_position"
    )
    set_bits = (
        set_bits.repartition(num_partitions, "sieve_position")
        if num_partitions
        else set_bits
    )
    bitmap = aggregate(
        set_bits, "sieve_position", sieve_word="bit_or(shiftleft(1L, int(bit & 63)))"
    )
    is_set = f"shiftright({probe_hash}, 6) = sieve_position and bit_get(sieve_word, int({probe_hash} & 63)) = 1"
    return df.join(broadcast(bitmap), expr(is_set), "left_semi")


def prefilter_if_large(
    df: DataFrame, requests: DataFrame, on: Keys, max_rows: float
) -> DataFrame:
    """Bloom-filter `df` by the keys of `requests` if their row count bound, `max_rows`, exceeds one block."""
    return (
        bloom_filter(df, requests, on) if max_rows > block_rows(df.sparkSession) else df
    )
