"""Bloom filter prefiltering, which keeps most unmatched rows out of a join's shuffle.

The other side's join keys are broadcast as a Bloom filter of bounded size. It is selective up to
about ten million keys. Beyond that, false positives increase, but there are never false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, stored one per row.
_FILTER_WORDS = 1 << 20


def flag_possible_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's key is definitely not in ``keys``."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_FILTER_WORDS)).alias("_word")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(bits, F.lit(64)).cast("int")
        )
        for bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.select(*df.columns, may_match.alias(flag_col))


def split_possible_matches(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not."""
    flagged = flag_possible_matches(df, keys, "_possible")
    return tuple(
        flagged.filter(cond).drop("_possible")
        for cond in ("_possible", "NOT _possible")
    )
