"""Bloom filters as DataFrames, built and read with SQL functions only.

A filter is a table of (word, bits): a key hashes to one 64-bit word and to
three bits in it. A table has at most `words` rows, so broadcasting one is safe
at any input size: a filter that holds too many keys answers "maybe" more
often, which costs time but never a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import free_name

#: Words of a filter: 67 million bits, about 40 MB once broadcast.
WORDS = 1 << 20


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: Column) -> list[Column]:
    """Three places in a word, from hash bits that the word number does not use."""
    return [F.shiftrightunsigned(F.xxhash64(key), 40 + 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(3)]


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)


def filter_of(df: DataFrame, key: Column, words: int = WORDS) -> DataFrame:
    """A filter that holds every non-NULL key of `df`."""
    first, second, third = (_mask(bit) for bit in _bits(key))
    return (
        df.where(key.isNotNull())
        .select(_word(key, words).alias("word"), first.bitwiseOR(second).bitwiseOR(third).alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def filter_of_repeated(df: DataFrame, key: Column, words: int = WORDS) -> DataFrame:
    """A filter that holds every key found in two or more rows of `df`, and few others."""
    return (
        df.where(key.isNotNull())
        .select(_word(key, words).alias("word"), F.explode(F.array_distinct(F.array(*_bits(key)))).alias("bit"))
        .groupBy("word", "bit")
        .count()
        .where("count > 1")
        .groupBy("word")
        .agg(F.bit_or(_mask(F.col("bit"))).alias("bits"))
    )


def with_maybe(df: DataFrame, key: Column, held: DataFrame, name: str, words: int = WORDS) -> DataFrame:
    """Adds the boolean column `name`: false only if the filter surely lacks the key."""
    word, bits = free_name(df.columns, "filter_word"), free_name(df.columns, "filter_bits")
    held = held.select(F.col("word").alias(word), F.col("bits").alias(bits))
    first, second, third = (F.getbit(F.col(bits), bit) for bit in _bits(key))
    found = F.coalesce((first + second + third) == 3, F.lit(False))
    joined = df.join(F.broadcast(held), _word(key, words) == F.col(word), "left")
    return joined.select(*(df[column] for column in df.columns), found.alias(name))
