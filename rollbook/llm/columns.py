"""Column expressions and joins shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.scaling.joins import apply_bloom_filter, splittable_join
from rollbook.scaling.lookups import is_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000

_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def tokenize_words(text: Column | str, pattern: str = WORD) -> Column:
    """Split text into an array of words, which is empty for null text."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.size(tokenize_words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a named column's expression into a lambda, re-evaluating it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def positional_ngram_hashes(words: Column, n: int) -> Column:
    """Hash the word n-gram at each position, packing the hash into the high bits and the position into the low bits.

    The packed values sort by hash, then by position. The last n-grams are truncated at the end of the text.
    """

    def pack_hash(word: Column, position: Column) -> Column:
        ngram_hash = F.xxhash64(
            word, *(F.get(words, position + offset) for offset in range(1, n))
        )
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    return F.transform(words, pack_hash)


def hash_of(placed: Column | str) -> Column:
    """Extract the hash from a value packed by ``positional_ngram_hashes``."""
    return F.shiftright(placed, _POSITION_BITS)


def unpack_position(placed: Column | str) -> Column:
    """Extract the position from a value packed by ``positional_ngram_hashes``."""
    return F.pmod(placed, F.lit(2**_POSITION_BITS)).cast("int")


def surrogate_row_key() -> Column:
    """Build a compact key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small, else a splittable shuffle join. It must be cheap to re-read."""
    if is_small(lookup_df, MAX_BROADCAST_ROWS):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return splittable_join(df, lookup_df, keys, how)


def selective_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like an inner ``adaptive_join``, for when few rows match. A Bloom filter drops most others before any shuffle."""
    if is_small(lookup_df, MAX_BROADCAST_ROWS):
        return df.join(F.broadcast(lookup_df), list(keys))
    return splittable_join(apply_bloom_filter(df, lookup_df, keys), lookup_df, keys)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns and nest the whole input row in the struct ``row`` to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
