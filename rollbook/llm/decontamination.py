"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A text's fingerprints are the minimum k-gram hash in each window of w k-grams. As long as k + w - 1 does not exceed the
passage length, a passage has the same fingerprint at the same offset wherever it occurs, so no match is missed even
though only about 2 / (w + 1) of a document's k-grams are looked up. Each fingerprint shared with a benchmark item is
then extended to the surrounding words, which are compared exactly. Everything here runs in the JVM.

Items shorter than a passage are bucketed by length, and each bucket uses its own smaller k and w. The denser document
fingerprints this requires are prefiltered with a bitmap before the explode, so only likely matches become rows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    hash_of,
    selective_join,
    adaptive_join,
    let,
    pack_row,
    positional_ngram_hashes,
    unpack_position,
    surrogate_row_key,
    tokenize_words,
)
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize

# Words consist of digits, ASCII letters and non-ASCII characters. Java regexes check listed characters with one table
# lookup, but check multiple ranges through a chain of calls, which is many times slower on an executor with many cores.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

_BITMAP_SLOTS_PER_KEY = 256
_MAX_BITMAP_SLOTS = 2**20


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for contamination detection.

    A passage is any ``passage_words`` consecutive words of an item, or the entire item if it is shorter. A document is
    contaminated if passages cover at least ``1 / one_word_in`` of its words. ``gram_words`` affects only
    performance, not the result.
    """

    passage_words: int = 13
    one_word_in: int = 20
    gram_words: int = 5


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters for passages of at least ``k + w - 1`` words.

    ``sieve`` is an optional bitmap filter with a 1 in the slot of each passage fingerprint.
    """

    k: int
    w: int
    sieve: bytes | None = None

    def fingerprints(self, words: Column) -> Column:
        def is_in_bitmap(gram: Column) -> Column:
            slot = F.pmod(hash_of(gram), F.lit(len(self.sieve)))
            return F.substring(F.lit(self.sieve), slot + 1, 1) == F.lit(b"\x01")

        def drop_consecutive_duplicates(minima: Column) -> Column:
            return F.filter(
                minima, lambda gram, i: ~gram.eqNullSafe(F.get(minima, i - 1))
            )

        selected_grams = let(winnow(words, self.k, self.w), drop_consecutive_duplicates)
        return (
            selected_grams
            if self.sieve is None
            else F.filter(selected_grams, is_in_bitmap)
        )


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``passages``, ``items`` and ``contaminated`` for each document.

    ``passages`` holds the word ranges of all matches, ``n_hit`` counts the words they cover, and ``items`` lists the
    matched ``item_id`` values as sorted strings. Matching is case-insensitive for A to Z only. Null text in either
    input has no words. Items that share an id are treated as one item, and a null id is treated as ``''``.
    """
    word_counts = documents.select(
        surrogate_row_key().alias("key"),
        F.size(tokenize_words("text", WORD)).cast("bigint").alias("n_words"),
    )
    passages, schemes = _extract_benchmark_passages(benchmark, config)
    unique_passages, item_sets = _group_passages_by_item_set(passages)
    matches = _find_matching_documents(documents, unique_passages, schemes, config)
    document_items = adaptive_join(
        matches.select("key", F.explode("holders").alias("holders")),
        item_sets,
        ["holders"],
    )
    matched_items = document_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return adaptive_join(
        word_counts,
        materialize(matches.drop("holders").join(matched_items, "key")),
        ["key"],
        "left",
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that ``compute_benchmark_overlap`` would flag as contaminated."""
    passages, schemes = _extract_benchmark_passages(
        benchmark.select(F.lit("").alias("item_id"), "text"), config
    )
    matches = _find_matching_documents(
        documents, passages.withColumnRenamed("item", "holders"), schemes, config
    )
    contaminated_keys = matches.where("contaminated").select("key")
    return adaptive_join(
        pack_row(documents, key=surrogate_row_key()),
        contaminated_keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def winnow(words: Column, k: int, w: int) -> Column:
    """Return the minimum hash in the window of ``w`` k-grams starting at each position, taking the leftmost on ties."""

    def sliding_min(grams: Column) -> Column:
        return F.transform(
            grams,
            lambda gram, start: F.least(
                gram, *(F.get(grams, start + i) for i in range(1, w))
            ),
        )

    return (
        let(positional_ngram_hashes(words, k), sliding_min)
        if w > 1
        else positional_ngram_hashes(words, k)
    )


def _tokenize_lowercase() -> Column:
    return tokenize_words(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase), WORD
    )


def _group_passages_by_item_set(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct passages, each with a 128-bit id of its item set (``holders``), and the items in each set.

    When many items share an instruction, this joins to those items once per document instead of once per passage.
    """
    item_set_id = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
            for half in ("low", "high")
        )
    )
    unique_passages = materialize(
        passages.groupBy(passages.drop("item").columns).agg(
            item_set_id.alias("holders")
        )
    )
    representatives = unique_passages.groupBy("holders").agg(
        F.min("passage").alias("passage")
    )
    return unique_passages, materialize(
        splittable_join(passages, representatives, ["passage"]).select(
            "holders", "item"
        )
    )


def _find_matching_documents(
    documents: DataFrame,
    passages: DataFrame,
    schemes: list[_WinnowingScheme],
    config: OverlapConfig,
) -> DataFrame:
    """Return one row per distinct document that contains any of the deduplicated ``passages``."""
    anchors = materialize(passages.select("fingerprint", "offset", "length").distinct())
    start = F.col("position") - F.col("offset")
    candidates = (
        selective_join(
            _fingerprint_documents(documents, schemes, config.passage_words),
            anchors,
            ["fingerprint"],
        )
        .where(start >= 0)
        .select(
            "key",
            "n_words",
            F.struct(
                start.alias("start"), (start + F.col("length")).alias("end")
            ).alias("range"),
            _concat_word_slice(
                "context",
                F.greatest(start - F.col("context_start"), F.lit(0)),
                F.col("length"),
            ).alias("passage"),
        )
    )
    return materialize(
        selective_join(candidates, passages.select("passage", "holders"), ["passage"])
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.collect_set("range")).alias("passages"),
            F.collect_set("holders").alias("holders"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("passages")))
        .withColumn(
            "contaminated", config.one_word_in * F.col("n_hit") >= F.col("n_words")
        )
        .drop("n_words")
    )


def _extract_benchmark_passages(
    benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, list[_WinnowingScheme]]:
    """Return each item's fingerprinted passages and the winnowing scheme of each non-empty length bucket.

    Each bucket's minimum length is half that of the previous bucket, rounded up.
    """
    schemes, min_length = {}, config.passage_words
    while min_length not in schemes:
        k = min(config.gram_words, min_length // 2 + 1)
        schemes[min_length], min_length = (
            _WinnowingScheme(k, min_length - k + 1),
            (min_length + 1) // 2,
        )
    items = materialize(
        benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")),
            _tokenize_lowercase(),
        )
        .toDF("item", "words")
        .withColumn("length", F.least(F.size("words"), F.lit(config.passage_words)))
    ).where("length > 0")
    length_bucket = F.coalesce(
        *(F.when(F.col("length") >= min_length, min_length) for min_length in schemes)
    )
    bucket_counts = dict(sorted(items.groupBy(length_bucket).count().collect()))

    minima_by_bucket = [
        F.when(
            length_bucket == min_length,
            winnow(F.col("words"), *schemes[min_length][:2]),
        )
        for min_length in bucket_counts
    ]
    minima = F.slice(
        F.coalesce(*minima_by_bucket, _empty_ngram_array()),
        1,
        F.size("words") - F.col("length") + 1,
    )
    passage_starts = items.withColumn("minima", minima).select(
        "*", F.posexplode_outer("minima").alias("start", "gram")
    )
    passages = passage_starts.select(
        "item",
        "length",
        _concat_word_slice("words", F.col("start"), F.col("length")).alias("passage"),
        hash_of("gram").alias("fingerprint"),
        (unpack_position("gram") - F.col("start")).alias("offset"),
    )
    passages = materialize(passages.distinct())

    def add_bitmap_filter(min_length: int) -> _WinnowingScheme:
        bitmap = bytearray(
            min(_BITMAP_SLOTS_PER_KEY * bucket_counts[min_length], _MAX_BITMAP_SLOTS)
        )
        slots = (
            passages.where(length_bucket == min_length)
            .select(F.pmod("fingerprint", F.lit(len(bitmap))))
            .distinct()
        )
        for (slot,) in slots.collect():
            bitmap[slot] = 1
        return schemes[min_length]._replace(sieve=bytes(bitmap))

    return passages, [
        (
            schemes[min_length]
            if min_length == config.passage_words
            else add_bitmap_filter(min_length)
        )
        for min_length in bucket_counts
    ]


def _fingerprint_documents(
    documents: DataFrame, schemes: list[_WinnowingScheme], context_radius: int
) -> DataFrame:
    """Return one row per fingerprint, with the surrounding words that a matching passage could span."""

    def attach_fingerprints(words: Column) -> Column:
        grams = F.concat(
            _empty_ngram_array(), *(scheme.fingerprints(words) for scheme in schemes)
        )
        return F.struct(words.alias("words"), grams.alias("grams"))

    context_start = F.greatest(unpack_position("gram") - context_radius, F.lit(0))
    return (
        documents.select(
            surrogate_row_key().alias("key"),
            let(_tokenize_lowercase(), attach_fingerprints).alias("text"),
        )
        .select("key", "text.*")
        # A plain explode would add a filter for empty arrays, which would winnow every text a second time.
        .select("key", "words", F.explode_outer("grams").alias("gram"))
        .select(
            "key",
            F.size("words").alias("n_words"),
            hash_of("gram").alias("fingerprint"),
            unpack_position("gram").alias("position"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * context_radius).alias("context"),
        )
    )


def _empty_ngram_array() -> Column:
    return F.array().cast("array<bigint>")


def _concat_word_slice(words_column: str, start: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice(words_column, start + 1, length))


def _count_covered_words(sorted_ranges: Column) -> Column:
    def merge_range(acc: Column, word_range: Column) -> Column:
        max_end = F.greatest(acc[1], word_range["end"])
        return F.array(
            acc[0] + max_end - F.greatest(acc[1], word_range["start"]), max_end
        )

    return F.aggregate(sorted_ranges, F.array(F.lit(0), F.lit(0)), merge_range)[0].cast(
        "bigint"
    )
