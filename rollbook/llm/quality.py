"""Quality filtering with interpretable rules over text statistics: two fixed rules, then a learned decision list.

Statistics and rules are native Spark expressions, so evaluating a corpus takes one scan with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    WORD,
    hash_of,
    let,
    positional_ngram_hashes,
    unpack_position,
    text_or_empty,
    tokenize_words,
)
from rollbook.llm.corpus import sample_labelled_documents
from rollbook.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from rollbook.scaling.joins import get_shuffle_partitions
from rollbook.storage import materialize

MAX_LABELLED_ROWS = 20_000
REPEAT_WINDOW = 3
SYMBOLS = r"[#*$%&|<>]"

# Regardless of the labels, a text needs at least 50 words, with at most half of them in repeated n-grams.
BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=49),)),
    Rule((Condition("repeated_word_share", above=True, threshold=0.5),)),
)


def compute_text_counts(text: Column | str = "text") -> Column:
    """Return a struct of counts over the whole text, all 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in any trigram that occurs more than once.
    """
    text = text_or_empty(text)

    def build_counts(words: Column, lines: Column, stripped_text: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(stripped_text, F.lit(SYMBOLS)),
            "n_capitals": F.regexp_count(stripped_text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(stripped_text, F.lit("[0-9]")),
            "n_stops": F.regexp_count(stripped_text, F.lit("[.!?]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # Stripping lowercase letters and spaces leaves few characters, which keeps the regex counts fast.
    parts = F.struct(
        tokenize_words(text), lines_with_words, F.regexp_replace(text, "[a-z ]+", "")
    )
    return let(
        parts, lambda bound: build_counts(bound["col1"], bound["col2"], bound["col3"])
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams. Duplicates are found by sorting all hashes, then the few candidate n-grams."""

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            def has_equal_neighbor(value: Column, i: Column) -> Column:
                return (key(value) == key(F.get(ordered, i - 1))) | (
                    key(value) == key(F.get(ordered, i + 1))
                )

            return F.filter(ordered, has_equal_neighbor)

        return let(F.sort_array(values), keep_adjacent_duplicates)

    def resolve_ngram(positional_hash: Column) -> Column:
        start = unpack_position(positional_hash)
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("run"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    candidates = F.transform(
        find_duplicates(positional_ngram_hashes(words, REPEAT_WINDOW), hash_of),
        resolve_ngram,
    )
    return let(
        F.sort_array(find_duplicates(candidates, lambda ngram: ngram["run"])["start"]),
        count_covered_words,
    )


def statistics_of(counts: Column) -> Column:
    """Derive the rule features from a ``compute_text_counts`` struct. Zero denominators are treated as 1."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "mean_word_length": ("word_chars", "n_words"),
        "digit_share": ("n_digits", "word_chars"),
        "stops_per_word": ("n_stops", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    features = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in ratios.items()
    }
    return F.struct(
        *(feature.alias(name) for name, feature in features.items()),
        counts["n_words"].alias("n_words"),
    )


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> list[Rule]:
    """Learn rules that reject documents that pass the base rules but have a ``labels.quality`` of 0.

    Fits on a hash sample of at most ``max_labelled_rows`` full texts. Returns no rules if there are no labels.
    """
    sample_df = sample_labelled_documents(
        documents, labels, "quality", max_labelled_rows
    )
    examples_df = sample_df.repartition(
        get_shuffle_partitions(sample_df), "doc_id"
    ).select(
        F.col("doc_id").alias("id"),
        (F.col("label") == 0).alias("positive"),
        let(compute_text_counts(), statistics_of).alias("statistics"),
    )
    return learn_rules(
        materialize(examples_df).where(
            first_matching_rule(BASE_RULES, F.col("statistics")).isNull()
        )
    )


def evaluate_quality(rules: Sequence[Rule], text: Column | str = "text") -> Column:
    """Return a struct of ``counts``, ``base_failed`` and ``rejected_by`` (the first matching rule, or null).

    A null or empty text has no words, and so fails the base rules.
    """

    def build_verdict(counts: Column) -> Column:
        statistics = statistics_of(counts)
        return F.struct(
            counts.alias("counts"),
            first_matching_rule(BASE_RULES, statistics)
            .isNotNull()
            .alias("base_failed"),
            first_matching_rule([*BASE_RULES, *rules], statistics).alias("rejected_by"),
        )

    return let(compute_text_counts(text), build_verdict)


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass both the base rules and the given rules."""
    return documents.where(evaluate_quality(rules)["rejected_by"].isNull())
