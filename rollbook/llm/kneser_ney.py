"""Two interpolated Kneser-Ney language models, one per class, that pool the counts of rare n-grams.

Texts are split into subword tokens, so that an inflected or misspelled word still shares its stem with known ones.
The highest order uses raw counts, and lower orders use continuation counts, i.e. the number of distinct preceding
tokens (Kneser and Ney, 1995). Each order passes a fixed discount per n-gram to the order below, and both classes
back off to a single pooled unigram model.

The class split of a rare n-gram is mostly noise, which would outweigh the few informative words. An n-gram
therefore keeps per-class counts only if it is significantly more frequent in one class. For all other n-grams,
each class gets its proportional share of the pooled count. The significance test uses continuation counts,
which duplicate texts do not inflate.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import batch_by_size, map_texts
from rollbook.scaling.joins import get_shuffle_partitions
from rollbook.storage import materialize

CLASSES = (0, 1)
TOKEN_SPACE_SIZE = 2**24

_WORD = re.compile(r"\w+")
_SUBWORD = re.compile(r" ?[^ ]{1,4}")
_TOKENS_PER_BATCH = 50_000
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class SmoothingConfig:
    """Model order and smoothing hyperparameters.

    An n-gram keeps per-class counts if the log-likelihood ratio for one class using it more than ``min_rate_ratio``
    times as often as the other exceeds ``min_evidence``. With a discount of 1, n-grams seen only once contribute
    only to the backoff counts.
    """

    order: int = 2
    discount: float = 1.0
    min_rate_ratio: float = 3.0
    min_evidence: float = 4.0


def tokenize_subwords(text: str) -> list[str]:
    """Split lowercased words into tokens of up to four characters. A leading space marks a word's first token."""
    return _SUBWORD.findall(" " + " ".join(_WORD.findall(text.lower())))


def _encode_token_ids(text: str, padding: int) -> np.ndarray:
    tokens = [""] * padding + tokenize_subwords(text)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    ).view(np.int64)


def _hash_ngrams(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    keys = np.zeros(num_rows, np.int64)
    for column in columns:
        keys = keys * _HASH_MULTIPLIER + column
    return keys


@dataclass(frozen=True)
class _NgramWeights:
    """Per-class weights keyed by n-gram hash. The last row of ``values`` is the default for unknown n-grams."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def of(self, columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
        return self.values.take(
            self._index.get_indexer(_hash_ngrams(columns, num_rows if columns else 1)),
            axis=0,
        )


@dataclass(frozen=True)
class ClassModels:
    """Fitted models. ``levels`` holds ``(order, discounted probabilities, backoff weights)``, pooled model first."""

    levels: Sequence[tuple[int, _NgramWeights, _NgramWeights]]

    def log_likelihoods(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[int, float, float]]:
        """Yield each text's token count and mean per-token log-likelihood for classes 0 and 1; zeros if empty."""
        padding = self.levels[-1][0] - 1
        for batch in batch_by_size(
            (_encode_token_ids(text, padding) for text in texts), len, _TOKENS_PER_BATCH
        ):
            batch_log_probs = self._log_probabilities(np.concatenate(batch), padding)
            for ids, end in zip(batch, accumulate(map(len, batch))):
                log_probs = batch_log_probs[end - len(ids) : end - padding]
                yield len(log_probs), *(
                    float(log_probs[:, label].sum()) / max(len(log_probs), 1)
                    for label in CLASSES
                )

    def _log_probabilities(self, ids: np.ndarray, padding: int) -> np.ndarray:
        """Return a row of per-class log probabilities for each token after the first ``padding`` tokens."""
        num_rows = len(ids) - padding
        columns = [ids[shift : shift + num_rows] for shift in range(padding + 1)]
        probability = 1 / TOKEN_SPACE_SIZE
        for order, probs, backoff in self.levels:
            probability = (
                probs.of(columns[-order:], num_rows)
                + backoff.of(columns[-order:-1], num_rows) * probability
            )
        return np.log(probability)


def fit_class_models(
    sample_df: DataFrame, smoothing: SmoothingConfig, max_ngrams: int
) -> ClassModels | None:
    """Fit on ``(doc_id, label, text)`` rows in Spark and collect the models; None if they exceed ``max_ngrams``."""
    token_cols = [f"piece_{position}" for position in range(smoothing.order + 1)]
    counts_df = _count_ngrams(sample_df, token_cols)
    levels = []
    for order in range(smoothing.order, 0, -1):
        counts_df = materialize(_count_suffixes(counts_df, token_cols[-order:]))
        count_prefix = "seen" if order == smoothing.order else "follows"
        levels.append(
            (token_cols[-order:], _add_class_counts(counts_df, count_prefix, smoothing))
        )
    levels.append((token_cols[-1:], _add_pooled_counts(counts_df, smoothing.discount)))

    if (
        sum(level_df.where("kept_0 + kept_1 > 0").count() for _, level_df in levels)
        > max_ngrams
    ):
        return None
    return ClassModels(
        [
            (len(cols), *_collect_level_weights(level_df, cols))
            for cols, level_df in reversed(levels)
        ]
    )


def _count_ngrams(sample_df: DataFrame, token_cols: Sequence[str]) -> DataFrame:
    padding = len(token_cols) - 1
    ids = map_texts(
        lambda text: _encode_token_ids(text, padding), "array<bigint>", "text"
    )
    shifted = [
        F.slice("ids", i + 1, F.size("ids") - padding).alias(name)
        for i, name in enumerate(token_cols)
    ]
    return (
        sample_df.repartition(get_shuffle_partitions(sample_df), "doc_id")
        .select("label", ids.alias("ids"))
        .select("label", F.inline(F.arrays_zip(*shifted)).alias(*token_cols))
        .groupBy(*token_cols)
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(f"seen_{label}")
                for label in CLASSES
            )
        )
    )


def _count_suffixes(higher_order_df: DataFrame, ngram_cols: Sequence[str]) -> DataFrame:
    """Compute each n-gram's raw count (``seen_*``) and continuation count (``follows_*``) per class."""
    return higher_order_df.groupBy(*ngram_cols).agg(
        *(
            F.count_if(F.col(f"seen_{label}") > 0).alias(f"follows_{label}")
            for label in CLASSES
        ),
        *(F.sum(f"seen_{label}").alias(f"seen_{label}") for label in CLASSES),
    )


def _add_class_counts(
    counts_df: DataFrame, count_prefix: str, smoothing: SmoothingConfig
) -> DataFrame:
    """Add each n-gram's per-class counts before (``count_*``) and after (``kept_*``) discounting."""
    sizes = [
        (size or 0) + 1
        for size in counts_df.agg(F.sum("follows_0"), F.sum("follows_1")).first()
    ]
    shares = [size / sum(sizes) for size in sizes]
    significant = _is_significant_for_class(
        0, shares[0], smoothing
    ) | _is_significant_for_class(1, shares[1], smoothing)
    pooled = F.col(f"{count_prefix}_0") + F.col(f"{count_prefix}_1")
    columns = {}
    for label, share in zip(CLASSES, shares):
        class_count = F.col(f"{count_prefix}_{label}")
        columns[f"count_{label}"] = F.when(significant, class_count).otherwise(
            share * pooled
        )
        columns[f"kept_{label}"] = F.when(
            significant, _apply_discount(class_count, smoothing.discount)
        ).otherwise(share * _apply_discount(pooled, smoothing.discount))
    return counts_df.withColumns(columns)


def _add_pooled_counts(counts_df: DataFrame, discount: float) -> DataFrame:
    pooled = F.col("follows_0") + F.col("follows_1")
    discounted = _apply_discount(pooled, discount)
    return counts_df.withColumns(
        {
            "count_0": pooled,
            "count_1": pooled,
            "kept_0": discounted,
            "kept_1": discounted,
        }
    )


def _apply_discount(count: Column, discount: float) -> Column:
    return F.greatest(count - discount, F.lit(0.0))


def _is_significant_for_class(
    label: int, share: float, smoothing: SmoothingConfig
) -> Column:
    """Run a one-sided likelihood-ratio test of an n-gram's class split against ``min_rate_ratio``."""
    odds = smoothing.min_rate_ratio * share / (1 - share)
    count = F.col(f"follows_{label}")
    other = F.col(f"follows_{1 - label}")
    expected_other = (count + other) / (1 + odds)
    llr = count * F.log(count / (odds * expected_other)) + F.coalesce(
        other * F.log(other / expected_other), F.lit(0)
    )
    return (other < expected_other) & (llr > smoothing.min_evidence)


def _collect_level_weights(
    level_df: DataFrame, ngram_cols: Sequence[str]
) -> tuple[_NgramWeights, _NgramWeights]:
    """Collect weights for n-grams with a positive discounted count. A context without any backs off entirely."""
    sums = [
        F.sum(f"{name}_{label}").alias(f"{name}_{label}")
        for name in ("count", "kept")
        for label in CLASSES
    ]
    contexts = (
        level_df.groupBy(*ngram_cols[:-1])
        .agg(*sums)
        .where("kept_0 + kept_1 > 0")
        .toArrow()
    )
    ngrams = (
        level_df.where("kept_0 + kept_1 > 0")
        .select(*ngram_cols, "kept_0", "kept_1")
        .toArrow()
    )

    def to_matrix(table, prefix: str) -> np.ndarray:
        return np.column_stack(
            [table[f"{prefix}_{label}"].to_numpy() for label in CLASSES]
        ).astype(float)

    context_keys = _hash_ngrams(
        [contexts[name].to_numpy() for name in ngram_cols[:-1]], contexts.num_rows
    )
    totals = to_matrix(contexts, "count")
    totals[totals == 0] = 1
    columns = [ngrams[name].to_numpy() for name in ngram_cols]
    probs = to_matrix(ngrams, "kept") / _NgramWeights(
        context_keys, np.vstack([totals, [1, 1]])
    ).of(columns[:-1], len(ngrams))
    backoff = 1 - to_matrix(contexts, "kept") / totals
    return (
        _NgramWeights(_hash_ngrams(columns, len(ngrams)), np.vstack([probs, [0, 0]])),
        _NgramWeights(context_keys, np.vstack([backoff, [1, 1]])),
    )
