"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples by adding the condition with the highest FOIL gain, then pruned
to the prefix that performs best on the remaining third (Cohen, "Fast effective rule induction", 1995). Covered
examples are removed before the next rule is learned. Spark aggregates the examples; only histograms are collected.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Ratio between consecutive bin edges of the logarithmic histograms.
_BIN_RATIO = 1.03


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def covers(self, statistics: Column) -> Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE`` expression returning the text of the first rule matching the ``statistics`` struct, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].covers(statistics), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame, min_precision: float = 0.7, min_support: int = 2
) -> list[Rule]:
    """Learn rules that cover the positive examples among ``(id, positive, statistics)`` rows.

    ``statistics`` is a struct of non-null, non-negative numbers. Learning stops at the first rule that, on the
    held-out pruning set, covers fewer than ``min_support`` positive examples or has a precision below
    ``min_precision``. Ties favour the wider gap around a threshold, the earlier statistic and the shorter rule.
    """
    in_pruning_set = F.pmod(F.xxhash64(F.lit("prune"), "id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while (unpruned_rule := _grow_rule(examples.where(~in_pruning_set))).conditions:
        rule, n_positive, n_covered = _prune_rule(
            unpruned_rule, examples.where(in_pruning_set)
        )
        if n_positive < max(min_support, min_precision * n_covered):
            break
        rules.append(rule)
        examples = examples.where(~rule.covers(F.col("statistics")))
    return rules


def _grow_rule(examples: DataFrame) -> Rule:
    statistic_names = examples.schema["statistics"].dataType.names
    rule = Rule()
    while True:
        bins = _compute_histograms(
            examples.where(rule.covers(F.col("statistics"))), statistic_names
        )
        splits = [
            split
            for statistic_index, statistic_bins in groupby(
                bins, operator.attrgetter("place")
            )
            for split in _find_candidate_splits(
                statistic_names[statistic_index], list(statistic_bins)
            )
        ]
        if not splits:
            return rule
        _, condition, is_pure = max(splits, key=operator.itemgetter(0))
        rule = Rule((*rule.conditions, condition))
        if is_pure:
            return rule


def _compute_histograms(
    examples: DataFrame, statistic_names: Sequence[str]
) -> list[Row]:
    """Collect counts sorted by statistic and bin. Logarithmic bins keep the result small for any input size."""
    values = F.array(
        *(F.col("statistics")[name].cast("double") for name in statistic_names)
    )
    bins = (
        examples.select("positive", F.posexplode(values).alias("place", "value"))
        .groupBy("place", F.floor(F.log(_BIN_RATIO, "value")))
        .agg(
            F.count_if("positive").alias("positive"),
            F.count("*").alias("covered"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    return sorted(bins.collect(), key=operator.attrgetter("place", "lowest"))


def _find_candidate_splits(
    statistic: str, bins: Sequence[Row]
) -> Iterator[tuple[tuple[float, float], Condition, bool]]:
    """Yield ``(score, condition, is_pure)`` for each split that improves precision. Pure splits cover no negatives."""
    total_positive = sum(row.positive for row in bins)
    total_covered = sum(row.covered for row in bins)
    left_positive = left_covered = 0
    for lower, upper in pairwise(bins):
        left_positive = left_positive + lower.positive
        left_covered = left_covered + lower.covered
        sides = (False, left_positive, left_covered), (
            True,
            total_positive - left_positive,
            total_covered - left_covered,
        )
        for above, n_positive, n_covered in sides:
            if n_positive * total_covered > total_positive * n_covered:
                gain = n_positive * math.log(
                    n_positive * total_covered / (total_positive * n_covered)
                )
                condition = Condition(
                    statistic, above, _round_number_between(lower.highest, upper.lowest)
                )
                yield (
                    gain,
                    1 - lower.highest / upper.lowest,
                ), condition, n_positive == n_covered


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest decimal places in the middle half of the range from ``low`` to ``high``."""
    midpoint = min((low + high) / 2, math.nextafter(high, low))
    candidates = (round(midpoint, decimals) for decimals in count())
    return next(
        number for number in candidates if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, int, int]:
    """Return the rule prefix with the best Laplace-smoothed precision, and its positive and total coverage counts."""
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    predicates = [prefix.covers(F.col("statistics")) for prefix in prefixes]
    counts = examples.agg(
        *(
            F.array(F.count_if(predicate & F.col("positive")), F.count_if(predicate))
            for predicate in predicates
        )
    ).first()
    results = [
        (prefix, n_positive, n_covered)
        for prefix, (n_positive, n_covered) in zip(prefixes, counts)
    ]
    return max(results, key=lambda result: (result[1] + 1) / (result[2] + 2))
