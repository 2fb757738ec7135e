"""Decision list learning by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, adding one threshold at a time by information gain, and
pruned on the holdout third. The examples it covers are removed and the next rule is learned from the rest.
Every step is a single Spark aggregation over all remaining examples; only bounded-size histograms are
collected to the driver. The result is an ordered, human-readable and editable ``CASE`` expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log2,
    nanvl,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
)

from starsift.functions.expressions import named_exprs
from starsift.sources.scratch import materialize

# Candidate thresholds lie between log-scale histogram bins, with this many bins per doubling of the value.
_BINS_PER_DOUBLING = 16
_MIN_BIN_VALUE = 1e-4


class Condition(NamedTuple):
    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.threshold}"

    def sql(self) -> str:
        return f"`{self.feature}` {self.operator} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """A binary classifier that predicts ``default`` unless a row satisfies all conditions of some rule.

    A null feature never satisfies a condition.
    """

    rules: tuple[tuple[Condition, ...], ...]
    default: bool

    def sql(self) -> str:
        cases = "".join(
            f"\n  WHEN {_conjunction_sql(rule)} THEN {not self.default}"
            for rule in self.rules
        )
        return (
            f"CASE{cases}\n  ELSE {self.default}\nEND" if cases else str(self.default)
        )

    def verdict(self) -> Column:
        return expr(self.sql())

    def reason(self) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        reasons = [
            when(expr(_conjunction_sql(rule)), " and ".join(map(str, rule)))
            for rule in self.rules
        ]
        return coalesce(*reasons, lit(None).cast("string"))


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules over numeric ``features`` that predict the minority class of the boolean ``label_col``.

    A rule must cover at least ``min_support`` examples and be correct on most of the holdout examples it
    covers. Unlabelled examples are ignored; with no labelled examples, or on a tie, the default prediction
    is true. Duplicate examples add weight but always fall on the same side of the split. Ties in gain are
    broken by feature order.
    """
    values = struct(
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in features)
    )
    labelled_df = examples.select(
        values.alias("values"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    labelled_df = materialize(labelled_df, "examples")
    default = labelled_df.agg(count_if("label") >= count_if(~col("label"))).first()[0]
    remaining_df = labelled_df.select(
        "values.*",
        (col("label") != default).alias("_target"),
        (xxhash64("values") % 3 == 0).alias("_held_back"),
    )
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            remaining_df.filter("NOT _held_back"), features, max_conditions, min_support
        )
        rule = unpruned_rule and _prune_rule(remaining_df, unpruned_rule)
        if not rule:
            break
        rules.append(rule)
        remaining_df = remaining_df.filter(f"({_conjunction_sql(rule)}) IS NOT TRUE")
    return DecisionList(tuple(rules), default)


def _conjunction_sql(conditions: Sequence[Condition]) -> str:
    return " AND ".join(condition.sql() for condition in conditions)


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int, min_support: int
) -> tuple[Condition, ...]:
    """Greedily add conditions by FOIL gain until there are no false positives or no further gain."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < max_conditions:
        candidates = _candidate_conditions(df, features, min_support)
        gain, false_positives, condition = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule = (*rule, condition)
        df = df.filter(condition.sql())
        if not false_positives:
            break
    return rule


def _candidate_conditions(
    df: DataFrame, features: Sequence[str], min_support: int
) -> Iterator[tuple[float, int, Condition]]:
    """Yield ``(gain, false positive count, condition)`` for each candidate split."""
    value = col("value")
    bin_id = signum(value) * ceil(
        _BINS_PER_DOUBLING * log2(1 + F.abs(value) / _MIN_BIN_VALUE)
    )
    unpivoted_df = df.select(
        "_target", posexplode(array(*features)).alias("feature", "value")
    )
    agg_exprs = named_exprs(
        low="min(value)", high="max(value)", hits="count_if(_target)", n="count(*)"
    )
    histogram = unpivoted_df.groupBy("feature", bin_id).agg(*agg_exprs)
    for index, group in groupby(
        sorted(histogram.collect(), key=lambda row: row.feature),
        lambda row: row.feature,
    ):
        bins = list(group)
        base_precision = sum(row.hits for row in bins) / sum(row.n for row in bins)
        bins = sorted(
            (row for row in bins if row.low is not None), key=lambda row: row.low
        )
        total_hits = sum(row.hits for row in bins)
        total_rows = sum(row.n for row in bins)
        hits_below = rows_below = 0
        for lower, upper in zip(bins, bins[1:]):
            hits_below = hits_below + lower.hits
            rows_below = rows_below + lower.n
            splits = (
                ("<=", hits_below, rows_below),
                (">", total_hits - hits_below, total_rows - rows_below),
            )
            for operator, hits, covered in splits:
                if hits >= max(min_support, 1):
                    condition = Condition(
                        features[index],
                        operator,
                        _choose_split_threshold(lower.high, upper.low),
                    )
                    yield hits * math.log2(
                        hits / covered / base_precision
                    ), covered - hits, condition


def _choose_split_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the range ``low`` to ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(df: DataFrame, rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best holdout margin, or an empty rule if no margin is positive.

    The margin is true positives minus false positives. A rule that covers no holdout rows is instead
    accepted or rejected based on its training margin.
    """
    row_score = when(col("_target"), 1).otherwise(-1)
    margins = [
        F.sum(when(expr(_conjunction_sql(rule[:length])), row_score))
        for length in range(1, len(rule) + 1)
    ]
    margins_by_split = {
        is_holdout: values
        for is_holdout, *values in df.groupBy("_held_back").agg(*margins).collect()
    }
    holdout_margins = margins_by_split.get(True, [None] * len(rule))
    best_index = max(range(len(rule)), key=lambda index: holdout_margins[index] or 0)
    if (holdout_margins[best_index] or 0) > 0:
        return rule[: best_index + 1]
    return (
        rule if holdout_margins[-1] is None and margins_by_split[False][-1] > 0 else ()
    )
