"""Quality rules, evaluated once and stored as failure bitmasks in a ledger table.

The ledger holds each document's measurements and one bit per failed rule. A policy is a pair of
masks over those bits. Applying a different policy or running a rule ablation therefore needs only
bitwise operations on the ledger, without rescanning the text.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.measurements import MEASUREMENTS, with_measurements
from forecourt.sources.tables import write_table

# Maps each rule to its SQL failure condition. A rule's position determines its bit, so append new
# or changed rules under a new name to stay backward compatible with stored ledgers.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "cut_off_lines": "n_cut_lines > 1 AND 100 * n_cut_lines > 30 * n_lines",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def fails_any(rules: Iterable[str], failures: Column | None = None) -> Column:
    """Return a boolean column that is true where a ledger row fails any of the named rules."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(rule_bitmask(rules)) != 0


def failed_rules() -> Column:
    """Return an array column with the names of the rules that a ledger row fails."""
    return F.array_compact(
        F.array(*(F.when(fails_any([name]), name) for name in RULES))
    )


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no `hard` rules and at most `tolerated` of the `soft` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the `failures` bitmask passes this policy."""
        soft_failure_count = F.bit_count(failures.bitwiseAND(rule_bitmask(self.soft)))
        return ~fails_any(self.hard, failures) & (soft_failure_count <= self.tolerated)


BASE_POLICY = Policy(1, hard=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, "many_symbols", "mostly_capitals", "few_letters"),
    soft=("repeated_lines", "odd_word_length", "cut_off_lines"),
    tolerated=1,
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write and return the `doc_id`, measurements and `failures` bitmask of each row of `docs`.

    Null or empty text has no words and fails only `too_short`. A value equal to a threshold passes.
    Rows with null or duplicate ids are preserved. Any existing ledger is overwritten.
    """
    bits = (
        F.when(F.expr(condition), rule_bitmask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    failures = reduce(operator.add, bits).cast("bigint").alias("failures")
    measurements = with_measurements(docs.select("doc_id", "text"))
    return write_table(measurements.select("doc_id", *MEASUREMENTS, failures), path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it to the ledger."""
    columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(columns)


def ablate(
    ledger: DataFrame, policies: Iterable[Policy] = (CURRENT_POLICY,)
) -> DataFrame:
    """For each policy and rule, count failing documents and those kept with and without the rule.

    Returns no rows for an empty ledger.
    """
    failures = F.col("failures")
    ablations = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            fails_any([name]).alias("n_failing"),
            policy.keeps(failures).alias("n_kept"),
            policy.keeps(failures.bitwiseAND(~rule_bitmask([name]))).alias(
                "n_kept_without"
            ),
        )
        for policy in policies
        for name in RULES
    )
    bitmask_counts = (
        ledger.groupBy(failures).count().select("count", F.inline(F.array(*ablations)))
    )
    totals = (
        F.sum(F.col(name).cast("int") * F.col("count")).alias(name)
        for name in ("n_failing", "n_kept", "n_kept_without")
    )
    return bitmask_counts.groupBy("policy_version", "rule").agg(*totals)
