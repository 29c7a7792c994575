"""Rule-based quality filtering backed by a ledger of per-document results.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules, and
a policy is a versioned mask of the rules to enforce. Changing a policy, comparing two policies or
measuring each rule's impact then only needs bitwise operations on a narrow table. Most rules follow
Rae et al., "Scaling language models", 2021.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillscore.llm.columns import column, text_or_empty
from tillscore.llm.text_statistics import compute_text_metrics


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the text metrics. Stored ledgers depend on `bit`, so never reuse one."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(
        2, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    QualityRule(3, "many_symbols", "10 * n_symbols > n_words"),
    QualityRule(4, "few_letters", "10 * n_letter_words < 8 * n_words"),
    QualityRule(5, "shouting", "10 * n_capital_words > 4 * n_words"),
    QualityRule(
        6,
        "repeated_lines",
        "10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > word_chars",
    ),
    QualityRule(
        7, "small_vocabulary", "n_distinct_words * n_distinct_words < 4 * n_words"
    ),
    QualityRule(8, "mostly_bullets", "10 * n_bullet_lines > 9 * n_lines"),
    QualityRule(9, "cut_off_lines", "10 * n_ellipsis_lines > 3 * n_lines"),
    QualityRule(10, "under_50_words", "n_words < 50"),
    QualityRule(11, "over_100000_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of enforced rules. Documents that fail any rule in `mask` are rejected."""

    version: str
    mask: int

    def extended(
        self,
        version: str,
        rule_names: Iterable[str],
        rules: Sequence[QualityRule] = RULES,
    ) -> QualityPolicy:
        """Return a new policy version that also enforces the named rules."""
        mask_by_name = {rule.name: 1 << rule.bit for rule in rules}
        return QualityPolicy(
            version, self.mask | sum(mask_by_name[name] for name in set(rule_names))
        )

    def failures(self) -> Column:
        """Return a ledger row's `failed_rules`, masked to the rules this policy enforces."""
        return col("failed_rules").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.failures() == 0


BASE_POLICY = QualityPolicy("none", 0).extended(
    "base-1", ["too_short", "repeated_passages"]
)
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    [
        *("odd_word_length", "many_symbols", "few_letters", "shouting"),
        *("repeated_lines", "small_vocabulary", "mostly_bullets", "cut_off_lines"),
    ],
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", ["under_50_words", "over_100000_words"]
)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the metrics of its full text, and its `failed_rules` bitmask.

    Returns one ledger row per input row, including duplicates and rows with a null id. All metrics
    are 0 for null and empty texts, so they fail only the minimum length rules. A value exactly at a
    threshold passes, as does a rule whose predicate evaluates to null. Other columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    metrics_df = compute_text_metrics(
        docs.select(column(id_col), text_or_empty(text_col).alias("text"))
    )
    failure_flags = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.drop("text").withColumn(
        "failed_rules", sum(failure_flags, lit(0).cast("long"))
    )


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger as Parquet to a new directory and return a DataFrame that reads it back."""
    ledger.write.parquet(path)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy` version that produced it."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def compute_rule_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Measure the effect of toggling each rule individually. An empty ledger yields no rows.

    `failing` counts the documents that fail the rule. `decided` and `decided_words` count the
    documents and words among them that fail no other enforced rule: they would be kept if an
    `enforced` rule were disabled, or rejected if an unenforced rule were enabled. `fails_with` is a
    bitmask of the other rules that at least one document fails together with this one.
    """
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("long").alias("bit")
        )
        for rule in rules
    )
    failure_counts_df = _aggregate_by_failed_rules(ledger).select(
        "*", inline(array(*rule_structs))
    )
    rule_mask = col("bit")
    other_rules_mask = bitwise_not("bit")
    fails_rule = col("failed_rules").bitwiseAND(rule_mask) != 0
    is_sole_failure = fails_rule & (policy.failures().bitwiseAND(other_rules_mask) == 0)

    def value_or_zero(condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(0)

    return failure_counts_df.groupBy(
        "rule", (rule_mask.bitwiseAND(policy.mask) != 0).alias("enforced")
    ).agg(
        F.sum(value_or_zero(fails_rule, col("documents"))).alias("failing"),
        F.sum(value_or_zero(is_sole_failure, col("documents"))).alias("decided"),
        F.sum(value_or_zero(is_sole_failure, col("words"))).alias("decided_words"),
        bit_or(
            value_or_zero(fails_rule, col("failed_rules").bitwiseAND(other_rules_mask))
        ).alias("fails_with"),
    )


def compare_policies(
    ledger: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count `documents` and `words` for each combination of `kept_before` and `kept_after`."""
    return (
        _aggregate_by_failed_rules(ledger)
        .groupBy(
            old_policy.keeps().alias("kept_before"),
            new_policy.keeps().alias("kept_after"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failed_rules(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
