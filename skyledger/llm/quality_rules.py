"""Document quality rules, with results stored as bitmasks in a ledger table.

Scanning the text is the expensive step, so it runs once: the ledger stores each document's metrics and one bit per
failed rule. A policy is a mask over those bits, so applying another policy version or measuring a rule's impact reads
only two integers per document. Most thresholds come from Rae et al. 2021.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import materialize
from skyledger.llm.text_measures import text_metrics

# Common English insults. Pass a custom list for other languages or stricter filtering.
INSULTS = tuple(
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fuck fucking halfwit idiot idiots imbecile jerk "
    "loser losers lowlife moron morons pathetic scum scumbag shit slut stupid trash twat wanker whore worthless".split()
)


@dataclass(frozen=True)
class Rule:
    """A quality rule. `fails` takes the metrics struct. Stored ledgers rely on `bit`, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 50),
    Rule(1, "repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule(2, "too_long", lambda m: m.n_words > 100_000),
    Rule(
        3,
        "odd_word_length",
        lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    ),
    Rule(4, "many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(5, "few_letters", lambda m: 100 * m.n_letter_words < 80 * m.n_words),
    Rule(6, "repeated_lines", lambda m: 100 * m.n_dup_lines > 30 * m.n_lines),
    Rule(7, "repeated_line_words", lambda m: 100 * m.n_dup_line_words > 20 * m.n_words),
    Rule(8, "shouting", lambda m: 100 * m.n_capitals > 40 * m.word_chars),
    Rule(9, "many_digits", lambda m: 100 * m.n_digits > 30 * m.word_chars),
    Rule(10, "one_word_dominates", lambda m: 100 * m.n_top_word > 30 * m.n_words),
    Rule(11, "bullet_list", lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    Rule(12, "cut_lines", lambda m: 100 * m.n_cut_lines > 30 * m.n_lines),
    Rule(13, "no_sentence", lambda m: m.n_stops == 0),
    Rule(
        14,
        "abusive",
        lambda m: (m.n_blocked_words >= 2) & (1000 * m.n_blocked_words >= m.n_words),
    ),
    Rule(
        15,
        "flagged_words",
        lambda m: (m.n_flagged_words >= 2) & (200 * m.n_flagged_words >= m.n_words),
    ),
)


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass, versioned so that datasets are reproducible."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return build_rule_mask(self.rules)

    def revised(self, version: int, *added_rule_names: str) -> "Policy":
        by_name = {rule.name: rule for rule in RULES}
        return Policy(
            version, (*self.rules, *(by_name[name] for name in added_rule_names))
        )


MINIMAL_POLICY = Policy(0, ()).revised(1, "too_short", "repeated_phrases")
WELL_FORMED_POLICY = MINIMAL_POLICY.revised(
    2,
    "odd_word_length",
    "many_symbols",
    "few_letters",
    "repeated_line_words",
    "shouting",
    "many_digits",
    "one_word_dominates",
    "bullet_list",
    "cut_lines",
)
NON_ABUSIVE_POLICY = WELL_FORMED_POLICY.revised(3, "abusive")
MODERATED_POLICY = NON_ABUSIVE_POLICY.revised(4, "flagged_words")
POLICIES = {
    policy.version: policy
    for policy in (
        MINIMAL_POLICY,
        WELL_FORMED_POLICY,
        NON_ABUSIVE_POLICY,
        MODERATED_POLICY,
    )
}


def build_rule_mask(rules: Sequence[Rule]) -> int:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"Each rule needs a bit of its own from 0 to 62, not {bits}.")
    return sum(rule.mask for rule in rules)


def write_ledger(
    docs: DataFrame,
    path: str | None = None,
    rules: Sequence[Rule] = RULES,
    blocked_words: Sequence[str] = INSULTS,
    flagged_words: Sequence[str] = (),
) -> DataFrame:
    """Write and return `doc_id`, the metrics, and the `failed_rules` and `evaluated_rules` bitmasks.

    Each input row gets one entry, even if its id is null or duplicated, and texts are measured in full regardless of
    length. Null or empty text has all-zero metrics and fails `too_short`. Other columns are ignored.

    `flagged_words`, such as those from `learn_flagged_words`, are weaker signals of abuse than `blocked_words`.
    """
    with_metrics = docs.select(
        "doc_id",
        text_metrics(F.col("text"), blocked_words, flagged_words).alias("measured"),
    )
    failed = _failure_bits(F.col("measured"), rules).alias("failed_rules")
    evaluated = F.lit(build_rule_mask(rules)).cast("long").alias("evaluated_rules")
    return materialize(
        with_metrics.select("doc_id", "measured.*", failed, evaluated), path
    )


def passes_policy(policy: Policy) -> Column:
    """Return whether a ledger entry passes the policy. The query fails if any of its rules was not evaluated."""
    all_evaluated = F.col("evaluated_rules").bitwiseAND(policy.mask) == policy.mask
    missing_rule_error = F.raise_error(
        f"The ledger lacks a rule of policy version {policy.version}."
    )
    return F.when(
        all_evaluated, F.col("failed_rules").bitwiseAND(policy.mask) == 0
    ).otherwise(missing_rule_error)


def apply_policy(ledger: DataFrame, policy: Policy = MODERATED_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and `reasons` (the comma-separated names of the policy's failed rules)."""
    reasons = [
        F.when(F.col("failed_rules").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": passes_policy(policy),
            "policy_version": F.lit(policy.version),
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = MODERATED_POLICY,
    blocked_words: Sequence[str] = INSULTS,
    flagged_words: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline, so no text is shuffled."""
    metrics = text_metrics(F.col("text"), blocked_words, flagged_words)
    with_metrics = docs.select(F.struct("*").alias("row"), metrics.alias("measured"))
    return with_metrics.filter(
        _failure_bits(F.col("measured"), policy.rules) == 0
    ).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = MODERATED_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each rule, count the failing documents and the documents and words kept if only that rule were toggled.

    The ledger is pre-aggregated to one row per combination of failures. An empty ledger yields no rows.
    """
    failure_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.mask).cast("long").alias("mask")
        )
        for rule in rules
    ]
    failed = F.col("failed_rules")
    mask = F.col("mask")
    kept_if_switched = failed.bitwiseAND(mask.bitwiseXOR(policy.mask)) == 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    by_rule = failure_counts.select("*", F.inline(F.array(*rule_structs)))
    return by_rule.groupBy(
        "rule", (mask.bitwiseAND(policy.mask) != 0).alias("enforced")
    ).agg(
        sum_if("docs", failed.bitwiseAND(mask) != 0).alias("docs_failed"),
        sum_if("docs", failed.bitwiseAND(policy.mask) == 0).alias("docs_kept"),
        sum_if("docs", kept_if_switched).alias("docs_kept_if_switched"),
        sum_if("words", failed.bitwiseAND(policy.mask) == 0).alias("words_kept"),
        sum_if("words", kept_if_switched).alias("words_kept_if_switched"),
    )


def _failure_bits(metrics: Column, rules: Sequence[Rule]) -> Column:
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(rule.fails(metrics), rule.mask).otherwise(0))
    return bits
