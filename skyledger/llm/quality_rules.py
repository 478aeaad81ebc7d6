"""Rule-based quality filtering: compute metrics once, store failed rules as a bitmask, and apply policies later.

The resulting ledger is an ordinary table. Policies and ablations use only its ``failures`` bitmask to decide, so
changing policy never rescans the text. Only built-in column functions are used, and the metrics need no shuffle.
"""

from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.frames import with_struct_fields
from skyledger.llm.lexicon import ABUSIVE_WORDS, STOP_WORDS

WHITE_SPACE = r"\x20\x09-\x0D"
PHRASE_WORDS = 3

# Failure condition for each rule. Order determines bit position, so only append rules or stored ledgers become invalid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "abuse": "n_abusive_words >= 2",
    "few_stop_words": "100 * n_stop_words < 3 * n_words",
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


class Policy(NamedTuple):
    """The rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def objections(self) -> Column:
        """Return the ``failures`` bitmask restricted to the rules this policy enforces."""
        return col("failures").bitwiseAND(self.mask)


BASIC = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *BASIC.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "abuse",
    ),
)
# Use only for corpora whose languages are covered by the stop word list.
STRICT = Policy(3, (*STANDARD.rules, "few_stop_words"))
POLICIES = {policy.version: policy for policy in (BASIC, STANDARD, STRICT)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return transform(array(value), body)[0]


def _filter_repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must also order them by key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return _let(sort_array(values), filter_adjacent_duplicates)


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated n-grams: sort packed (hash, position) values to find candidates, then verify by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (PHRASE_WORDS - 1), lit(0)))
    packed_hashes = transform(
        start_words, lambda _, start: shiftleft(xxhash64(*ngram_at(start)), 32) + start
    )
    candidates = _filter_repeated(packed_hashes, lambda packed: shiftright(packed, 32))
    candidate_ngrams = transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(0x7FFFFFFF).cast("int")),
    )
    repeated_ngrams = _filter_repeated(candidate_ngrams, lambda ngram: ngram["phrase"])
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["start"], ngram["start"] + (PHRASE_WORDS - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITE_SPACE}]"), "")


def split_letter_runs(text: Column) -> Column:
    """Split text into lowercase letter runs for word list lookups. The first and last elements may be empty."""
    return split(lower(text), r"[^\p{L}\p{M}]+")


def _compute_quality_metrics(
    stop_words: Collection[str], abusive_words: Collection[str]
) -> Column:
    text = coalesce("text", lit(""))
    tokenised = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
        split_letter_runs(text).alias("letter_runs"),
    )

    def compute_metrics(tokens: Column) -> Column:
        words = tokens["words"]
        lines = tokens["lines"]
        letter_runs = tokens["letter_runs"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_phrases(words),
            "n_letters": length(concat_ws("", letter_runs)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(letter_runs, lambda run: run.isin(sorted(stop_words)))
            ),
            "n_abusive_words": size(
                F.filter(letter_runs, lambda run: run.isin(sorted(abusive_words)))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(tokenised, compute_metrics)


def build_ledger(
    docs: DataFrame,
    stop_words: Collection[str] = STOP_WORDS,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Add quality metrics and ``failures``, a bitmask of the ``RULE_BITS`` for all ``RULES`` the text fails.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words`` counts words in any trigram
    that occurs more than once in the text. Null or empty text gets 0 for every metric and fails only ``too_few_words``.
    Rows are evaluated independently, so duplicate rows get identical results.
    """
    failure_bits = [
        when(expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    with_metrics = with_struct_fields(
        docs, _compute_quality_metrics(stop_words, abusive_words)
    )
    return with_metrics.withColumn(
        "failures", reduce(lambda left, right: left.bitwiseOR(right), failure_bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``policy_version``, ``kept`` and ``rejected_by``, the names of the policy's rules that a document fails."""
    failed_rules = [
        when(policy.objections().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.objections() == 0,
            "rejected_by": array_compact(array(*failed_rules)),
        }
    )


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count, per rule, the failing documents and the documents and words whose outcome depends on that rule alone.

    The latter would be restored by disabling an ``enforced`` rule, or dropped by enabling an unenforced one. The
    ledger is pre-aggregated to one row per combination of failures. An empty ledger returns no rows.
    """
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    fails_rule = col("failures").bitwiseAND(col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.objections().bitwiseAND(bitwise_not("bit")) == 0
    )
    return (
        failure_counts.select("*", inline(rules))
        .groupBy("rule", (col("bit").bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                "failing_documents"
            ),
            F.sum(when(is_sole_failure, col("documents")).otherwise(0)).alias(
                "decided_documents"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
        )
    )
