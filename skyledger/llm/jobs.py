"""DataFrame-to-DataFrame jobs for the corpus operators. If an operator only annotates rows, its job applies the result.

Jobs that filter, replicate or rewrite documents preserve the input columns, so they can be chained in any order.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, when

from skyledger.llm.decontamination import WINDOW_WORDS, find_contamination
from skyledger.llm.lexicon import ABUSIVE_WORDS
from skyledger.llm.mixing import MAX_REPEATS, plan_mix, replicate_rows
from skyledger.llm.quality_rules import STANDARD, Policy, apply_policy, build_ledger
from skyledger.llm.secret_scan import redacted_text, scan_for_secrets
from skyledger.llm.substring_dedup import MIN_WORDS, remove_repeated_spans


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``document`` struct, so operator output cannot overwrite it."""
    return docs.select(*input_cols, struct("*").alias("document"))


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``document``, replacing ``text`` and updating ``n_chars`` if present. Null text stays null."""
    text = when(col("text").isNotNull(), text)
    document = col("document").withField("text", text)
    schema = wrapped_df.schema["document"].dataType
    if "n_chars" in schema.names:
        document = document.withField(
            "n_chars", length(text).cast(schema["n_chars"].dataType)
        )
    return wrapped_df.select(document.alias("document")).select("document.*")


def good_documents(
    docs: DataFrame,
    policy: Policy = STANDARD,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that pass the quality policy."""
    ledger_df = build_ledger(_wrap_documents(docs, "text"), abusive_words=abusive_words)
    return apply_policy(ledger_df, policy).where("kept").select("document.*")


def uncontaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain ``window`` consecutive words of a benchmark item, or a shorter item in full."""
    flagged_df = find_contamination(
        _wrap_documents(docs, "doc_id", "text"), benchmark, window
    )
    return flagged_df.where("NOT contaminated").select("document.*")


def mixed(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Downsample or upsample rows so that each source's share of the word count matches ``weights``."""
    plan_df = plan_mix(
        _wrap_documents(docs, "doc_id", "text", "source"),
        weights,
        scale=scale,
        max_repeats=max_repeats,
    )
    return replicate_rows(plan_df).select("document.*")


def redacted(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Mask each character of every detected secret with an asterisk, keeping all rows."""
    return _unwrap_with_text(
        scan_for_secrets(_wrap_documents(docs, "text"), vocabulary_path),
        redacted_text(),
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove spans of at least ``min_words`` words duplicated in the corpus. Keeps all rows, even if left empty."""
    return _unwrap_with_text(
        remove_repeated_spans(_wrap_documents(docs, "doc_id", "text"), min_words),
        col("kept_text"),
    )
