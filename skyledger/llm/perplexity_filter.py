"""Filter documents by perplexity under a model trained on trusted text, using per-language thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2

from skyledger.llm.frames import (
    ROW_KEY,
    left_join_lookup,
    select_with_row_key,
    null_safe_key,
    row_key_columns,
    persist_result,
    workspace,
)
from skyledger.llm.kneser_ney import compute_perplexities
from skyledger.operators.skew import lookup_join

KEPT_QUANTILE = 0.9

# Quantiles use a histogram of all documents, with this many bins per doubling of perplexity (each 0.07% wide).
_BINS_PER_BIT = 1024


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents with a label that has ``quality`` 1 and is not ``toxic``."""
    trusted_ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return lookup_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], ["text"], "left_semi"
    )


def _compute_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Return, per ``lang_key``, the maximum perplexity in the histogram bin that contains the quantile."""
    bins = (
        scores.where("perplexity IS NOT NULL")
        .groupBy("lang_key", floor(_BINS_PER_BIT * log2("perplexity")))
        .agg(count("*").alias("documents"), F.max("perplexity").alias("highest"))
    )
    lang_window = Window.partitionBy("lang_key")
    cumulative_fraction = F.sum("documents").over(
        lang_window.orderBy("highest")
    ) / F.sum("documents").over(lang_window)
    upper_bins = bins.withColumn("reached", cumulative_fraction).where(
        col("reached") >= quantile
    )
    return upper_bins.groupBy("lang_key").agg(F.min("highest").alias("threshold"))


def classify_by_perplexity(
    docs: DataFrame, model: DataFrame, quantile: float = KEPT_QUANTILE
) -> DataFrame:
    """Add ``perplexity``, ``threshold`` (the perplexity ``quantile`` for the document's ``lang``) and ``kept``.

    The threshold is inclusive, so ties and duplicate rows get the same result; every row counts towards the
    quantile. Null is treated as a regular language. Null or empty text has no perplexity and is not kept. If the
    model was trained on no data, all other texts have perplexity 1 and are kept.
    """
    join_key = row_key_columns() | {"lang_key": null_safe_key("lang")}
    with workspace() as keep:
        languages = select_with_row_key(docs, join_key["lang_key"].alias("lang_key"))
        scores = keep(
            languages.join(
                compute_perplexities(select_with_row_key(docs, "text"), model), ROW_KEY
            )
        )
        with_thresholds = lookup_join(
            scores.distinct(),
            keep(_compute_thresholds(scores, quantile)),
            ["lang_key"],
            ROW_KEY,
            "left",
        )
        return left_join_lookup(
            docs,
            persist_result(
                with_thresholds.withColumn(
                    "kept", expr("(perplexity <= threshold) IS TRUE")
                )
            ),
            join_key,
        )
