"""Learn abusive terms for each language from documents labelled toxic or clean.

Words in all labelled documents are counted with built-in aggregates. Only the selected terms reach the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_union,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.frames import null_safe_key, workspace
from skyledger.llm.quality_rules import split_letter_runs
from skyledger.operators.skew import lookup_join

# Minimum ratio of a term's relative document frequency in toxic documents to that in clean documents.
MIN_RATIO = 20

# Significance thresholds: a term needs a G statistic with p < 0.001 and must occur in several toxic documents.
MIN_G_STATISTIC = 10.83
MIN_DOCUMENTS = 3

_FINGERPRINT_WORDS = 5

# Sentinel token added to every document, so its counts are the document totals.
_ANY_WORD = ""


def _minhash_fingerprint(words: Column) -> Column:
    """Return a text's minimum shingle hash, shared by its exact duplicates and most near duplicates."""
    start_words = F.slice(
        words, 1, greatest(size(words) - (_FINGERPRINT_WORDS - 1), lit(1))
    )
    return array_min(
        transform(
            start_words,
            lambda _, i: xxhash64(F.slice(words, i + 1, _FINGERPRINT_WORDS)),
        )
    )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one text per fingerprint, language and label.

    Otherwise every rare word in a heavily duplicated toxic text would be classified as abusive.
    """
    valid_labels_df = labels.where("toxic IN (0, 1)").selectExpr(
        "doc_id", "toxic = 1 AS is_toxic"
    )
    lang_key = null_safe_key("lang") if "lang" in docs.columns else lit("")
    texts_df = docs.where("text IS NOT NULL").select(
        "doc_id", "text", lang_key.alias("lang_key")
    )
    labelled_df = lookup_join(texts_df, valid_labels_df, ["doc_id"], ["text"])
    # Wrap the words in a generator (explode) so Spark does not re-tokenise the text for every shingle.
    words_df = labelled_df.withColumn(
        "words", explode(array(array_remove(split_letter_runs(col("text")), "")))
    )
    fingerprinted_df = words_df.withColumn(
        "fingerprint", _minhash_fingerprint(col("words"))
    )
    return fingerprinted_df.groupBy("fingerprint", "lang_key", "is_toxic").agg(
        F.min("text").alias("text")
    )


def _count_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples containing each word, per language and across all languages."""
    words = array_union(split_letter_runs(col("text")), array(lit(_ANY_WORD)))
    counts_df = (
        examples_df.select("lang_key", "is_toxic", explode(words).alias("word"))
        .groupBy("lang_key", "word")
        .agg(
            count_if("is_toxic").alias("toxic"),
            count_if(~col("is_toxic")).alias("clean"),
        )
    )
    word_window = Window.partitionBy("word")
    return counts_df.withColumns(
        {f"all_{name}": F.sum(name).over(word_window) for name in ("toxic", "clean")}
    )


def _g_statistic() -> Column:
    """Return Dunning's log-likelihood ratio comparing a word's frequency in toxic and clean documents."""

    def log_likelihood(doc_freq: Column, n_docs: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / n_docs)).otherwise(0.0)
            for n in (doc_freq, n_docs - doc_freq)
        )

    toxic = col("toxic")
    clean = col("clean")
    total = col("total")
    return 2 * (
        log_likelihood(toxic, total.toxic)
        + log_likelihood(clean, total.clean)
        - log_likelihood(toxic + clean, total.toxic + total.clean)
    )


def _meets_toxic_ratio(toxic_col: str, clean_col: str) -> Column:
    return expr(
        f"double({toxic_col}) * total.{clean_col} >= {MIN_RATIO} * double({clean_col}) * total.{toxic_col}"
    )


def learn_abusive_words(docs: DataFrame, labels: DataFrame) -> frozenset[str]:
    """Return the words overrepresented in toxic documents (``toxic`` = 1 versus 0) for at least one ``lang``.

    The list is applied to texts in any language, so a term must also meet ``MIN_RATIO`` across all languages. A null
    ``lang`` counts as its own language, and a table without ``lang`` as a single language. Null labels and texts are
    ignored, and a text with both labels counts in both classes. A language with too few examples of either class
    yields no terms.
    """
    with workspace() as materialise:
        counts_df = materialise(
            _count_document_frequencies(_deduplicate_examples(docs, labels)).where(
                col("toxic") >= MIN_DOCUMENTS
            )
        )
        total = struct("toxic", "clean", "all_toxic", "all_clean").alias("total")
        totals_df = counts_df.where(col("word") == _ANY_WORD).select("lang_key", total)
        terms_df = lookup_join(counts_df, totals_df, ["lang_key"], ["word"]).where(
            _meets_toxic_ratio("toxic", "clean")
            & _meets_toxic_ratio("all_toxic", "all_clean")
            & (_g_statistic() >= MIN_G_STATISTIC)
        )
        return frozenset(row.word for row in terms_df.select("word").collect())
