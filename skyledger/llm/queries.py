"""Queries that run each corpus operator on a full table in a data directory, returning one compact row per input row."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from skyledger.llm.abuse_terms import learn_abusive_words
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.kneser_ney import train_model
from skyledger.llm.language_id import identify_languages, train_language_model
from skyledger.llm.lexicon import ABUSIVE_WORDS
from skyledger.llm.minhash import Similarity
from skyledger.llm.mixing import assign_cyclic_weights, plan_mix
from skyledger.llm.near_duplicates import find_near_duplicates
from skyledger.llm.perplexity_filter import (
    classify_by_perplexity,
    select_trusted_documents,
)
from skyledger.llm.quality_rules import BASIC, WHITE_SPACE, apply_policy, build_ledger
from skyledger.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_for_secrets
from skyledger.llm.sharding import assign_shards, document_size, link_equal_texts
from skyledger.llm.substring_dedup import remove_repeated_spans
from skyledger.sources.files import HadoopFiles

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_abusive_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Return the default abusive words plus those learned, in any language, from labelled documents in ``data_dir``."""
    if not HadoopFiles(spark, data_dir).glob(f"{data_dir}/labels.parquet"):
        warnings.warn(
            f"{data_dir} has no labels table, so only English abuse is recognised",
            stacklevel=2,
        )
        return ABUSIVE_WORDS
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return ABUSIVE_WORDS | learn_abusive_words(docs, labels)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts.

    ``text_crc32`` lets a reader verify a written shard. Null text has no bytes, so its checksum is 0.
    """
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    with_metadata = docs.withColumns(
        {"size": document_size(), "text_crc32": checksum, "law": lit("bytes")}
    )
    sharded = assign_shards(
        with_metadata, link_equal_texts(docs), SHARDS, balance="bytes"
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(languages) AS n_languages"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    item_cols = size(item_ids).cast("long").alias("n_items"), sha2(
        array_join(item_ids, ","), 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, using an 80% Jaccard threshold on four-word shingles."""
    grouped = find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the basic and standard policies."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_policy(
        build_ledger(docs, abusive_words=load_abusive_words(spark, data_dir))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = (BASIC.objections() != 0).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy_version"
    )


def _format_secret_spans(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matched by the fixed patterns."""
    counts = [
        expr(f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in PATTERNS
    ]
    digest = sha2(
        _format_secret_spans(
            F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
        ),
        256,
    ).alias("base_sha256")
    scanned = scan_for_secrets(
        read_table(spark, data_dir, "documents"), with_names=True
    )
    return scanned.select(
        "doc_id", *counts, digest, _format_secret_spans(col("secrets")).alias("spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in repeated spans of 35+ words, and add a digest of the remaining words."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalised_text = trim(
        regexp_replace("kept_text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents. The highest 10% per language are marked not kept."""
    docs = read_table(spark, data_dir, "documents")
    model = train_model(
        select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return classify_by_perplexity(docs, model).select(
        "doc_id", "lang", "perplexity", "threshold", "kept"
    )
