"""Pipeline stages from raw documents to training shards. Each takes ``(spark, docs, data_dir)`` and returns documents.

All columns of ``docs`` pass through unchanged, regardless of name; only the last stage adds columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.jobs import good_documents, mixed, uncontaminated
from skyledger.llm.mixing import assign_cyclic_weights
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import SHARDS, SOURCE_WEIGHTS, load_abusive_words, read_table
from skyledger.llm.sharding import assign_shards, link_similar_texts


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Duplicate rows are kept or dropped together. Abusive words are learned from the ``documents`` and ``labels``
    tables in ``data_dir``.
    """
    return good_documents(docs, abusive_words=load_abusive_words(spark, data_dir))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group.

    Documents are linked if they share 80% of their five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the ``benchmark`` table in ``data_dir``. Null and empty texts are kept."""
    return uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) so each source's share of words matches its weight. Null counts as a source."""
    return mixed(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot`` for every row, including duplicates and null texts.

    Texts that overlap but fall below the near-duplicate threshold are co-located in the same shard where possible.
    """
    return assign_shards(docs, link_similar_texts(docs), SHARDS)
