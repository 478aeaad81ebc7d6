"""Bloom filter pre-filtering to reduce shuffle volume in joins and deduplication.

The relevant keys are added to a Bloom filter, stored as a broadcast table of at most ``BLOOM_FILTER_WORDS`` rows.
A false positive only causes a row to be shuffled unnecessarily, so results are exact for any number of keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from skyledger.operators import skew
from skyledger.session import materialize

BLOOM_FILTER_WORDS = 1 << 20

_WORD_INDEX = f"pmod(_key_hash, {BLOOM_FILTER_WORDS})"
_BIT_MASK = "(shiftleft(1L, int(shiftright(_key_hash, 32) & 63)) | shiftleft(1L, int(shiftright(_key_hash, 40) & 63)))"


def _hash_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(xxhash64(*keys_df.columns).alias("_key_hash"))


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key hash may be in ``hashes`` and rows whose key hash definitely is not."""
    bloom_filter = materialize(
        hashes.groupBy(expr(f"{_WORD_INDEX} AS _word")).agg(
            expr(f"bit_or({_BIT_MASK}) AS _bits")
        )
    )
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    joined = hashed.join(
        broadcast(bloom_filter), expr(f"_word = {_WORD_INDEX}"), "left"
    )
    might_contain = expr(f"coalesce(_bits, 0) & {_BIT_MASK} = {_BIT_MASK}")
    return joined.where(might_contain).select(*df.columns), joined.where(
        ~might_contain
    ).select(*df.columns)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with possibly duplicated keys and rows with unique keys. Only key hashes are shuffled."""
    hashes = _hash_keys(df.select(*keys))
    hot_keys = skew.find_hot_keys(df.select(*keys))
    if hot_keys is not None:
        hashes = hashes.join(hot_keys, "_key_hash", "left_anti")
    duplicates = (
        hashes.repartition(num_tasks, "_key_hash")
        .groupBy("_key_hash")
        .count()
        .where("count > 1")
        .drop("count")
    )
    return _split_by_bloom_filter(
        df,
        keys,
        (
            duplicates
            if hot_keys is None
            else duplicates.union(hot_keys.select("_key_hash"))
        ),
    )


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join``, but shuffle only the rows that may match when ``lookup`` is too large to broadcast.

    Both sides are read several times. Omit the salting columns, ``spread_by``, if the join keys cannot be skewed.
    """
    if skew.fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    # Hashes are type-dependent, so cast the lookup keys to the types used in ``df``.
    lookup_keys = lookup.select(
        *[col(name).try_cast(df.schema[name].dataType).alias(name) for name in keys]
    )
    candidates, unmatched = _split_by_bloom_filter(df, keys, _hash_keys(lookup_keys))
    if spread_by:
        joined = skew.HotKeys(df, keys).join(candidates, lookup, spread_by, how)
    else:
        joined = candidates.join(lookup, list(keys), how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
