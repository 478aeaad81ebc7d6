"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame and returns all of its rows with result columns added, leaving filtering to the
caller. All operators provide these guarantees:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate rows are preserved, and a null or duplicate ``doc_id`` never causes row loss or fan-out.
- An input column with the same name as a result column is overwritten. All others pass through unchanged.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning.
"""
