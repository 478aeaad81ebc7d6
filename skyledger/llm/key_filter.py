"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from skyledger.llm.frames import map_batches
from skyledger.llm.words import splitmix64

# Caps the filter at 16 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
MAX_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 3


def _compute_probes(keys: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's 64-bit block and a mask of its four probe bits in that block."""
    hashes = splitmix64(keys.view(np.uint64))
    masks = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return (((hashes >> 32) * num_blocks) >> 32).view(np.int64), masks.view(np.int64)


class KeyFilter(NamedTuple):
    blocks: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyFilter":
        """Build a filter from a DataFrame with a single non-null bigint column. Scans the input twice."""
        num_blocks = min(MAX_BLOCKS, keys_df.count() // KEYS_PER_BLOCK + 1024)

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(_compute_probes(batch[0].to_numpy(), num_blocks)),
                    names=["block", "bits"],
                )

        block_masks = (
            map_batches(keys_df, hash_batches, "block long, bits long")
            .groupBy("block")
            .agg(bit_or("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        block_indices, masks = _compute_probes(keys, len(self.blocks))
        return self.blocks[block_indices] & masks == masks
