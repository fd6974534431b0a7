"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

# 32 MB. Beyond this capacity the false positive rate rises, and the join drops the extra rows.
MAX_BLOCKS = 1 << 22
_BIT_SHIFTS = (0, 6, 12, 18)
_BLOCK_SHIFT = 24


@dataclass(frozen=True)
class Sieve:
    """Blocked Bloom filter in which each fingerprint sets four bits in one 64-bit block."""

    blocks: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Sieve":
        """Build a Bloom filter from a column of 64-bit fingerprints."""
        n_blocks = min(2 * rows.count() + 1, MAX_BLOCKS)
        block_index = shiftrightunsigned(column, _BLOCK_SHIFT) % n_blocks
        bit_positions = (
            f"int(shiftright({column}, {shift}) & 63)" for shift in _BIT_SHIFTS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )
        block_masks = (
            rows.groupBy(block_index.alias("block"))
            .agg(expr(f"bit_or({mask_expr}) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(n_blocks, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Test each fingerprint for membership. May give false positives, never false negatives."""
        masks = reduce(
            np.bitwise_or, (1 << (fingerprints >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return (
            self.blocks[(fingerprints >> _BLOCK_SHIFT) % len(self.blocks)] & masks
            == masks
        )
