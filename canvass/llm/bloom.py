"""A blocked Bloom filter (Putze et al., 2007), built and probed with built-in functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from canvass.llm.frames import stage

BITS_PER_KEY = 16
# Bounds the broadcast filter to 32 MB of bits. A fuller filter only passes more false positives.
MAX_BLOCKS = 2**19

# For each word of a block, the one bit that a key's ``_pattern`` picks in it.
_BIT_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_pattern, {6 * n}) & 63))"
    for n in range(8)
}


def _add_hash_columns(rows: DataFrame, key: Column | str, n_blocks: int) -> DataFrame:
    return rows.withColumns(
        {
            "_block": pmod(xxhash64(key), lit(n_blocks)),
            "_pattern": xxhash64(key, lit(0)),
        }
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each word of one block, so a test reads a single row."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, rows: DataFrame, key: Column | str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """The filter of all values of a key, which must have the same type wherever it is tested."""
        n_blocks = min(
            max(
                math.ceil(rows.count() * BITS_PER_KEY / (64 * len(_BIT_MASK_EXPRS))), 1
            ),
            max_blocks,
        )
        words = (
            expr(f"bit_or({bit}) AS {word}") for word, bit in _BIT_MASK_EXPRS.items()
        )
        return cls(
            stage(_add_hash_columns(rows, key, n_blocks).groupBy("_block").agg(*words)),
            n_blocks,
        )

    def mark(self, rows: DataFrame, key: Column | str, flag: str) -> DataFrame:
        """Add a ``flag`` that is true for all keys in the filter, and for a few others. The rows are not shuffled."""
        has_bits = " AND ".join(
            f"{word} & {bit} != 0" for word, bit in _BIT_MASK_EXPRS.items()
        )
        probed = _add_hash_columns(rows, key, self.n_blocks).join(
            broadcast(self.blocks), "_block", "left"
        )
        return probed.withColumn(flag, expr(f"nvl({has_bits}, false)")).drop(
            "_block", "_pattern", *_BIT_MASK_EXPRS
        )

    def possible_hits(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """All rows whose key is in the filter, and a few others."""
        return (
            self.mark(rows, key, "_is_possible")
            .filter("_is_possible")
            .drop("_is_possible")
        )
