"""A blocked Bloom filter built and probed with column expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never grows beyond this many 64-bit blocks (512 KiB); a fuller filter only lets more through.
MAX_BLOCKS = 65_536
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4


def _mask(key: Column) -> Column:
    """The bits a hashed key sets in its block, taken from disjoint parts of the hash."""
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 20 + 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(BITS_PER_KEY)
    ]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


@dataclass(frozen=True)
class BlockedBloom:
    """Filter over 64-bit hashes: all bits of one key lie in one block, so a probe reads one number."""

    blocks: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame) -> "BlockedBloom":
        """The filter of a one-column table of hashed keys; the driver receives at most ``MAX_BLOCKS`` numbers."""
        keys = keys.toDF("key").where("key is not null")
        wanted = keys.count() // KEYS_PER_BLOCK + 1
        size = min(MAX_BLOCKS, max(16, 1 << (wanted - 1).bit_length()))
        filled = keys.groupBy(F.pmod("key", F.lit(size)).cast("int").alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
        blocks = [0] * size
        for row in filled.collect():
            blocks[row.block] = row.bits
        return cls(tuple(blocks))

    def column(self) -> Column:
        """The filter as a constant array, to be bound once outside of lambdas."""
        return F.split(F.lit(",".join(map(str, self.blocks))), ",").cast("array<bigint>")

    def may_hold(self, blocks: Column, key: Column) -> Column:
        """False only for keys that the filter surely lacks; ``blocks`` is ``column()``."""
        mask = _mask(key)
        block = F.get(blocks, F.pmod(key, F.lit(len(self.blocks))).cast("int"))
        return block.bitwiseAND(mask) == mask
