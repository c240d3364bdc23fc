"""Broadcast key filters that avoid shuffling rows unaffected by a batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from cardmart.sources.frames import can_broadcast

# Caps the broadcast size. This many 64-bit cells gives a false positive rate under 4% for 30 million keys.
MAX_CELLS = 1 << 22

_KEYS_PER_CELL = 4


def bloom_filter_size(num_keys: int) -> int:
    """Return the number of Bloom filter cells for `num_keys` keys, capped at `MAX_CELLS`."""
    return min(MAX_CELLS, num_keys // _KEYS_PER_CELL + 1)


@dataclass(frozen=True)
class Sieve:
    """A key membership filter that may return false positives but never false negatives.

    Rows with the same key always get the same result, regardless of their table.
    """

    table: DataFrame
    matches: Column

    @classmethod
    def of(cls, df: DataFrame, key: str, at_most: int) -> "Sieve":
        """Build an exact filter if `at_most` rows can be broadcast, otherwise a Bloom filter. Assumes short keys."""
        if can_broadcast(df.sparkSession, at_most):
            return cls(df.select(col(key).alias("_wanted")), col(key) == col("_wanted"))
        return cls.bloom(df, key, bloom_filter_size(at_most))

    @classmethod
    def bloom(cls, df: DataFrame, key: str, num_cells: int) -> "Sieve":
        """Build a blocked Bloom filter in which each key sets three bits of one cell."""
        cell_index = expr(f"shiftrightunsigned(xxhash64({key}), 18) % {num_cells}")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        filter_table = df.groupBy(cell_index.alias("_cell")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(
            filter_table,
            (cell_index == col("_cell")) & (mask.bitwiseAND(col("_bits")) == mask),
        )

    def caught(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.table), self.matches, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.table), self.matches, "left_anti")

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Flag matching rows in `flag_col` (Bloom filters only). A row matches at most one cell, so none fan out."""
        joined = df.join(broadcast(self.table), self.matches, "left")
        return joined.select(*df.columns, col("_cell").isNotNull().alias(flag_col))
