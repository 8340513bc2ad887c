"""Filter tables by a set of keys, where the tables may be far larger than the set."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from canvass.functions import sql
from canvass.operators import joins
from canvass.sources.tables import materialize

# Each Bloom filter slot (one row) covers about this many bytes of keys. A key sets two bits in every word of its slot.
_KEY_BYTES_PER_SLOT = 1024
_BIT_MASK_SQL = "shiftleft(1L, int(shiftright(_digest, {}) & 63))"
_WORD_MASKS_SQL = {
    f"_word_{n}": f"({_BIT_MASK_SQL.format(12 * n)} | {_BIT_MASK_SQL.format(12 * n + 6)})"
    for n in range(4)
}


def _with_digest(rows: DataFrame, columns: Sequence[str], n_slots: int) -> DataFrame:
    """Add each key's hash (``_digest``) and Bloom filter ``_slot``. The hash is null if any key column is null."""
    string_exprs = [f"string({sql.quote_identifier(column)})" for column in columns]
    digest = F.expr(
        f"IF({' OR '.join(f'{expr} IS NULL' for expr in string_exprs)}, NULL, xxhash64({', '.join(string_exprs)}))"
    )
    return rows.withColumn("_digest", digest).withColumn(
        "_slot", pmod(xxhash64("_digest"), lit(n_slots))
    )


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys, materialized and sized once for reuse in semi and anti joins.

    A small set is broadcast directly. For a large set, a Bloom filter is broadcast instead, followed by its false
    positives. Both strategies are exact, and the filtered table is shuffled only if the false positives are also
    too large to broadcast.

    Attributes:
        first, last: the minimum and maximum of the first key column. Parquet statistics prune files outside
            this range, so very little is read from a table that is sorted by key.
    """

    keys: DataFrame
    first: str | None
    last: str | None
    n_bytes: int
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, rows: DataFrame) -> "KeySet":
        """Build a key set from the distinct rows that contain no nulls."""
        keys = materialize(rows.dropna().distinct())
        return cls(
            keys,
            *keys.agg(
                F.min(keys[0]), F.max(keys[0]), joins.broadcast_bytes(keys)
            ).first(),
        )

    @classmethod
    def of_difference(cls, rows: DataFrame, excluded_df: DataFrame) -> "KeySet":
        """Build a key set from the rows not in ``excluded_df``. Both sides are deduplicated first to handle hot keys."""
        return cls.of(rows.distinct().subtract(excluded_df.distinct()))

    def __bool__(self) -> bool:
        return self.first is not None

    @property
    def is_small(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return self.n_bytes <= joins.MAX_BROADCAST_BYTES

    def pick(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` match a key (semi join)."""
        return self._match(
            rows.filter(col(columns[0]).between(self.first, self.last)),
            columns,
            "left_semi",
        )

    def omit(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` match no key (anti join)."""
        return self._match(rows, columns, "left_anti") if self else rows

    def sift(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns`` pass the Bloom filter: all true matches plus a few false positives."""
        return self._join_filter(rows, columns, "left_semi").select(*rows.columns)

    def _match(self, rows: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
        if self.is_small:
            joined_df = joins.lookup_join(
                rows, self.keys.toDF(*columns), columns, rows.columns, how, self.n_bytes
            )
        else:
            joined_df = self._match_by_filter(rows, columns, how)
        return joined_df.select(*rows.columns)

    @cached_property
    def _bloom_filter(self) -> tuple[DataFrame, int]:
        """The materialized Bloom filter and its slot count."""
        n_slots = max(
            1, min(self.n_bytes // _KEY_BYTES_PER_SLOT, joins.get_max_broadcast_rows())
        )
        by_slot = _with_digest(self.keys, self.keys.columns, n_slots).groupBy(
            col("_slot").alias("_filled_slot")
        )
        return (
            materialize(
                by_slot.agg(
                    *(
                        F.expr(f"bit_or({mask}) AS {word}")
                        for word, mask in _WORD_MASKS_SQL.items()
                    )
                )
            ),
            n_slots,
        )

    def _join_filter(
        self, rows: DataFrame, columns: tuple[str, ...], how: str
    ) -> DataFrame:
        with self._lock:
            bloom_df, n_slots = self._bloom_filter
        mask_checks = (
            f"({word} & {mask}) = {mask}" for word, mask in _WORD_MASKS_SQL.items()
        )
        join_condition = F.expr(" AND ".join(["_slot = _filled_slot", *mask_checks]))
        return _with_digest(rows, columns, n_slots).join(
            broadcast(bloom_df), join_condition, how
        )

    def _match_by_filter(
        self, rows: DataFrame, columns: tuple[str, ...], how: str
    ) -> DataFrame:
        prefiltered_df = self.sift(rows, *columns)
        false_positives = materialize(
            prefiltered_df.select(*columns)
            .distinct()
            .join(self.keys.toDF(*columns), [*columns], "left_anti")
        )
        if how == "left_semi":
            return joins.lookup_join(
                prefiltered_df, false_positives, columns, rows.columns, "left_anti"
            )
        probed_df = self._join_filter(rows, columns, "left").select(
            *rows.columns, "_filled_slot"
        )
        flagged_df = joins.lookup_join(
            probed_df,
            false_positives.withColumn("_is_stray", lit(True)),
            columns,
            rows.columns,
            "left",
        )
        return flagged_df.filter("_filled_slot IS NULL OR _is_stray")
