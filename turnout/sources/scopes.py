"""Filter a large table by a set of keys, using data skipping and partition pruning to limit reads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, literal, filter_by_keys
from turnout.operators.cleaning import dedupe_mutations
from turnout.operators.sieve import BloomFilter
from turnout.runtime import BROADCAST_ROWS, materialize

_ID_TYPE = "bigint"
_TEMPORAL_TYPES = ("date", "timestamp_ntz")
_MAX_BLOCKS = 10_000
_MAX_RANGES = 16


def _to_numeric_expr(name: str, kind: str) -> str:
    """Return a numeric SQL expression for a column: the ID itself, or days since the epoch for temporal types."""
    return name if kind == _ID_TYPE else f"bigint(unix_date(date({name})))"


def _collect_block_stats(keys: DataFrame, columns: dict[str, str]) -> list[Row]:
    """Collect the min, max and count per column and block of values.

    Blocks are widened until the result fits in ``_MAX_BLOCKS`` rows. The row named '' holds the total key count.
    """
    for extra_bits in count(0, 10):
        struct_exprs = ["struct('' AS name, 0L AS number, 0 AS bits)"] + [
            f"struct('{name}' AS name, {_to_numeric_expr(name, kind)} AS number, {extra_bits + (12 if kind == _ID_TYPE else 4)} AS bits)"
            for name, kind in columns.items()
        ]
        unpivoted_df = keys.selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        ).filter("number IS NOT NULL")
        blocks = unpivoted_df.groupBy("name", F.expr("shiftright(number, bits)"))
        stats = aggregate(
            blocks, low="min(number)", high="max(number)", keys="count(*)"
        ).take(_MAX_BLOCKS + 1)
        if len(stats) <= _MAX_BLOCKS:
            return stats


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_RANGES`` ranges, preserving the widest gaps."""
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_RANGES - 1]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(sorted({0, *split_indices, len(ranges)}))
    ]


class KeyFilter:
    """A semi-join filter. Small key sets are broadcast; larger ones use a Bloom filter to drop rows before the shuffle.

    IDs increase over time, so a few range predicates let scans skip most files, even if one ID is very old.
    Null IDs never match.
    """

    def __init__(self, keys: DataFrame) -> None:
        columns = {
            name: kind
            for name, kind in keys.dtypes
            if kind in (_ID_TYPE, *_TEMPORAL_TYPES)
        }
        stats = _collect_block_stats(keys, columns)
        self.ranges = {
            name: _merge_ranges(
                sorted((row.low, row.high) for row in stats if row.name == name)
            )
            for name in columns
        }
        self._ids = [name for name, kind in columns.items() if kind == _ID_TYPE]
        self._count = sum(row.keys for row in stats if not row.name)
        self._are_few = self._count <= BROADCAST_ROWS
        self._keys = F.broadcast(keys) if self._are_few else keys

    @classmethod
    def touched_by(cls, df: DataFrame, *key: str) -> KeyFilter:
        """Build a filter from the distinct keys of a DataFrame."""
        return cls(materialize(df.selectExpr(*key).distinct()))

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        candidates = self._in_ranges(rows) if self._are_few else self.pick_roughly(rows)
        if self._ids != self._keys.columns:
            return filter_by_keys(candidates, self._keys)
        # Unlike a null-safe join, a plain equi-join lets later steps on the same IDs reuse its shuffle.
        return candidates.join(self._keys, self._ids, "left_semi").select(
            *(f"`{name}`" for name in rows.columns)
        )

    def pick_roughly(self, rows: DataFrame) -> DataFrame:
        """Filter rows by key without shuffling them. The result may include false positives."""
        if self._are_few:
            return self.pick(rows)
        key_types_match = set(self._keys.dtypes) <= set(rows.dtypes)
        return (
            self._sieve.passing(self._in_ranges(rows))
            if key_types_match
            else self._in_ranges(rows)
        )

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self._keys, self._count, BROADCAST_ROWS)

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        for name in self._ids:
            predicates = (
                f"{name} >= {literal(low)} AND {name} <= {literal(high)}"
                for low, high in self.ranges[name]
            )
            rows = rows.filter(" OR ".join(["false", *predicates]))
        return rows


def dedupe_static_log(log: DataFrame) -> DataFrame:
    """Like ``dedupe_mutations``, but only shuffles potential duplicates. The log must not change between scans."""
    duplicate_seqs = materialize(
        log.groupBy("seq").count().filter("count > 1").select("seq")
    )
    bloom_filter = BloomFilter(duplicate_seqs, duplicate_seqs.count(), BROADCAST_ROWS)
    return bloom_filter.failing(log).union(dedupe_mutations(bloom_filter.passing(log)))


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions a stored table by fixed-size blocks of ID or temporal column values.

    Block numbers wrap modulo ``blocks``, so the partition count stays bounded even for sparse IDs.
    """

    columns: Sequence[str] = ()
    ids_per_block: int = 2**24
    days_per_block: int = 128
    blocks: int = 64

    def _block_size(self, kind: str) -> int:
        return self.ids_per_block if kind == _ID_TYPE else self.days_per_block

    def part_of_row(self, dtypes: dict[str, str]) -> str:
        """Build the SQL expression for a row's partition value."""
        exprs = ["'p'"]
        for name in self.columns:
            numeric_expr = f"coalesce({_to_numeric_expr(name, dtypes[name])}, 0)"
            size = self._block_size(dtypes[name])
            exprs.append(
                f"pmod({numeric_expr} DIV {size} - int({numeric_expr} % {size} < 0), {self.blocks})"
            )
        return f"concat_ws('-', {', '.join(exprs)})"

    def may_hold(self, part: str, scope: KeyFilter, dtypes: dict[str, str]) -> bool:
        """Return whether a partition may contain rows that match the key filter."""
        for name, block in zip(self.columns, map(int, part.split("-")[1:])):
            size = self._block_size(dtypes[name])
            block_ranges = (
                (low // size, high // size)
                for low, high in scope.ranges.get(name, [(0, size * self.blocks)])
            )
            if not any(
                (block - first) % self.blocks <= last - first
                for first, last in block_ranges
            ):
                return False
        return True
