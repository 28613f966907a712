"""Joins against lookup tables (lexicons, models, tag lists).

A lookup table is broadcast only after its size has been measured and found
under both limits: a row count and an estimate of its bytes (the bytes of its
string values plus a fixed cost per row).  Above either, the join is left to the
planner (a shuffled join, with adaptive execution splitting skewed keys).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables up to this many rows, and up to this estimated size, are copied
# to every task.  A lexicon or model row is a word and a few numbers.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Estimated bytes per row besides its strings: numbers, row header and hash-table slot.
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class SizeBound:
    """Proven upper bounds on a table's row count and on the bytes of its string values."""

    rows: int
    string_bytes: int

    def estimated_bytes(self) -> int:
        return self.string_bytes + self.rows * ROW_OVERHEAD_BYTES

    def fits(self, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
        return self.rows <= max_rows and self.estimated_bytes() <= max_bytes


def with_size_bound(table: DataFrame, bound: SizeBound) -> DataFrame:
    """Record a proven size bound on a table, so joins need not measure it.

    Filters and projections of the table keep the bound (they add no rows and no
    longer strings); ``lexicon.lookup_scores`` carries it to the lookup side it derives.
    """
    table._moodflow_size_bound = bound
    return table


def size_bound(table: DataFrame) -> SizeBound | None:
    return getattr(table, "_moodflow_size_bound", None)


def measure(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> SizeBound:
    """Rows and string bytes of a table in one aggregate that reads at most ``max_rows + 1`` rows.

    When the table holds more rows than that, the bound returned is over the
    limit, which is all a broadcast decision needs.
    """
    strings = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
    byte_sum = F.lit(0)
    for name in strings:
        byte_sum = byte_sum + F.coalesce(F.octet_length(F.col(name)), F.lit(0))
    row = table.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(byte_sum), F.lit(0)).alias("string_bytes")
    ).first()
    return SizeBound(int(row["rows"]), int(row["string_bytes"]))


def fits_broadcast(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Whether a table is within both broadcast limits: its recorded bound, else a measurement."""
    bound = size_bound(table)
    if bound is not None and bound.fits(max_rows, max_bytes):
        return True
    return measure(table, max_rows).fits(max_rows, max_bytes)


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup side only when proven small."""
    if fits_broadcast(lookup, max_rows):
        lookup = F.broadcast(lookup)
    return left.join(lookup, on, how)
