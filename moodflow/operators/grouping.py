"""Grouping that carries per-group constant columns along without forcing a sort.

A column that is constant within each group can ride along as ``first(c)``, but
only fixed-width values fit a hash aggregate's buffer: one string there makes
Spark sort every input row instead of hashing it.  Strings are therefore added
to the grouping keys, which hash aggregation holds whatever their type, and
which cannot split a group because the values are constant within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def group_carrying(df: DataFrame, keys: Sequence[str], carry: Sequence[str], *aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` with each ``carry`` column passed through; columns in
    the order keys, carry, aggs.  Every carry column must be constant within a group."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fixed = [c for c in carry if isinstance(types[c], _FIXED_WIDTH)]
    keyed = [c for c in carry if c not in fixed]
    out = df.groupBy(*keys, *keyed).agg(*[F.first(c).alias(c) for c in fixed], *aggs)
    agg_names = [c for c in out.columns if c not in set(keys) | set(carry)]
    return out.select(*keys, *carry, *agg_names)
