"""Joining rows to their groups where a few groups hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this part of all rows is hot, so there are fewer than 1000 of them.
HOT_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str, total: int) -> DataFrame:
    """The ``rows`` that have a group, with its columns.

    ``groups`` has one row for each key, with the number of its rows in ``size``;
    ``total`` is the sum of the sizes.  Hot groups are broadcast, as they are few
    however large the table is.  All others are joined by a shuffle, where no key
    brings more than a thousandth of the rows to one task.  Both inputs are read
    twice, so they should be stored tables.
    """
    hot = groups.where(F.col(size) * HOT_PART > total)
    cold = groups.where(F.col(size) * HOT_PART <= total)
    return rows.join(F.broadcast(hot), key).unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key))
