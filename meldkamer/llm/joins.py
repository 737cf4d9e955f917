"""Joins of rows with what is known of their group, when some groups are very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than one in this many of all rows is large, so there are never more large groups than this.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group; rows without one are left out.

    ``groups`` has one row for each value of ``keys``, with its number of rows
    in ``size``; ``total`` is the number of all rows.  The few large groups are
    sent to every task, so that their rows stay where they are; only rows of the
    others are shuffled.  Both tables are read more than once.  Keys must not be null.
    """
    columns = [c for c in groups.columns if c not in keys]
    found = groups.select(*keys, F.struct(*columns).alias("found_group"))
    is_large = F.col(f"found_group.{size}") * LARGE_SHARE > total
    marked = rows.join(F.broadcast(found.where(is_large)), keys, "left")
    others = marked.where("found_group is null").drop("found_group").join(found.where(~is_large), keys)
    return marked.where("found_group is not null").unionByName(others).select(*rows.columns, "found_group.*")
