"""Grouped text roll-ups: ordered ``name(value)`` lists and sorted distinct lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labelled_list(entry: Column, order_by: Column, separator: str = ", ") -> Column:
    """Aggregate: entries joined with ``separator`` ordered by a code, NULL codes first and
    equal codes by entry text. NULL entries add nothing; NULL when no entry remains.

    Repeated entries stay and nothing is truncated.
    """
    items = F.collect_list(
        F.when(entry.isNotNull(), F.struct(order_by.isNotNull().alias("has_code"), order_by.alias("code"), entry.alias("entry")))
    )
    ordered = F.transform(F.array_sort(items), lambda s: s["entry"])
    return F.when(F.size(ordered) > 0, F.array_join(ordered, separator))


def distinct_list(col: Column, separator: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined; NULL if none."""
    values = F.array_sort(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def any_flag(cond: Column, yes: str = "Y", no: str = "N") -> Column:
    """Aggregate: ``yes`` when any row of the group meets ``cond``, else ``no``."""
    return F.when(F.count_if(F.coalesce(cond, F.lit(False))) > 0, yes).otherwise(no)
