"""Helpers for controlling where an expression is evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Return ``expr`` as a new column that is evaluated once per row, at this point in the plan.

    The optimizer inlines a regular column's expression into every filter that references it during predicate
    pushdown, which can repeat an expensive parse. Generator output blocks both the inlining and the pushdown.
    """
    return explode(array(expr))
