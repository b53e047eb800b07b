"""Helpers for controlling where expensive expressions are evaluated in the query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(**values: Column) -> Column:
    """Return a select expression that evaluates the named columns once per row, blocking pushdown.

    Predicate pushdown inlines the expressions a filter references, so they may run several times
    or on rows that a join would have dropped. Catalyst cannot inline them across a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in values.items())))
    )
