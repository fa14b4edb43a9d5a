"""Optimizer barriers that prevent Spark from recomputing expensive work within a query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_HASH = -(2**31)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    With ``withColumns``, predicate pushdown inlines a copy of each expression a filter references, so one
    message could be parsed a dozen times. Filters on a generator's output are not pushed below it.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def prevent_column_pruning(aggregated_df: DataFrame) -> DataFrame:
    """Add an always-true filter that references every column, so none can be pruned.

    Two branches of a plan reuse a shuffle exchange only if they read the same columns from it. A branch
    that needs just a few of an aggregate's columns would otherwise scan the source a second time.
    """
    return aggregated_df.filter(F.hash(*aggregated_df.columns) >= _MIN_HASH)


# SQL equivalent of the ``prevent_column_pruning`` predicate.
PREVENT_PRUNING_SQL = f"hash(*) >= {_MIN_HASH}"
