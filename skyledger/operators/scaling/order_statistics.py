"""Exact ranks and percentiles without sorting a whole group in one task.

For percentiles, equal values are first aggregated into counts. Values are assigned to log-scale
buckets, each bucket is sorted independently, and a cumulative count over the buckets gives each
one's row offset. Only that cumulative count spans a whole group, and the range of a double limits
it to 727,000 buckets regardless of row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.scaling.joins import join_lookup, join_null_safe
from skyledger.operators.scaling.partitioning import apply_by_group_size
from skyledger.operators.scaling.reuse import prevent_column_pruning
from skyledger.workspace import materialize

BUCKETS_PER_LOG_UNIT = 512


def _band(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_rows")


def rank_descending(
    df: DataFrame,
    order_cols: Sequence[str],
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``, each row's 1-based rank within its group by descending ``order_cols``.

    Ties share a rank and leave a gap, and nulls rank last. The first ordering column must be numeric.
    """
    bucketed_df = prevent_column_pruning(df).withColumn(
        "_band", _band(F.col(order_cols[0]))
    )
    bucket_offsets = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.count("*").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            _preceding_row_count(
                Window.partitionBy(*group_cols).orderBy(F.desc("_band"))
            ).alias("_above"),
        )
    )
    rank_in_bucket = F.rank().over(
        Window.partitionBy(*group_cols, "_band").orderBy(*map(F.desc, order_cols))
    )
    ranked_df = join_null_safe(
        bucketed_df.withColumn("_rank", rank_in_bucket),
        bucket_offsets,
        [*group_cols, "_band"],
    )
    return ranked_df.select(
        *df.columns, (F.col("_above") + F.col("_rank")).alias(rank_col)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *extra_aggs: Column,
    occurrences: str | None = None,
) -> DataFrame:
    """Compute ``extra_aggs`` and each named percentile per group, over the rows with a non-null ``value_col``.

    A percentile is linearly interpolated at the zero-based position ``fraction * (n - 1)`` of the ``n`` sorted
    values. ``occurrences`` names an optional column of frequency weights. Groups are counted first, and those
    that fit in one task are sorted there. For larger groups, only the buckets that contain a percentile
    position are shuffled.
    """
    weight = F.col(occurrences) if occurrences else F.lit(1)

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        if occurrences:
            array_agg = F.percentile(value_col, list(fractions.values()), weight)
            percentiles = {
                name: F.col("_held")[index] for index, name in enumerate(fractions)
            }
        else:
            # For unweighted values, sorting an array is several times faster than Spark's percentile.
            array_agg = F.sort_array(F.collect_list(value_col))
            percentiles = {
                name: _interpolate_percentile(F.col("_held"), fraction)
                for name, fraction in fractions.items()
            }
        return (
            small_df.groupBy(*group_cols)
            .agg(*extra_aggs, array_agg.alias("_held"))
            .withColumns(percentiles)
            .drop("_held")
        )

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        values_df = large_df.select(
            *group_cols, F.col(value_col).alias("_value"), weight.alias("_rows")
        )
        percentiles_df = _bucketed_percentiles(values_df, group_cols, fractions)
        return (
            join_null_safe(
                large_df.groupBy(*group_cols).agg(*extra_aggs),
                percentiles_df,
                group_cols,
            )
            if extra_aggs
            else percentiles_df
        )

    return apply_by_group_size(
        df.filter(F.col(value_col).isNotNull()),
        group_cols,
        aggregate_small_groups,
        aggregate_large_groups,
    )


def _interpolate_percentile(sorted_values: Column, fraction: float) -> Column:
    position = (F.size(sorted_values) - 1) * float(fraction)
    lower, upper = (sorted_values[round_fn(position)] for round_fn in (F.floor, F.ceil))
    return lower + (upper - lower) * (position - F.floor(position))


def _bucketed_percentiles(
    values_df: DataFrame, group_cols: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    bucketed_df = values_df.withColumn("_band", _band(F.col("_value")))
    positions = {
        name: (F.col("_total") - 1) * float(fraction)
        for name, fraction in fractions.items()
    }

    def contains_index(index: Column) -> Column:
        return (F.col("_before") <= index) & (index < F.col("_before") + F.col("_rows"))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_index(round_fn(position)), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    group_window = Window.partitionBy(*group_cols)
    target_buckets = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_before": _preceding_row_count(group_window.orderBy("_band")),
                "_total": F.sum("_rows").over(group_window),
            }
        )
        .filter(
            F.greatest(
                *(
                    contains_index(round_fn(position))
                    for position in positions.values()
                    for round_fn in (F.floor, F.ceil)
                )
            )
        )
        .drop("_rows")
    )
    return (
        join_lookup(
            bucketed_df, materialize(target_buckets), [*group_cols, "_band"], "inner"
        )
        .groupBy(*group_cols, "_band", "_before", "_total", "_value")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before")
            + _preceding_row_count(
                Window.partitionBy(*group_cols, "_band").orderBy("_value")
            ),
        )
        .groupBy(*group_cols)
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
