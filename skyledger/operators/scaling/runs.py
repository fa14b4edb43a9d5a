"""Run and gap detection (gaps and islands) for time series that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import seconds_between
from skyledger.operators.scaling.partitioning import with_range_slices
from skyledger.workspace import materialize


def find_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    value_col: str,
    then_by: Sequence[str] = (),
    max_gap_seconds: float | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find each group's maximal runs of consecutive rows with the same non-null ``value_col``.

    Rows are ordered by ``timestamp_col``, nulls first, and then by ``then_by``; together these must be unique
    within a group. A gap longer than ``max_gap_seconds`` also ends a run. Returns each run's first row with

    * ``ended_at`` and ``length``: the run's last timestamp and its row count;
    * ``next_at`` and ``next_value``: the timestamp and value of the next row, null for a group's last run.

    Runs are found in parallel within evenly sized range slices, so ``df`` should be cheap to read twice. Only
    a slice's first and last runs can cross a boundary, so a group's merge task handles at most two rows per
    slice. ``keep`` is a filter on completed runs and is applied as early as possible.
    """
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(
        timestamp_col, *then_by
    )
    single_row_runs = with_range_slices(
        df, *group_cols, timestamp_col, *then_by
    ).withColumns(
        {
            "ended_at": F.col(timestamp_col),
            "length": F.lit(1),
            "next_at": F.lit(None).cast("timestamp"),
            "next_value": F.lit(None).cast(df.schema[value_col].dataType),
        }
    )
    run_filter = F.lit(True) if keep is None else keep
    is_interior = F.col("_inner")
    slice_runs = _merge_runs(
        single_row_runs, slice_window, timestamp_col, value_col, max_gap_seconds
    ).filter(~is_interior | run_filter)
    # Move boundary runs to the null slice for merging. Interior runs are complete and can go to any partition.
    regrouped_runs = slice_runs.withColumn(
        "slice", F.when(is_interior, F.hash(timestamp_col, *then_by))
    )
    return (
        _merge_runs(
            regrouped_runs, slice_window, timestamp_col, value_col, max_gap_seconds
        )
        .filter(run_filter)
        .drop("slice", "_inner")
    )


def _merge_runs(
    runs: DataFrame,
    window: WindowSpec,
    timestamp_col: str,
    value_col: str,
    max_gap_seconds: float | None,
) -> DataFrame:
    """Merge adjacent segments of the same run within ``window``. A run with a ``next_value`` is already complete.

    Only the first and last segments of a merged run are kept, and the first takes its end fields from the last.
    ``_inner`` flags the merged runs that have a neighbour on both sides and so can't be extended.
    """

    def lag(column: str) -> Column:
        return F.lag(column).over(window)

    def lead(column: str) -> Column:
        return F.lead(column).over(window)

    def is_run_boundary(
        earlier: Callable[[str], Column], later: Callable[[str], Column]
    ) -> Column:
        is_same_run = (earlier(value_col) == later(value_col)) & earlier(
            "next_value"
        ).isNull()
        if max_gap_seconds is not None:
            is_same_run &= (
                seconds_between(earlier("ended_at"), later(timestamp_col))
                <= max_gap_seconds
            )
        return ~is_same_run.eqNullSafe(True)

    segment_end = F.struct(
        "ended_at",
        F.sum("length")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("rows_so_far"),
        F.coalesce("next_at", lead(timestamp_col)).alias("next_at"),
        F.coalesce("next_value", lead(value_col)).alias("next_value"),
    )
    rows_before = F.col("_own_end.rows_so_far") - F.col("length")
    merged_columns = {
        "ended_at": F.col("_end.ended_at"),
        "length": F.col("_end.rows_so_far") - rows_before,
        "next_at": F.col("_end.next_at"),
        "next_value": F.col("_end.next_value"),
        "_inner": (rows_before > 0) & F.col("_end.next_value").isNotNull(),
    }
    return (
        runs.withColumns(
            {
                "_opens": is_run_boundary(lag, F.col),
                "_closes": is_run_boundary(F.col, lead),
                "_own_end": segment_end,
            }
        )
        .filter(F.col("_opens") | F.col("_closes"))
        .withColumn(
            "_end",
            F.when(F.col("_closes"), F.col("_own_end")).otherwise(lead("_own_end")),
        )
        .filter("_opens")
        .withColumns(merged_columns)
        .drop("_opens", "_closes", "_own_end", "_end")
    )


def find_gaps(
    df: DataFrame, group_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return each group's distinct non-null timestamps after the first, with the ``seconds`` since the previous one.

    To compute gaps across slice boundaries, a group's task reads only the first and last timestamp of each slice.
    """
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(timestamp_col)
    window_columns = {
        "_previous": F.lag(timestamp_col).over(slice_window),
        "_is_last": F.lead(timestamp_col).over(slice_window).isNull(),
    }
    timestamps_df = (
        df.select(*group_cols, timestamp_col).dropna(subset=timestamp_col).distinct()
    )
    lagged_df = materialize(
        with_range_slices(timestamps_df, *group_cols, timestamp_col).withColumns(
            window_columns
        )
    )
    is_first = F.col("_previous").isNull()
    previous_slice_end = F.when(
        is_first,
        F.lag(timestamp_col).over(
            Window.partitionBy(*group_cols).orderBy(timestamp_col)
        ),
    )
    boundary_df = lagged_df.filter(is_first | F.col("_is_last")).withColumn(
        "_previous", previous_slice_end
    )
    gap_seconds = seconds_between(F.col("_previous"), F.col(timestamp_col))
    return (
        lagged_df.unionByName(boundary_df)
        .filter(~is_first)
        .select(*group_cols, timestamp_col, gap_seconds.alias("seconds"))
    )
