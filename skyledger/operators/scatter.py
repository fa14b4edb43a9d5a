"""Regression, binning and sampling for humidity-temperature scatter plots with billions of points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.scaling.reuse import prevent_column_pruning
from skyledger.operators.series import hourly_means
from skyledger.operators.views import humidity_temp_correlation, with_group_percentage

# A series with a population variance below this is treated as constant, so its correlation is undefined.
MIN_VARIANCE = 1e-9


def _temperature_humidity_points(raw: DataFrame) -> DataFrame:
    return hourly_means(raw, F.avg("humidity").alias("avg_humidity")).filter(
        F.col("avg_humidity").isNotNull()
    )


def humidity_temp_coefficient(raw: DataFrame) -> DataFrame:
    """Compute each city's Pearson correlation and least-squares fit of hourly humidity on hourly temperature.

    Correlation, slope and intercept are null if there are fewer than three hours or either series is constant.
    """
    moments = (
        _temperature_humidity_points(raw)
        .groupBy("city")
        .agg(
            F.count("*").alias("hours"),
            F.avg("avg_temp").alias("mean_x"),
            F.avg("avg_humidity").alias("mean_y"),
            F.var_pop("avg_temp").alias("var_x"),
            F.var_pop("avg_humidity").alias("var_y"),
            F.covar_pop("avg_temp", "avg_humidity").alias("covariance"),
        )
    )
    is_defined = (F.col("hours") >= 3) & (F.least("var_x", "var_y") >= MIN_VARIANCE)
    slope = F.when(is_defined, F.col("covariance") / F.col("var_x"))
    return moments.select(
        "city",
        "hours",
        F.when(
            is_defined, F.col("covariance") / F.sqrt(F.col("var_x") * F.col("var_y"))
        ).alias("correlation"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
    )


def temp_humidity_grid(
    raw: DataFrame, temp_step: int = 2, humidity_step: int = 5
) -> DataFrame:
    """Build a 2D histogram of hourly points, with bins of ``temp_step`` degrees by ``humidity_step`` percent."""
    bin_cols = [
        (F.floor(F.col("avg_temp") / temp_step) * float(temp_step))
        .try_cast("long")
        .alias("temp_from"),
        (F.floor(F.col("avg_humidity") / humidity_step) * float(humidity_step))
        .try_cast("long")
        .alias("humidity_from"),
    ]
    bin_counts = (
        _temperature_humidity_points(raw)
        .groupBy(*bin_cols)
        .agg(F.count("*").alias("points"), F.count_distinct("city").alias("cities"))
    )
    return with_group_percentage(bin_counts, "points", [])


def scatter_sample(raw: DataFrame, sample_size: int = 500, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` points, uniformly within each humidity category.

    Points are ordered by a seeded hash of their key, so the same seed gives the same sample regardless of
    row order. Spark keeps only each task's first ``sample_size`` rows per category before the shuffle.
    """
    points = humidity_temp_correlation(raw).dropna(
        subset=["city", "hour", "avg_humidity"]
    )
    sample_window = Window.partitionBy("humidity_category").orderBy(
        F.xxhash64(F.lit(seed), "city", "hour"), "city", "hour"
    )
    sampled_df = points.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(F.col("sample_no") <= sample_size)
    category_counts = (
        prevent_column_pruning(points)
        .groupBy("humidity_category")
        .agg(F.count("*").alias("population"))
    )
    return sampled_df.join(category_counts, "humidity_category").select(
        "humidity_category",
        "sample_no",
        "population",
        "city",
        "hour",
        "avg_temp",
        "avg_humidity",
    )
