"""Maintain the derived tables stored alongside the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.exact import EXACT_SUM, mean_from_sum
from skyledger.functions.times import utc_day
from skyledger.operators.cleaning import deduplicate_measurements
from skyledger.operators.curation import repair_readings
from skyledger.operators.reconciliation import get_time_bounds
from skyledger.operators.scaling.joins import join_null_safe, filter_by_keys
from skyledger.operators.views import (
    city_hour_keys,
    merge_temperature_totals,
    temperature_totals,
)
from skyledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    RAW_WEATHER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.folders import Folder, replace_table
from skyledger.sources.tables import KeyedTable
from skyledger.workspace import cached

RAW_BY_DAY = build_schema(RAW_WEATHER_SCHEMA, day=DATE)
STORED_TREND = build_schema(
    city=STRING,
    hour=TIMESTAMP,
    readings=LONG,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    first_load=INT,
    last_load=INT,
    total=EXACT_SUM,
)


def get_trend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``upsert_hourly_trend``. ``total`` allows incremental updates of the mean."""
    return KeyedTable(spark, path, STORED_TREND, ["city", "hour"])


def upsert_hourly_trend(
    df: DataFrame, load_number: int, trend_table: KeyedTable
) -> bool:
    """Merge one load of raw rows into the trend table, upserting only the affected hours.

    The result matches a full recomputation over all loads. Returns False if the load was already applied.
    """
    load_id = f"load-{load_number}"
    if trend_table.has(load_id):
        return False
    load_columns = {"first_load": F.lit(load_number), "last_load": F.lit(load_number)}
    with cached(
        df.groupBy(*city_hour_keys())
        .agg(*temperature_totals())
        .withColumns(load_columns)
    ) as updates_df:
        in_time_range = F.col("hour").isNull() | F.col("hour").between(
            *get_time_bounds(updates_df, "hour")
        )
        existing_df = filter_by_keys(
            trend_table.read().filter(in_time_range), updates_df, trend_table.keys
        ).drop("avg_temp")
        load_aggs = (
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        merged_df = (
            updates_df.unionByName(existing_df)
            .groupBy(*trend_table.keys)
            .agg(*merge_temperature_totals(), *load_aggs)
        )
        return trend_table.upsert(
            merged_df.withColumn(
                "avg_temp", mean_from_sum(F.col("total"), F.col("readings"))
            ),
            load_id,
        )


def read_raw_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``compact_raw_by_day``. Filters on ``day`` use partition pruning."""
    return spark.read.schema(RAW_BY_DAY).parquet(path)


def compact_raw_by_day(raw_df: DataFrame, path: str) -> DataFrame:
    """Write ``raw_df`` partitioned by measurement day, dropping exact duplicates caused by retried writes.

    Only partitions present in ``raw_df`` are overwritten, so a single day can be reprocessed. Files are sized
    by bytes: a small day gets one file, and a large day is split across many tasks. Returns one row per
    written day with ``rows_in``, ``rows_out``, ``cities`` and ``file_count``.
    """
    dated_df = raw_df.select(
        *RAW_WEATHER_SCHEMA.names, utc_day(F.col("api_timestamp")).alias("day")
    )
    sorted_df = (
        dated_df.distinct()
        .hint("rebalance", "day")
        .sortWithinPartitions("day", "city", "api_timestamp")
    )
    table_dir = Folder(raw_df.sparkSession, path)
    staging_dir = table_dir.new_staging_folder()
    sorted_df.write.parquet(staging_dir.path, partitionBy="day")
    for partition in staging_dir.names():
        (table_dir / partition).replace_with(staging_dir / partition)

    compacted_df = read_raw_by_day(raw_df.sparkSession, path).select(
        "day", "city", "_metadata.file_name"
    )
    output_stats_df = (
        compacted_df.groupBy("day", "city", "file_name")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows_out"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
    return join_null_safe(
        dated_df.groupBy("day").agg(F.count("*").alias("rows_in")),
        output_stats_df,
        ["day"],
    )


def curate_measurements(
    raw_df: DataFrame, cities_df: DataFrame, root: str
) -> DataFrame:
    """Rebuild and return the curated table, which analysts can use without knowing the feed's data quality issues.

    Writes one repaired row per station measurement to ``<root>/measurements``, with a ``repaired_polls``
    count. Unusable rows are quarantined in ``<root>/set_aside`` with the reason.
    """
    repaired_df = repair_readings(raw_df, cities_df)
    is_usable = F.col("unusable").isNull()
    replace_table(repaired_df.filter(~is_usable).hint("rebalance"), f"{root}/set_aside")
    measurements_df = deduplicate_measurements(
        repaired_df.filter(is_usable), repaired_polls=F.count_if("repaired")
    )
    return replace_table(measurements_df, f"{root}/measurements")
