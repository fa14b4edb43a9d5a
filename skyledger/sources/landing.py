"""The raw landing table and its dead-letter, incomplete-message and load ledger tables."""

import json
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.schemas import (
    INCOMPLETE_MESSAGES_SCHEMA,
    LOAD_LEDGER_SCHEMA,
    RAW_WEATHER_SCHEMA,
    REJECTION_SCHEMA,
    STORED_DEAD_LETTERS_SCHEMA,
)
from skyledger.sources.folders import Folder
from skyledger.sources.tables import AppendTable, Audit

TABLE_DESCRIPTION = "One row per accepted poll, as it arrived. Only ever appended to; all views are built on it."
COLUMN_DESCRIPTIONS = {
    "city": "The name that the poller asked the API for",
    "temperature": "Degrees Celsius; the one field a message must have",
    "humidity": "Relative, in percent; 0 to 100 is meant but not enforced",
    "weather_main": "Group of the first reported condition, such as Snow or Mist",
    "weather_description": "The same condition in the API's fuller wording",
    "wind_speed": "Metres per second",
    "api_timestamp": "When the station measured",
    "ingestion_timestamp": "When the poller fetched, by its own clock",
    "processing_timestamp": "When the loader validated the message",
}


@dataclass(frozen=True)
class DeadLetters:
    """Dead-letter store that tracks rejected messages and which of them have been resolved."""

    received: AppendTable
    resolved: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "DeadLetters":
        return cls(
            received=AppendTable(spark, f"{root}/received", STORED_DEAD_LETTERS_SCHEMA),
            resolved=AppendTable(spark, f"{root}/resolved", REJECTION_SCHEMA),
        )

    def append(self, rejected_df: DataFrame, load_id: str) -> bool:
        """Append a load's rejected messages. Return False if the load was already written."""
        return self.received.append(
            rejected_df.withColumn("rejected_in", F.lit(load_id)), load_id
        )

    def remove(self, resolved_df: DataFrame, load_id: str) -> bool:
        """Mark the given dead letters as resolved."""
        return self.resolved.append(resolved_df, load_id)

    def of_day(self, day: date) -> "DeadLetters":
        """Return the store scoped to the loads in one day partition."""
        return replace(self, received=self.received.of_day(day))

    def read(self) -> DataFrame:
        """Return the unresolved dead letters, with the id of the rejecting load in ``rejected_in``."""
        return self.received.read().join(
            self.resolved.read(), REJECTION_SCHEMA.names, "anti"
        )


@dataclass(frozen=True)
class LandingZone:
    """All tables written by the loader."""

    raw: AppendTable
    dead_letters: DeadLetters
    incomplete: AppendTable
    ledger: AppendTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType = RAW_WEATHER_SCHEMA,
        audit: Audit | None = None,
    ) -> "LandingZone":
        """Return the landing zone under ``root``. ``schema`` and ``audit`` apply to the raw table."""
        return cls(
            raw=AppendTable(spark, f"{root}/raw_weather", schema, audit),
            dead_letters=DeadLetters.at(spark, f"{root}/dead_letters"),
            incomplete=AppendTable(
                spark, f"{root}/incomplete_messages", INCOMPLETE_MESSAGES_SCHEMA
            ),
            ledger=AppendTable(spark, f"{root}/load_ledger", LOAD_LEDGER_SCHEMA),
        )

    def of_day(self, day: date) -> "LandingZone":
        """Return the landing zone with each table scoped to the partition for one UTC processing date."""
        return LandingZone(
            **{name: table.of_day(day) for name, table in vars(self).items()}
        )


def create_raw_table(spark: SparkSession, name: str, path: str) -> AppendTable:
    """Register the landing table at ``path`` in the catalog, with its comments. Fails if ``name`` already exists."""
    columns = [
        StructField(
            f.name, f.dataType, metadata={"comment": COLUMN_DESCRIPTIONS[f.name]}
        )
        for f in RAW_WEATHER_SCHEMA
    ]
    Folder(spark, path).create()
    spark.catalog.createTable(
        name,
        path,
        "parquet",
        StructType(columns),
        description=TABLE_DESCRIPTION,
        recursiveFileLookup="true",
    )
    # Invalidate the empty file listing that was cached when the table was created.
    spark.catalog.refreshTable(name)
    return AppendTable(spark, path, RAW_WEATHER_SCHEMA, catalog_name=name)


def named_table(spark: SparkSession, name: str) -> AppendTable:
    """Return the landing table registered as ``name``, using its catalog location and schema."""
    metadata_json = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()[0]
    return AppendTable(
        spark,
        unquote(json.loads(metadata_json)["location"]),
        spark.table(name).schema,
        catalog_name=name,
    )


def scan_raw(spark: SparkSession, name: str) -> DataFrame:
    """Read the landing table by catalog name, refreshing it to include all committed loads."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column of a catalog table, with its schema metadata and non-null count."""
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("nullable"),
            F.lit(field.metadata.get("comment")).cast("string").alias("description"),
            F.count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )
