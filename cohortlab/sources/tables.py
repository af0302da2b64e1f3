"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import schemas
from cohortlab.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema,
    so column types never depend on what a writer inferred."""
    path = table_path(data_dir, name)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_events")


def mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mortality")
