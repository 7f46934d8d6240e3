"""Scans of the landing tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions import money_from_float, parse_time_strict
from basketflow.schemas import LANDING
from basketflow.sources.tables import table_at


def landing_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landing table with its declared schema (no inference)."""
    return spark.read.schema(LANDING[name]).parquet(landing_path(source_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored relation written by one of the jobs."""
    tables, name = table_at(spark, path)
    return tables.read(name)


def normalize_money(df: DataFrame, cols: list[str]) -> DataFrame:
    """Float money columns to decimal(18,2), half up from their printed form."""
    return df.withColumns({c: money_from_float(F.col(c)) for c in cols})


def normalize_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Time text columns to timestamps; malformed text fails the load."""
    return df.withColumns({c: parse_time_strict(F.col(c), c) for c in cols})


def conformed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns and types of a landing table.

    Float amounts and time text, as sources without those types deliver them, are normalised; anything
    else is cast. A column that the source lacks fails the load.
    """
    def of_types(target: type, *sources: type) -> list[str]:
        return [f.name for f in schema if isinstance(f.dataType, target) and isinstance(df.schema[f.name].dataType, sources)]

    money, times = of_types(T.DecimalType, T.FloatType, T.DoubleType), of_types(T.TimestampType, T.StringType)
    return normalize_timestamps(normalize_money(df, money), times).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
