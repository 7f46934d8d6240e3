"""Writing relations: stored tables, published views and landing loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.tables import table_at

def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` whole with ``df`` and return a scan of what was written.

    Readers keep the old table until the new one is complete, and for good if the write fails. The
    returned frame reads the stored files, so later steps start from the written table instead of
    recomputing its lineage.
    """
    tables, name = table_at(df.sparkSession, path)
    return tables.replace(name, df)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a relation for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df


class EmptyLoadError(RuntimeError):
    """Raised when a load would replace a landing table with no rows."""


def load_landing(df: DataFrame, path: str, allow_empty: bool = False) -> int:
    """Replace a landing table whole and return the number of rows written.

    An empty frame is refused unless ``allow_empty`` is set, so a failed upstream step
    cannot silently blank a table. The existing table also stays when the write fails.
    """
    if not allow_empty and df.isEmpty():
        raise EmptyLoadError(f"refusing to replace {path} with an empty frame")
    # Parquet keeps row counts in its file footers, so this count reads no data pages.
    return materialize_table(df, path).count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is there; any trouble in finding out is raised, never taken for a no."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)
