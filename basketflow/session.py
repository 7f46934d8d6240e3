"""Session settings the pipeline relies on, and the folder it writes tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: days are UTC days, casts follow ANSI rules, and adaptive
# execution may re-plan joins (broadcast a side only once its measured size is small) and
# split skewed shuffle partitions at run time.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

WAREHOUSE_CONF = "basketflow.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the pipeline's session settings to an existing session."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)
    return spark


READ_SIZE = "spark.sql.files.maxPartitionBytes"
SPARKS_READ_SIZE = "134217728b"


def read_in_small_parts(spark: SparkSession) -> SparkSession:
    """Let a task read 32 MB of a table instead of Spark's 128 MB, unless the session has a size of its own.

    Order rows take some ten to twenty times their file size in memory, and tasks sort all that they
    read to keep one version per order.
    """
    if spark.conf.get(READ_SIZE) == SPARKS_READ_SIZE:
        spark.conf.set(READ_SIZE, "32m")
    return spark


BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARKS_BATCH_SIZE = "67108864b"


def pass_texts_in_small_batches(spark: SparkSession) -> SparkSession:
    """Let Python functions get 8 MB of a table at once instead of Spark's 64 MB, unless the session has a size of its own.

    Every task holds a batch of texts several times over, in Spark and in Python.
    """
    if spark.conf.get(BATCH_SIZE, SPARKS_BATCH_SIZE) == SPARKS_BATCH_SIZE:
        spark.conf.set(BATCH_SIZE, "8m")
    return spark


FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTS_A_READ = 4


def shuffle_in_small_parts(table: DataFrame) -> DataFrame:
    """Let shuffles begin with four parts for each part in which ``table`` is read, or the session's number if larger.

    With a fixed number, what a task sorts after a shuffle grows with the table. Adaptive execution joins
    parts that are small.
    """
    conf = table.sparkSession.conf
    least = int(conf.get(FIRST_PARTS, None) or conf.get("spark.sql.shuffle.partitions"))
    conf.set(FIRST_PARTS, str(max(least, PARTS_A_READ * table.rdd.getNumPartitions())))
    return table


def shuffle_into_first_parts(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle rows by ``columns`` into all the parts that shuffles begin with.

    Adaptive execution doesn't join these parts, for steps that hold much more in memory than they read.
    """
    conf = df.sparkSession.conf
    return df.repartition(int(conf.get(FIRST_PARTS, None) or conf.get("spark.sql.shuffle.partitions")), *columns)


def build_session(master: str | None = None, app_name: str = "basketflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**PIPELINE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder the jobs write their tables under.

    Uses ``basketflow.warehouse.dir`` when set, else a subfolder of the cluster's shared
    ``spark.checkpoint.dir``. A machine-local folder would be wrong on a cluster, so there is
    no fallback: one of the two settings must be present.
    """
    root = _conf(spark, WAREHOUSE_CONF)
    if root:
        return root.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/basketflow-warehouse"
    master = _conf(spark, "spark.master") or ""
    if master.startswith("local"):
        # Single-machine session: a private scratch folder is shared by every task.
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.conf.set(WAREHOUSE_CONF, root)
        return root
    raise RuntimeError(
        f"Set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder for written tables")


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables derived from one landing folder, stable across runs."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{tag}"
