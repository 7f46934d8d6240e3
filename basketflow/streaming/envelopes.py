"""Landing customer and product records from raw documents arriving as a stream.

Copies of a delivery repeat the whole row, including its arrival time. The ids handled so far are
stored by day of arrival, and a micro-batch reads and compares those of its own days only, so a late
document is landed however late it is, and a copy never twice. Each micro-batch writes its accepted
records and its rejected documents into its own ``batch=<id>`` folder with overwrite, so replaying a
micro-batch after a failure rewrites the same files instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.schemas import RECORD_ENVELOPES
from basketflow.sources import envelopes as env
from basketflow.sources.sinks import path_exists

SPECS = (env.CUSTOMERS, env.PRODUCTS)
ID_FIELD = {"customers": "customer_id", "products": "product_id"}


def read_envelope_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Envelope files as a stream, oldest first."""
    return (spark.readStream.schema(RECORD_ENVELOPES)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def _new_documents(batch: DataFrame, batch_id: int, handled: str) -> DataFrame:
    """The documents that no other micro-batch has handled. Its own entries don't count, so that a
    micro-batch replayed after a failure does the same work again."""
    spark = batch.sparkSession
    batch = batch.withColumn("day", F.to_date("received_at"))
    if not path_exists(spark, handled):
        return batch
    days = [row.day for row in batch.select("day").where("day IS NOT NULL").distinct().collect()]  # a day of arrival is one row here
    earlier = (spark.read.schema("doc_id long, day date, batch long").parquet(handled)
               .where(F.col("day").isin(days) | F.col("day").isNull()).where(F.col("batch") != batch_id))
    # A missing time of arrival is a day like any other.
    same = batch["doc_id"].eqNullSafe(earlier["doc_id"]) & batch["day"].eqNullSafe(earlier["day"])
    return batch.join(earlier, same, "left_anti")


def land_envelope_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    handled = f"{target}/handled"
    batch = _new_documents(batch, batch_id, handled)
    for spec in SPECS:
        checked = env.check_documents(batch, spec)
        rows = env.unwrap_records(checked, spec)
        rows.write.mode("overwrite").parquet(f"{target}/{spec.entity}/batch={batch_id}")
        env.rejected_documents(checked).write.mode("overwrite").parquet(
            f"{target}/rejected/{spec.entity}/batch={batch_id}")
    (batch.select("doc_id", "day").distinct().write.mode("overwrite").partitionBy("day")
     .parquet(f"{handled}/batch={batch_id}"))


def stream_landing_envelopes(spark: SparkSession, source: str, target: str,
                             checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every available envelope file, then return the landed records of both
    entities as (entity, doc_id, record_no, record_id)."""
    query = (read_envelope_stream(spark, source, files_per_trigger).writeStream
             .foreachBatch(lambda df, bid: land_envelope_batch(df, bid, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    parts = []
    for spec in SPECS:
        landed = spark.read.parquet(f"{target}/{spec.entity}")
        parts.append(landed.select(
            F.lit(spec.entity).alias("entity"), "doc_id", "record_no",
            F.col(ID_FIELD[spec.entity]).alias("record_id")))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB over record_envelopes) for the landed rows after the whole stream.
STREAM_LANDING_ENVELOPES_SQL = f"""
SELECT 'customers' AS entity, doc_id, record_no, customer_id AS record_id
FROM ({env.INGEST_CUSTOMER_ENVELOPES_SQL})
UNION ALL
SELECT 'products', doc_id, record_no, product_id FROM ({env.INGEST_PRODUCT_ENVELOPES_SQL})
"""
