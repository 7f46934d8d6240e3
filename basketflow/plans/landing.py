"""Loading the landing area: from raw JSON envelopes, or from seeded stand-in data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.schemas import CUSTOMER_RECORDS, ORDERS, PRODUCT_CATALOG
from basketflow.sources import envelopes as env
from basketflow.sources import generate as gen
from basketflow.sources.landing import conformed, read_table
from basketflow.sources.sinks import EmptyLoadError, load_landing, materialize_table

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])
ENVELOPE_REPORT = T.StructType(LOAD_REPORT.fields + [T.StructField("docs_rejected", T.LongType())])


SCHEMAS = {"customers": CUSTOMER_RECORDS, "products": PRODUCT_CATALOG, "orders": ORDERS}


def _load_or_keep(df: DataFrame, target: str, table: str) -> int:
    """Replace the table with ``df``; an empty frame leaves the table as it was."""
    try:
        return load_landing(conformed(df, SCHEMAS[table]), f"{target}/{table}")
    except EmptyLoadError:
        return 0


def land_envelopes(spark: SparkSession, envelopes: DataFrame, target: str) -> DataFrame:
    """Land customers and products from raw documents under ``target``.

    Rejected documents of both entities are written with their reason to
    ``target/rejected_documents``; ``target/customers`` and ``target/products`` are each
    replaced whole by the rows of the accepted documents, unless there are none. Returns
    rows loaded and distinct documents rejected per table.
    """
    specs = (env.CUSTOMERS, env.PRODUCTS)
    checked = {s.entity: env.check_documents(envelopes, s) for s in specs}
    rejects = env.rejected_documents(checked["customers"]).unionByName(
        env.rejected_documents(checked["products"]))
    stored = materialize_table(rejects, f"{target}/rejected_documents")
    rejected = {r["entity"]: r["docs"] for r in stored.groupBy("entity").agg(
        F.count_distinct("doc_id").alias("docs")).collect()}
    report = []
    for spec in specs:
        rows = env.unwrap_records(checked[spec.entity], spec).select(
            *env.LANDING_COLUMNS[spec.entity])
        loaded = _load_or_keep(rows, target, spec.entity)
        report.append((spec.entity, loaded, int(rejected.get(spec.entity, 0))))
    return spark.createDataFrame(report, ENVELOPE_REPORT)


def generate_and_land(spark: SparkSession, customer_records: DataFrame,
                      product_catalog: DataFrame, target: str, n_customers: int = 50,
                      n_products: int = 30, n_orders: int = 500, seed: int = 42,
                      as_of=None) -> DataFrame:
    """Generate stand-in customers, products and orders and land them as three tables
    under ``target``, each replaced whole. Orders draw from the generated customers and products as
    stored, so every order key resolves. Returns rows loaded per table: 0 where a generator yields
    nothing, in which case that table is empty afterwards."""
    def load(table: str, df: DataFrame) -> int:
        return load_landing(conformed(df, SCHEMAS[table]), f"{target}/{table}", allow_empty=True)

    loaded = [("customers", load("customers", gen.generate_customers(customer_records, n_customers, seed, as_of))),
              ("products", load("products", gen.generate_products(product_catalog, n_products, seed, as_of)))]
    orders = gen.generate_orders(read_table(spark, f"{target}/customers"), read_table(spark, f"{target}/products"), n_orders, seed, as_of)
    return spark.createDataFrame([*loaded, ("orders", load("orders", orders))], LOAD_REPORT)
