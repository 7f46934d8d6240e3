"""Seeded stand-in data: customers, products and orders with valid keys.

Every random draw is a hash of (seed, field, row number), never ``rand()``, so equal
parameters give equal rows under any partitioning or cluster size. Names are drawn from the
distinct cleaned names already landed, through a dense index built without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions import blank_to_null, strip_unicode_space
from basketflow.operators.staging import as_of_col
from basketflow.schemas import CUSTOMER_RECORDS, ORDERS, PRODUCT_CATALOG

CATEGORIES = ("Apparel", "Electronics", "Home Goods")
STATUSES = ("SHIPPED", "DELIVERED", "PROCESSING")
INDEX_BUCKETS = 1024
MICROS_PER_DAY = 86_400_000_000


def draw(seed: int, field: str, row: Column, modulus) -> Column:
    """Deterministic integer in ``[0, modulus)`` for one field of one generated row."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(field), row), F.lit(modulus).cast("bigint"))


def dense_index(values: DataFrame, col: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 without sorting them all in one task.

    Values are hashed into buckets and numbered within each bucket; each bucket then adds the
    number of values in the buckets before it. Only the per-bucket counts (``buckets`` rows)
    are ordered globally.
    """
    hashed = values.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    numbered = hashed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return numbered.join(offsets.select("_b", "_off"), "_b").select(
        col, (F.col("_off") + F.col("_rn") - 1).alias("_idx"))


def name_pool(df: DataFrame, source_col: str, out_col: str) -> DataFrame:
    """Distinct non-empty values after stripping outer white space, case kept."""
    cleaned = blank_to_null(strip_unicode_space(F.col(source_col)))
    return df.select(cleaned.alias(out_col)).where(F.col(out_col).isNotNull()).distinct()


def _pick(rows: DataFrame, pool: DataFrame, col: str, size: int, seed: int) -> DataFrame:
    indexed = dense_index(pool, col)
    return rows.withColumn("_idx", draw(seed, col, F.col("i"), size)).join(
        indexed, "_idx").drop("_idx")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def generate_customers(customer_records: DataFrame, n: int = 50, seed: int = 42,
                       as_of=None) -> DataFrame:
    """``n`` stand-in customers with ids CUST-0001 upward and names drawn from the landed
    customers; empty when either name pool is empty."""
    spark = customer_records.sparkSession
    firsts = name_pool(customer_records, "first_name", "first_name")
    lasts = name_pool(customer_records, "last_name", "last_name")
    n_first, n_last = firsts.count(), lasts.count()
    if n <= 0 or n_first == 0 or n_last == 0:
        return _empty(spark, CUSTOMER_RECORDS)
    rows = spark.range(1, n + 1).withColumnRenamed("id", "i")
    rows = _pick(_pick(rows, firsts, "first_name", n_first, seed), lasts, "last_name", n_last, seed)
    age = draw(seed, "created_at", F.col("i"), 3 * 365 * MICROS_PER_DAY)
    return rows.select(
        F.format_string("CUST-%04d", F.col("i")).alias("customer_id"),
        "first_name", "last_name",
        F.format_string("customer%d.%d@example.test", F.col("i"), F.lit(int(seed))).alias("email"),
        F.timestamp_micros(F.unix_micros(as_of_col(as_of)) - age).alias("created_at"),
    )


def generate_products(product_catalog: DataFrame, n: int = 30, seed: int = 42,
                      as_of=None) -> DataFrame:
    """``n`` stand-in products across Apparel, Electronics and Home Goods, with names drawn
    from the landed catalog and positive 2-place prices; empty when the pool is empty."""
    spark = product_catalog.sparkSession
    names = name_pool(product_catalog, "product_name", "product_name")
    n_names = names.count()
    if n <= 0 or n_names == 0:
        return _empty(spark, PRODUCT_CATALOG)
    rows = _pick(spark.range(1, n + 1).withColumnRenamed("id", "i"), names, "product_name",
                 n_names, seed)
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]),
                            (draw(seed, "category", F.col("i"), len(CATEGORIES)) + 1).cast("int"))
    cents = draw(seed, "price", F.col("i"), 49_999) + 1
    age = draw(seed, "created_at", F.col("i"), 3 * 365 * MICROS_PER_DAY)
    return rows.select(
        F.format_string("PRD-%08d", F.col("i")).alias("product_id"),
        "product_name", category.alias("category"),
        (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("price"),
        F.timestamp_micros(F.unix_micros(as_of_col(as_of)) - age).alias("created_at"),
    )


def generate_orders(customers: DataFrame, products: DataFrame, n: int = 500, seed: int = 42,
                    as_of=None) -> DataFrame:
    """``n`` orders over the given customers and products, keys drawn uniformly with
    replacement; total is price times quantity exactly; times within 90 days before as_of.
    Empty when there are no customers or no priced products."""
    spark = customers.sparkSession
    cust = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    prod = products.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).groupBy(
        "product_id").agg(F.min("price").alias("unit_price"))
    n_cust, n_prod = cust.count(), prod.count()
    if n <= 0 or n_cust == 0 or n_prod == 0:
        return _empty(spark, ORDERS)
    rows = spark.range(1, n + 1).withColumnRenamed("id", "i")
    rows = _pick(rows, cust, "customer_id", n_cust, seed)
    prod_idx = dense_index(prod, "product_id").join(prod, "product_id")
    rows = rows.withColumn("_idx", draw(seed, "product_id", F.col("i"), n_prod)).join(
        prod_idx, "_idx").drop("_idx")
    quantity = draw(seed, "quantity", F.col("i"), 5) + 1
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]),
                          (draw(seed, "status", F.col("i"), len(STATUSES)) + 1).cast("int"))
    as_of_ts = as_of_col(as_of)
    back = draw(seed, "order_ts", F.col("i"), 90 * MICROS_PER_DAY + 1)
    hex8 = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("i").cast("string"))), 1, 8)
    return rows.select(
        F.format_string("ORD-%d-%s", F.col("i"), hex8).alias("order_id"),
        "customer_id", "product_id",
        quantity.alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        (F.col("unit_price") * quantity).cast("decimal(18,2)").alias("order_total"),
        status.alias("order_status"),
        F.timestamp_micros(F.unix_micros(as_of_ts) - back).alias("order_ts"),
        as_of_ts.alias("created_at"),
    )
