"""Data-quality checks and rule reports.

Checks aggregate on the executors; only their small reports reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import line_amount
from basketflow.operators.kpis import (
    CUSTOMER_LTV_30D_SQL,
    DAILY_REVENUE_BY_DATE_BODY,
    MONTHLY_REVENUE_BY_CATEGORY_BODY,
    TOP_PRODUCTS_90D_SQL,
)
from basketflow.operators.marts import (
    DIM_CUSTOMERS_BODY,
    DIM_PRODUCTS_BODY,
    FACT_ORDER_ITEMS_BODY,
    FACT_ORDERS_BODY,
    ITEM_CTES,
)
from basketflow.operators.staging import (
    STG_CUSTOMERS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    sql_with,
)
from basketflow.schemas import CHECK_REPORT


@dataclass(frozen=True)
class ColumnCheck:
    relation: str
    column: str
    check: str  # "not_null" or "unique"


# Column checks per layer, in report order.
STAGING_CHECKS = [
    ColumnCheck("stg_customers", "customer_id", "not_null"),
    ColumnCheck("stg_customers", "customer_id", "unique"),
    ColumnCheck("stg_customers", "email", "not_null"),
    ColumnCheck("stg_orders", "order_id", "not_null"),
    ColumnCheck("stg_orders", "order_id", "unique"),
    ColumnCheck("stg_orders", "customer_id", "not_null"),
    ColumnCheck("stg_products", "product_id", "not_null"),
    ColumnCheck("stg_products", "product_id", "unique"),
    ColumnCheck("stg_products", "price", "not_null"),
]
MARTS_CHECKS = [
    ColumnCheck("dim_customers", "customer_id", "not_null"),
    ColumnCheck("dim_customers", "customer_id", "unique"),
    ColumnCheck("dim_customers", "email", "not_null"),
    ColumnCheck("dim_products", "product_id", "not_null"),
    ColumnCheck("dim_products", "product_id", "unique"),
    ColumnCheck("dim_products", "price", "not_null"),
    ColumnCheck("fact_order_items", "order_item_id", "not_null"),
    ColumnCheck("fact_order_items", "order_item_id", "unique"),
    ColumnCheck("fact_order_items", "order_id", "not_null"),
    ColumnCheck("fact_order_items", "product_id", "not_null"),
    ColumnCheck("fact_orders", "order_id", "not_null"),
    ColumnCheck("fact_orders", "order_id", "unique"),
    ColumnCheck("fact_orders", "customer_id", "not_null"),
]
KPI_CHECKS = [
    ColumnCheck("daily_revenue_by_date", "order_date", "not_null"),
    ColumnCheck("monthly_revenue_by_category", "year_month", "not_null"),
    ColumnCheck("monthly_revenue_by_category", "category", "not_null"),
    ColumnCheck("customer_ltv_30d", "customer_id", "not_null"),
    ColumnCheck("customer_ltv_30d", "first_order_at", "not_null"),
    ColumnCheck("top_products_90d", "product_id", "not_null"),
]


def null_failures(df: DataFrame, column: str) -> F.Column:
    """Aggregate: rows where the column is NULL."""
    return F.count_if(F.col(column).isNull())


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def _stack_rows(agg: DataFrame, relation: str, rows: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one aggregated row of failure counts into report rows (column, check, count)."""
    stack = ", ".join(f"'{col}', '{check}', {name}" for col, check, name in rows)
    return agg.selectExpr(f"stack({len(rows)}, {stack}) AS (column_name, check_name, failures)") \
        .select(F.lit(relation).alias("relation"), "column_name", "check_name", "failures")


def _relation_checks(df: DataFrame, relation: str, checks: list[ColumnCheck]) -> DataFrame:
    """Failures of one relation's checks, as (relation, column_name, check_name, failures).

    With one uniqueness check, a single grouped pass by that key answers everything: the
    per-key counts give the duplicated keys, and NULL counts of any column are summed from the
    same groups. The relation is read and shuffled once, and the counts combine partially
    before the shuffle, so a hot key costs nothing extra. Otherwise one plain aggregation
    counts the NULLs and each uniqueness check is its own grouped count.
    """
    unique = [c for c in checks if c.check == "unique"]
    nulls = [c for c in checks if c.check == "not_null"]
    if len(unique) == 1:
        key = unique[0].column
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c.column).isNull()).alias(f"_null{i}") for i, c in enumerate(nulls)])
        totals, rows = [], []
        for i, c in enumerate(checks):
            if c.check == "unique":
                totals.append(F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"f{i}"))
            else:
                totals.append(F.coalesce(F.sum(f"_null{nulls.index(c)}"), F.lit(0)).alias(f"f{i}"))
            rows.append((c.column, c.check, f"f{i}"))
        return _stack_rows(per_key.agg(*totals), relation, rows)
    parts = []
    if nulls:
        agg = df.agg(*[null_failures(df, c.column).alias(f"f{i}") for i, c in enumerate(nulls)])
        parts.append(_stack_rows(agg, relation,
                                 [(c.column, c.check, f"f{i}") for i, c in enumerate(nulls)]))
    for c in unique:
        dup = duplicated_values(df, c.column).agg(F.count(F.lit(1)).alias("f"))
        parts.append(_stack_rows(dup, relation, [(c.column, c.check, "f")]))
    return reduce(DataFrame.unionByName, parts)


def check_report(relations: dict[str, DataFrame], checks: list[ColumnCheck]) -> DataFrame:
    """One report row per check: (relation, column_name, check_name, failures, passed).

    Each relation's checks run in one pass over it; the per-relation rows are unioned into a
    single small frame in the order the checks are listed.
    """
    by_relation: dict[str, list[ColumnCheck]] = {}
    for c in checks:
        by_relation.setdefault(c.relation, []).append(c)
    order = {(c.relation, c.column, c.check): i for i, c in enumerate(checks)}
    parts = [_relation_checks(relations[rel], rel, rel_checks)
             for rel, rel_checks in by_relation.items()]
    report = reduce(DataFrame.unionByName, parts)
    pos = F.create_map(*[x for (r, col, ch), i in order.items()
                         for x in (F.lit(f"{r}|{col}|{ch}"), F.lit(i))])
    key = F.concat_ws("|", "relation", "column_name", "check_name")
    return report.select(
        "relation", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"), pos[key].alias("_pos")).orderBy("_pos").drop("_pos")


def collect_report(spark: SparkSession, report: DataFrame, schema=CHECK_REPORT) -> DataFrame:
    """Run a report once and keep its few rows as a local frame."""
    rows = report.collect()
    return spark.createDataFrame(rows, schema)


def duplicate_key_violations(relations: dict[str, DataFrame],
                             keys: list[tuple[str, str]]) -> DataFrame:
    """Each non-NULL key value occurring in two or more rows of a relation that promises a
    unique key, with its row count."""
    parts = [
        duplicated_values(relations[rel], col).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"))
        for rel, col in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_order_keys(stg_orders: DataFrame, stg_customers: DataFrame,
                      stg_products: DataFrame) -> DataFrame:
    """Order customer and product ids with no parent row, and how many orders carry each.

    Orders are counted per key before the anti join, so each key reaches the join as one
    row however many orders it has.
    """
    def orphans(ref_column: str, parents: DataFrame) -> DataFrame:
        counts = stg_orders.where(F.col(ref_column).isNotNull()).groupBy(ref_column).agg(
            F.count(F.lit(1)).alias("orders"))
        parent_keys = parents.where(F.col(ref_column).isNotNull()).select(ref_column).distinct()
        return counts.join(parent_keys, ref_column, "left_anti").select(
            F.lit(ref_column).alias("ref_column"), F.col(ref_column).alias("key_value"),
            F.col("orders").cast("bigint").alias("orders"))

    return orphans("customer_id", stg_customers).unionByName(orphans("product_id", stg_products))


ACCEPTED_STATUSES = ("SHIPPED", "DELIVERED", "PROCESSING")


def unexpected_order_statuses(stg_orders: DataFrame, accepted=ACCEPTED_STATUSES) -> DataFrame:
    """Non-NULL statuses outside the accepted list (exact text), with their order counts."""
    return stg_orders.where(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin(list(accepted))
    ).groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def order_reference_report(stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame,
                           accepted=ACCEPTED_STATUSES) -> DataFrame:
    """Three checks of stg_orders in the form of ``check_report``: rows whose customer or product doesn't
    exist, and distinct statuses outside the accepted list."""
    orphans = orphan_order_keys(stg_orders, stg_customers, stg_products).agg(*[
        F.coalesce(F.sum(F.when(F.col("ref_column") == name, F.col("orders"))), F.lit(0)).cast("long").alias(name)
        for name in ("customer_id", "product_id")])
    statuses = unexpected_order_statuses(stg_orders, accepted).agg(F.count("*").alias("order_status"))
    rows = orphans.selectExpr("stack(2, 'customer_id', 'relationships', customer_id, 'product_id', 'relationships',"
                              " product_id) AS (column_name, check_name, failures)").unionByName(
        statuses.selectExpr("'order_status' AS column_name", "'accepted_values' AS check_name", "order_status AS failures"))
    return rows.select(F.lit("stg_orders").alias("relation"), "*", (F.col("failures") == 0).alias("passed"))


def revenue_rule_violations(stg_orders: DataFrame) -> DataFrame:
    """Rows breaking 'total equals price times quantity' and 'nothing negative'."""
    line = line_amount(F.col("quantity"), F.col("unit_price"))
    mismatch = F.col("quantity").isNull() | ~F.col("order_total").eqNullSafe(line)
    negative = (F.coalesce(F.col("quantity") < 0, F.lit(False))
                | F.coalesce(F.col("unit_price") < 0, F.lit(False))
                | F.coalesce(F.col("order_total") < 0, F.lit(False)))
    counts = stg_orders.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(mismatch).alias("total_matches"),
        F.count_if(negative).alias("not_negative"))
    return counts.selectExpr(
        "stack(2, 'total_matches', checked, total_matches, 'not_negative', checked, not_negative)"
        " AS (rule, checked, failures)")


def kpi_total_reconciliation(daily: DataFrame, fact_orders: DataFrame, monthly: DataFrame,
                             items: DataFrame, products: DataFrame) -> DataFrame:
    """Whether KPI revenue totals add up to the facts they aggregate.

    The item-side total counts each item once per matching product row (once if none);
    items are summed per product id before meeting the product counts.
    """
    money = "decimal(38,2)"
    per_product = items.groupBy("product_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("rev"))
    copies = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("copies"))
    item_total = per_product.join(copies, "product_id", "left").agg(
        F.sum(F.col("rev") * F.coalesce(F.col("copies"), F.lit(1))).cast(money).alias("t"))
    def total(df: DataFrame, value: F.Column, kpi: str, side: str) -> DataFrame:
        return df.agg(value.cast(money).alias("v")).select(
            F.lit(kpi).alias("kpi"), F.lit(side).alias("side"), "v")

    totals = reduce(DataFrame.unionByName, [
        total(daily, F.sum("revenue"), "daily_revenue_by_date", "kpi"),
        total(fact_orders, F.sum("order_total"), "daily_revenue_by_date", "source"),
        total(monthly, F.sum("revenue"), "monthly_revenue_by_category", "kpi"),
        total(item_total, F.first("t"), "monthly_revenue_by_category", "source"),
    ])
    pairs = totals.groupBy("kpi").agg(
        F.max(F.when(F.col("side") == "kpi", F.col("v"))).alias("kpi_total"),
        F.max(F.when(F.col("side") == "source", F.col("v"))).alias("source_total"))
    return pairs.select("kpi", "kpi_total", "source_total",
                        F.col("kpi_total").eqNullSafe(F.col("source_total")).alias("matches"))


def rejection_rules() -> list[tuple[str, F.Column]]:
    """Quarantine rules in priority order: (reason, condition that breaks the rule)."""
    return [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("null_order_time", F.col("order_created_at").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 0)),
        ("negative_price", (F.col("unit_price") < 0) | (F.col("order_total") < 0)),
    ]


def first_broken(rules: list[tuple[str, F.Column]]) -> F.Column:
    """The name of the first rule whose condition holds, NULL if none does."""
    return F.coalesce(F.lit(None).cast("string"), *[F.when(broken, F.lit(name)) for name, broken in rules])


def with_rejection_reason(stg_orders: DataFrame) -> DataFrame:
    """Deduplicated orders with the first broken rule, NULL for rows that are kept."""
    return stg_orders.select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_total",
        "order_created_at", first_broken(rejection_rules()).alias("rejection_reason"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the landing tables), used by the tests.

def _check_sql(checks: list[ColumnCheck]) -> str:
    parts = []
    for c in checks:
        if c.check == "not_null":
            failures = f"(SELECT count_if({c.column} IS NULL) FROM {c.relation})"
        else:
            failures = (f"(SELECT count(*) FROM (SELECT {c.column} FROM {c.relation} "
                        f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
        parts.append(f"SELECT '{c.relation}' AS relation, '{c.column}' AS column_name, "
                     f"'{c.check}' AS check_name, CAST({failures} AS BIGINT) AS failures")
    return ("SELECT relation, column_name, check_name, failures, failures = 0 AS passed FROM ("
            + "\nUNION ALL ".join(parts) + ")")


_STAGING_CTES = [("stg_orders", STG_ORDERS_SQL), ("stg_customers", STG_CUSTOMERS_SQL),
                 ("stg_products", STG_PRODUCTS_SQL)]
_MARTS_CTES = _STAGING_CTES + [
    ("dim_customers", DIM_CUSTOMERS_BODY), ("dim_products", DIM_PRODUCTS_BODY),
    ("fact_order_items", FACT_ORDER_ITEMS_BODY), ("fact_orders", FACT_ORDERS_BODY)]

CHECK_STAGING_LAYER_SQL = sql_with(_STAGING_CTES, _check_sql(STAGING_CHECKS))
CHECK_MARTS_LAYER_SQL = sql_with(_MARTS_CTES, _check_sql(MARTS_CHECKS))
CHECK_KPI_LAYER_SQL = sql_with(ITEM_CTES + [
    ("daily_revenue_by_date", DAILY_REVENUE_BY_DATE_BODY),
    ("monthly_revenue_by_category", MONTHLY_REVENUE_BY_CATEGORY_BODY),
    ("customer_ltv_30d", CUSTOMER_LTV_30D_SQL),
    ("top_products_90d", TOP_PRODUCTS_90D_SQL),
], _check_sql(KPI_CHECKS))

DUPLICATE_KEY_VIOLATIONS_SQL = sql_with(_MARTS_CTES, "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {rel} WHERE {col} IS NOT NULL "
    f"GROUP BY {col} HAVING count(*) > 1"
    for rel, col in [("stg_customers", "customer_id"), ("stg_products", "product_id"),
                     ("stg_orders", "order_id"), ("fact_order_items", "order_item_id"),
                     ("fact_orders", "order_id")]))

ORPHAN_ORDER_KEYS_SQL = sql_with(_STAGING_CTES, """
SELECT 'customer_id' AS ref_column, customer_id AS key_value, CAST(count(*) AS BIGINT) AS orders
FROM stg_orders WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product_id', product_id, CAST(count(*) AS BIGINT)
FROM stg_orders WHERE product_id IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
GROUP BY 2
""")

UNEXPECTED_ORDER_STATUSES_SQL = sql_with(_STAGING_CTES, """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('SHIPPED', 'DELIVERED', 'PROCESSING')
GROUP BY 1
""")

REVENUE_RULE_VIOLATIONS_SQL = sql_with(_STAGING_CTES, """
SELECT 'total_matches' AS rule, CAST(count(*) AS BIGINT) AS checked,
    CAST(count_if(quantity IS NULL OR order_total IS DISTINCT FROM quantity * unit_price) AS BIGINT)
        AS failures
FROM stg_orders
UNION ALL
SELECT 'not_negative', CAST(count(*) AS BIGINT),
    CAST(count_if(coalesce(quantity < 0, false) OR coalesce(unit_price < 0, false)
                  OR coalesce(order_total < 0, false)) AS BIGINT)
FROM stg_orders
""")

KPI_TOTAL_RECONCILIATION_SQL = sql_with(ITEM_CTES + [
    ("daily", DAILY_REVENUE_BY_DATE_BODY), ("monthly", MONTHLY_REVENUE_BY_CATEGORY_BODY),
    ("totals", """
    SELECT 'daily_revenue_by_date' AS kpi,
        (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM daily) AS kpi_total,
        (SELECT CAST(sum(order_total) AS DECIMAL(38,2)) FROM fact_orders) AS source_total
    UNION ALL
    SELECT 'monthly_revenue_by_category',
        (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM monthly),
        (SELECT CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2))
         FROM fact_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id)""")],
    "SELECT kpi, kpi_total, source_total, kpi_total IS NOT DISTINCT FROM source_total AS matches "
    "FROM totals")

QUARANTINE_INVALID_ORDERS_SQL = sql_with(_STAGING_CTES, """
SELECT order_id, customer_id, product_id, quantity, unit_price, order_total, order_created_at,
    CASE WHEN order_id IS NULL THEN 'null_order_id'
         WHEN customer_id IS NULL THEN 'null_customer_id'
         WHEN product_id IS NULL THEN 'null_product_id'
         WHEN order_created_at IS NULL THEN 'null_order_time'
         WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
         WHEN unit_price < 0 OR order_total < 0 THEN 'negative_price' END AS rejection_reason
FROM stg_orders
""")


def _failed_count(check_sql: str) -> str:
    return f"SELECT CAST(count_if(NOT passed) AS BIGINT) AS n FROM ({check_sql})"


# The gated refresh: a layer that fails stops the layers after it.
REFRESH_ALL_LAYERS_SQL = f"""
WITH s AS ({_failed_count(CHECK_STAGING_LAYER_SQL)}),
m AS ({_failed_count(CHECK_MARTS_LAYER_SQL)}),
k AS ({_failed_count(CHECK_KPI_LAYER_SQL)})
SELECT 'staging' AS layer, CASE WHEN s.n > 0 THEN 'failed' ELSE 'passed' END AS status,
    s.n AS failed_checks
FROM s
UNION ALL
SELECT 'marts', CASE WHEN s.n > 0 THEN 'skipped' WHEN m.n > 0 THEN 'failed' ELSE 'passed' END,
    CASE WHEN s.n > 0 THEN 0 ELSE m.n END
FROM s, m
UNION ALL
SELECT 'kpis', CASE WHEN s.n > 0 OR m.n > 0 THEN 'skipped' WHEN k.n > 0 THEN 'failed' ELSE 'passed' END,
    CASE WHEN s.n > 0 OR m.n > 0 THEN 0 ELSE k.n END
FROM s, m, k
"""
