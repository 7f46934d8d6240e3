"""KPI tables computed from the marts.

Every aggregate here combines partially on the map side before its shuffle. Where a KPI
needs a per-customer or per-product value next to every order, orders are first reduced to
at most one row per key and day (or per key), so a customer or product holding a large share
of all orders never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import day_of_week, line_amount, plus_days, ratio_2dp, year_month
from basketflow.operators.marts import ITEM_CTES, ORDER_CTES
from basketflow.operators.staging import as_of_col, sql_ratio_2dp, sql_with
from basketflow.session import shuffle_into_first_parts

REVENUE = "decimal(28,2)"
ITEM_REVENUE = "decimal(38,2)"


def _line() -> F.Column:
    return line_amount(F.col("quantity"), F.col("unit_price"))


# ---------------------------------------------------------------------------------------
# Order-grain KPIs (from fact_orders)


def daily_revenue_by_date(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per UTC day of the order time.

    The fact has one row per order id, so counting ids that aren't NULL counts distinct orders.

    Days without orders are absent; orders without a time form a NULL day. Every status
    counts. The average is revenue over distinct orders, so an order with a NULL total still
    counts in the denominator.
    """
    daily = fact_orders.groupBy(F.to_date("order_created_at").alias("order_date")).agg(
        F.count("order_id").alias("orders"),
        F.sum("order_total").alias("revenue"),
    )
    return daily.select(
        "order_date", "orders", F.col("revenue").cast(REVENUE).alias("revenue"),
        ratio_2dp(F.col("revenue"), F.col("orders")).cast("decimal(38,2)").alias("aov"))


def sort_daily(daily: DataFrame) -> DataFrame:
    """Presentation order of the daily KPI: date ascending, the NULL day first."""
    return daily.orderBy(F.col("order_date").asc_nulls_first())


def sort_monthly_by_category(monthly: DataFrame) -> DataFrame:
    """Presentation order of the monthly category KPI: month descending, then the order
    count descending (not revenue)."""
    return monthly.orderBy(F.col("year_month").desc(), F.col("orders").desc())


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per order month (NULL month for orders without a
    time), counted as in ``daily_revenue_by_date``."""
    monthly = fact_orders.groupBy(year_month(F.col("order_created_at")).alias("year_month")).agg(
        F.count("order_id").alias("orders"),
        F.sum("order_total").alias("revenue"),
    )
    return monthly.select(
        "year_month", "orders", F.col("revenue").cast(REVENUE).alias("revenue"),
        ratio_2dp(F.col("revenue"), F.col("orders")).cast("decimal(38,2)").alias("aov"))


def monthly_active_customers(fact_orders: DataFrame) -> DataFrame:
    """Distinct buying customers and orders per month of timed orders."""
    timed = fact_orders.where(F.col("order_created_at").isNotNull())
    return timed.groupBy(year_month(F.col("order_created_at")).alias("year_month")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_status_daily(fact_orders: DataFrame) -> DataFrame:
    """Orders and revenue per UTC order day and exact status text."""
    return fact_orders.groupBy(
        F.to_date("order_created_at").alias("order_date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(REVENUE).alias("revenue"))


def revenue_by_weekday(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and number of order days per day of week (1 = Sunday)."""
    timed = fact_orders.where(F.col("order_created_at").isNotNull()).withColumn(
        "order_date", F.to_date("order_created_at"))
    return timed.groupBy(day_of_week(F.col("order_date")).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(REVENUE).alias("revenue"),
        F.count_distinct("order_date").alias("order_days"))


def _customer_firsts(fact_orders: DataFrame) -> DataFrame:
    """Earliest order time per customer id (NULL id forms one row)."""
    return fact_orders.groupBy("customer_id").agg(
        F.min("order_created_at").alias("first_order_at"))


def customer_ltv(fact_orders: DataFrame, days: int = 30, value_name: str | None = None) -> DataFrame:
    """First order time per customer and revenue in ``[first, first + days x 24h)``.

    Instead of pairing every order with its customer's first time (one task would get all
    orders of a hot customer), revenue splits into two parts. All orders of a customer are
    at or after the first order, so the UTC days ``day(first)`` to ``day(first) + days - 1``
    count whole and come from per-customer daily sums. Only the boundary day
    ``day(first) + days`` needs order times; those orders are matched on (customer, day).
    The NULL customer and customers without a timed order get 0.
    """
    value_name = value_name or f"revenue_{days}d"
    firsts = _customer_firsts(fact_orders)
    known = firsts.where(F.col("customer_id").isNotNull() & F.col("first_order_at").isNotNull())
    starts = known.select("customer_id", "first_order_at",
                          F.to_date("first_order_at").alias("first_day"))
    timed = fact_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_created_at").isNotNull()).select(
        "customer_id", "order_created_at", "order_total",
        F.to_date("order_created_at").alias("order_day"))

    day_sums = timed.groupBy("customer_id", "order_day").agg(F.sum("order_total").alias("s"))
    whole_days = (
        day_sums.join(starts, "customer_id")
        .where((F.col("order_day") >= F.col("first_day"))
               & (F.col("order_day") < F.date_add("first_day", days)))
        .groupBy("customer_id").agg(F.sum("s").alias("whole"))
    )
    boundary = starts.select(
        "customer_id", F.date_add("first_day", days).alias("order_day"),
        plus_days(F.col("first_order_at"), days).alias("window_end"))
    edge = (
        timed.join(boundary, ["customer_id", "order_day"])
        .where(F.col("order_created_at") < F.col("window_end"))
        .groupBy("customer_id").agg(F.sum("order_total").alias("edge"))
    )
    value = F.coalesce(F.col("whole"), F.lit(0)) + F.coalesce(F.col("edge"), F.lit(0))
    return (
        firsts.join(whole_days, "customer_id", "left").join(edge, "customer_id", "left")
        .select("customer_id", "first_order_at", value.cast(REVENUE).alias(value_name))
    )


def customer_ltv_30d(fact_orders: DataFrame) -> DataFrame:
    """30-day lifetime value per customer."""
    return customer_ltv(fact_orders, 30, "revenue_30d")


def customer_ltv_90d(fact_orders: DataFrame) -> DataFrame:
    """90-day lifetime value per customer."""
    return customer_ltv(fact_orders, 90, "revenue_90d")


def customer_cohort_ltv(ltv_30d: DataFrame) -> DataFrame:
    """Customers and 30-day value per first-order month cohort."""
    known = ltv_30d.where(F.col("customer_id").isNotNull() & F.col("first_order_at").isNotNull())
    cohorts = known.groupBy(year_month(F.col("first_order_at")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue_30d").cast(ITEM_REVENUE).alias("revenue_30d"))
    return cohorts.select(
        "cohort_month", "customers", "revenue_30d",
        ratio_2dp(F.col("revenue_30d"), F.col("customers")).cast("decimal(38,2)")
        .alias("avg_revenue_30d"))


def repeat_purchase_rate(fact_orders: DataFrame) -> DataFrame:
    """Per first-order month cohort: customers, those with two or more orders (untimed
    orders included), and their share."""
    per_customer = fact_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_created_at").alias("first_order_at"), F.count(F.lit(1)).alias("n"))
    cohorts = per_customer.where(F.col("first_order_at").isNotNull()).groupBy(
        year_month(F.col("first_order_at")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return cohorts.select(
        "cohort_month", "customers", "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_rate"))


def daily_new_vs_returning(fact_orders: DataFrame) -> DataFrame:
    """Per UTC order day: orders placed at their customer's first order time (new),
    later orders of known customers (returning) and orders without a customer.

    Orders are first counted per (customer, exact time); each customer then keeps the count
    at its earliest time. No order is ever paired with a per-customer value.
    """
    timed = fact_orders.where(F.col("order_created_at").isNotNull())
    at_time = timed.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "order_created_at").agg(F.count(F.lit(1)).alias("n"))
    firsts = at_time.groupBy("customer_id").agg(
        F.min("order_created_at").alias("first_at"),
        F.min_by("n", "order_created_at").alias("n_first"))
    new_per_day = firsts.groupBy(F.to_date("first_at").alias("order_date")).agg(
        F.sum("n_first").alias("new_orders"))
    per_day = timed.groupBy(F.to_date("order_created_at").alias("order_date")).agg(
        F.count_if(F.col("customer_id").isNotNull()).alias("known"),
        F.count_if(F.col("customer_id").isNull()).alias("unknown_orders"))
    new = F.coalesce(F.col("new_orders"), F.lit(0)).cast("bigint")
    return per_day.join(new_per_day, "order_date", "left").select(
        "order_date", new.alias("new_orders"),
        (F.col("known") - new).cast("bigint").alias("returning_orders"),
        F.col("unknown_orders").cast("bigint").alias("unknown_orders"))


def rolling_customer_revenue(fact_orders: DataFrame, days: int = 30) -> DataFrame:
    """Per customer and order day: that day's revenue and the trailing ``days`` calendar
    days' revenue. Orders are summed per (customer, day) first, so each window partition
    holds at most one row per day of a customer's history."""
    per_day = fact_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_created_at").isNotNull()).groupBy(
        "customer_id", F.to_date("order_created_at").alias("order_date")).agg(
        F.sum("order_total").alias("revenue_day"))
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(
        -(days - 1), 0)
    return per_day.select(
        "customer_id", "order_date", F.col("revenue_day").cast(REVENUE).alias("revenue_day"),
        F.sum("revenue_day").over(w).cast(REVENUE).alias("revenue_30d"))


def daily_revenue_calendar(fact_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily orders, revenue and average order value for every calendar day; a day without
    orders gets 0 orders, revenue 0.00 and no average."""
    daily = daily_revenue_by_date(fact_orders).where(F.col("order_date").isNotNull())
    joined = calendar.select("date", "day_of_week").join(
        daily.withColumnRenamed("order_date", "date"), "date", "left")
    has_orders = F.col("orders").isNotNull()
    return joined.select(
        "date", "day_of_week",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.when(has_orders, F.col("revenue")).otherwise(F.lit(0)).cast(REVENUE).alias("revenue"),
        F.col("aov"))


def daily_orders_approx(fact_orders: DataFrame, lg_entries: int = 12) -> DataFrame:
    """Approximate distinct orders and customers per UTC order day (NULL day included).

    Each day keeps one theta sketch per column, merged across partitions like any partial aggregate,
    so no id is shuffled. A sketch holds up to ``2**lg_entries`` hashes: counts up to that are exact,
    larger ones have a relative standard error of about 1.6% at the default.
    """
    return fact_orders.groupBy(F.to_date("order_created_at").alias("order_date")).agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)), F.lit(0)).cast("double").alias(name)
        for column, name in (("order_id", "orders_approx"), ("customer_id", "customers_approx"))])


def order_value_quantiles(fact_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` returns values that occur in the data, with a rank error of at
    most ``1 / accuracy`` of the month's order count.
    """
    valued = fact_orders.where(
        F.col("order_total").isNotNull() & F.col("order_created_at").isNotNull())
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    monthly = valued.groupBy(year_month(F.col("order_created_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return monthly.select(
        "year_month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------------------------------
# Item-grain KPIs (from fact_order_items and dim_products)


def _category_copies(products: DataFrame) -> DataFrame:
    """How often each product id is listed in each of its categories."""
    return products.where(F.col("product_id").isNotNull()).groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("copies"))


def _order_month() -> F.Column:
    """Month of an item's order; an item without an order id belongs to no order and so to no month."""
    return F.when(F.col("order_id").isNotNull(), year_month(F.col("order_created_at")))


def monthly_revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders and item revenue per order month and product category.

    Each item counts in the category of every product row with its id (none: NULL category), so a
    repeated product row multiplies its items' revenue. An item carries its order's time, and there is
    one item per order id. So items are summed per product and month before anything is joined, and a
    best seller reaches the join as one row per month.
    """
    per_product = items.groupBy("product_id", _order_month().alias("year_month")).agg(
        F.count("order_id").alias("orders"), F.sum(_line()).alias("revenue"))
    return per_product.join(_category_copies(products), "product_id", "left").groupBy("year_month", "category").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.col("revenue") * F.coalesce("copies", F.lit(1))).cast(ITEM_REVENUE).alias("revenue"))


CUBE = {"by_month": "year_month", "by_category": "category", "by_status": "order_status"}


def _with_customer_marks(listed: DataFrame) -> tuple[DataFrame, dict[tuple[str, ...], str]]:
    """Mark one row of every customer in each group of each subtotal, to count customers by adding up marks.

    ``listed`` has a row per customer and full split, so even a customer with very many orders has few.
    Returns the rows, and the name of the mark for the columns that a subtotal is split by.
    """
    marks, (month, category, status) = {}, CUBE.values()
    listed = shuffle_into_first_parts(listed, "customer_id")
    # The subtotals in one line are found with one sort.
    for columns, sizes in (((month, category, status), (0, 1, 2)), ((category, status, month), (1, 2)), ((status, month, category), (1, 2))):
        for size in sizes:
            split, others = columns[:size], columns[size:]
            marks[split] = "_".join(["customer", *split])
            place = F.row_number().over(Window.partitionBy("customer_id", *split).orderBy(*others))
            listed = listed.withColumn(marks[split], F.col("customer_id").isNotNull() & (place == 1))
    return listed, marks


def kpi_metrics_cube(stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for all combinations of month, category and status.

    ``by_month``, ``by_category`` and ``by_status`` tell which of the three a row is split by, and so a
    NULL group from a subtotal. Months and categories are those of ``monthly_revenue_by_category``.
    Subtotals count orders and customers afresh: an order whose product is listed in two categories
    counts in both, but once in their sum. For that, one of a product's categories stands for all.

    Orders are first summed per product, month, status and customer, and again after the categories
    have joined, so the cube multiplies sums instead of orders. Customers are counted by marks, so no
    task holds every customer of every combination.
    """
    first = Window.partitionBy("product_id").orderBy(F.col("category").asc_nulls_first())
    categories = _category_copies(products).withColumn("place", F.row_number().over(first))
    status = F.when(F.col("order_id").isNotNull(), F.col("order_status"))
    sums = stg_orders.groupBy(
        "product_id", "customer_id", _order_month().alias("year_month"), status.alias("order_status"),
    ).agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"), F.sum(_line()).alias("revenue"))
    copies = F.coalesce("copies", F.lit(1))
    listed = sums.join(categories, "product_id", "left").groupBy(*CUBE.values(), "customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.coalesce("place", F.lit(1)) == 1, F.col("orders")).otherwise(0)).alias("orders_once"),
        F.sum(F.col("units") * copies).alias("units"), F.sum(F.col("revenue") * copies).alias("revenue"))
    listed, marks = _with_customer_marks(listed)
    cube = listed.cube(*CUBE.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in CUBE.items()],
        F.sum("orders").alias("orders"), F.sum("orders_once").alias("orders_once"),
        F.count("customer_id").alias("customers"), *[F.count_if(mark).alias(mark) for mark in marks.values()],
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast(ITEM_REVENUE).alias("revenue"))

    def split_by(columns: tuple[str, ...]) -> Column:
        return reduce(Column.__and__, [F.col(flag) == F.lit(column in columns) for flag, column in CUBE.items()])

    customers = F.coalesce(*[F.when(split_by(columns), F.col(mark)) for columns, mark in marks.items()], "customers")
    return cube.select(*CUBE, *CUBE.values(),
                       F.when(F.col("by_category"), F.col("orders")).otherwise(F.col("orders_once")).alias("orders"),
                       customers.alias("customers"), "units", "revenue")


def category_contribution(monthly_by_category: DataFrame) -> DataFrame:
    """Each category's share of its month's item revenue, as a double. A month has a
    handful of categories, so the per-month window is small."""
    w = Window.partitionBy("year_month")
    total = F.sum("revenue").over(w)
    return monthly_by_category.select(
        "year_month", "category", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"))


def _product_totals(items: DataFrame, products: DataFrame, with_category: bool = False) -> DataFrame:
    """Item revenue and units per (product id, product name[, category]) of known products.

    Items are summed per product id first; each matching product row then takes a copy of
    that sum, which equals joining every item to every product row.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(_line()).alias("rev"), F.sum("quantity").alias("qty"))
    keys = ["product_id", "product_name"] + (["category"] if with_category else [])
    return per_product.join(products.select(*keys), "product_id").groupBy(*keys).agg(
        F.sum("rev").cast(ITEM_REVENUE).alias("revenue"),
        F.sum("qty").cast("bigint").alias("quantity_sold"))


def _top_order(revenue: str = "revenue") -> list[F.Column]:
    return [F.col(revenue).desc_nulls_last(), F.col("product_id").asc_nulls_last(),
            F.col("product_name").asc_nulls_last()]


def sort_top(top: DataFrame, revenue: str = "revenue") -> DataFrame:
    """Presentation order of a top-products table: revenue descending (NULL last), then
    product id and name."""
    return top.orderBy(*_top_order(revenue))


def top_products_since(items: DataFrame, products: DataFrame, as_of=None, days: int = 90,
                       k: int = 50) -> DataFrame:
    """The ``k`` known products with the highest item revenue from ``as_of - days x 24h``
    onward, with no upper bound (later orders count)."""
    cutoff = plus_days(as_of_col(as_of), -days)
    recent = items.where(F.col("order_created_at") >= cutoff)
    totals = _product_totals(recent, products)
    return totals.orderBy(*_top_order()).limit(k).select(
        "product_id", "product_name", F.col("revenue").alias("revenue_90d"), "quantity_sold")


def top_products_90d(items: DataFrame, products: DataFrame, as_of=None, days: int = 90,
                     k: int = 50) -> DataFrame:
    """Top 50 products by item revenue over the last 90 days (open-ended)."""
    return top_products_since(items, products, as_of, days, k)


def top_products_between(items: DataFrame, products: DataFrame,
                         start="2025-10-03 00:00:00", end="2026-01-01 00:00:00",
                         k: int = 50) -> DataFrame:
    """Top products by item revenue for orders in ``[start, end)``: a historical snapshot."""
    window = items.where((F.col("order_created_at") >= as_of_col(start))
                         & (F.col("order_created_at") < as_of_col(end)))
    return _product_totals(window, products).orderBy(*_top_order()).limit(k).select(
        "product_id", "product_name", "revenue", "quantity_sold")


def top_products_by_category_90d(items: DataFrame, products: DataFrame, as_of=None,
                                 days: int = 90, k: int = 10) -> DataFrame:
    """Top ``k`` products per category by item revenue since ``as_of - days``.

    ``row_number() <= k`` lets Spark keep a partial top-k per partition before the shuffle,
    so a category with many products never moves whole.
    """
    cutoff = plus_days(as_of_col(as_of), -days)
    totals = _product_totals(items.where(F.col("order_created_at") >= cutoff), products, True)
    w = Window.partitionBy("category").orderBy(*_top_order())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category", "rank", "product_id", "product_name",
        F.col("revenue").alias("revenue_90d"), "quantity_sold")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the landing tables), used by the tests. The lifetime-value
# statements use the plain join form, so they check the day-split plan above independently.

_AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"

DAILY_REVENUE_BY_DATE_BODY = f"""
SELECT order_date, orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
    {sql_ratio_2dp('revenue', 'orders')} AS aov
FROM (SELECT CAST(order_created_at AS DATE) AS order_date,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(order_total) AS revenue
      FROM fact_orders GROUP BY 1)
"""
DAILY_REVENUE_BY_DATE_SQL = sql_with(ORDER_CTES, DAILY_REVENUE_BY_DATE_BODY)

MONTHLY_REVENUE_SQL = sql_with(ORDER_CTES, f"""
SELECT year_month, orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
    {sql_ratio_2dp('revenue', 'orders')} AS aov
FROM (SELECT strftime(order_created_at, '%Y-%m') AS year_month,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(order_total) AS revenue
      FROM fact_orders GROUP BY 1)
""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = sql_with(ORDER_CTES, """
SELECT strftime(order_created_at, '%Y-%m') AS year_month,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
    CAST(count(*) AS BIGINT) AS orders
FROM fact_orders WHERE order_created_at IS NOT NULL GROUP BY 1
""")

ORDER_STATUS_DAILY_SQL = sql_with(ORDER_CTES, """
SELECT CAST(order_created_at AS DATE) AS order_date, order_status,
    CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM fact_orders GROUP BY 1, 2
""")

REVENUE_BY_WEEKDAY_SQL = sql_with(ORDER_CTES, """
SELECT CAST(dayofweek(CAST(order_created_at AS DATE)) + 1 AS BIGINT) AS day_of_week,
    CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue,
    CAST(count(DISTINCT CAST(order_created_at AS DATE)) AS BIGINT) AS order_days
FROM fact_orders WHERE order_created_at IS NOT NULL GROUP BY 1
""")


def _ltv_sql(days: int, name: str) -> str:
    return sql_with(ORDER_CTES, f"""
SELECT f.customer_id, f.first_order_at, CAST(coalesce(w.r, 0) AS DECIMAL(28,2)) AS {name}
FROM (SELECT customer_id, min(order_created_at) AS first_order_at FROM fact_orders GROUP BY 1) f
LEFT JOIN (
    SELECT f2.customer_id, sum(o.order_total) AS r
    FROM (SELECT customer_id, min(order_created_at) AS first_order_at FROM fact_orders
          WHERE customer_id IS NOT NULL GROUP BY 1) f2
    JOIN fact_orders o ON o.customer_id = f2.customer_id
        AND o.order_created_at >= f2.first_order_at
        AND o.order_created_at < f2.first_order_at + INTERVAL {days * 24} HOUR
    GROUP BY 1) w ON f.customer_id = w.customer_id
""")


CUSTOMER_LTV_30D_SQL = _ltv_sql(30, "revenue_30d")
CUSTOMER_LTV_90D_SQL = _ltv_sql(90, "revenue_90d")

CUSTOMER_COHORT_LTV_SQL = f"""
WITH ltv AS ({CUSTOMER_LTV_30D_SQL}),
cohorts AS (
    SELECT strftime(first_order_at, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
        CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue_30d
    FROM ltv WHERE customer_id IS NOT NULL AND first_order_at IS NOT NULL GROUP BY 1)
SELECT cohort_month, customers, revenue_30d,
    {sql_ratio_2dp('revenue_30d', 'customers')} AS avg_revenue_30d
FROM cohorts
"""

REPEAT_PURCHASE_RATE_SQL = sql_with(ORDER_CTES, """
SELECT strftime(first_order_at, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
    CAST(count_if(n >= 2) AS BIGINT) AS repeat_customers,
    CAST(count_if(n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT customer_id, min(order_created_at) AS first_order_at, count(*) AS n
      FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1)
WHERE first_order_at IS NOT NULL GROUP BY 1
""")

DAILY_NEW_VS_RETURNING_SQL = sql_with(ORDER_CTES, """
SELECT CAST(o.order_created_at AS DATE) AS order_date,
    CAST(count_if(o.customer_id IS NOT NULL AND o.order_created_at = f.first_at) AS BIGINT) AS new_orders,
    CAST(count_if(o.customer_id IS NOT NULL AND o.order_created_at > f.first_at) AS BIGINT)
        AS returning_orders,
    CAST(count_if(o.customer_id IS NULL) AS BIGINT) AS unknown_orders
FROM fact_orders o
LEFT JOIN (SELECT customer_id, min(order_created_at) AS first_at FROM fact_orders
           WHERE customer_id IS NOT NULL GROUP BY 1) f ON o.customer_id = f.customer_id
WHERE o.order_created_at IS NOT NULL
GROUP BY 1
""")

ROLLING_CUSTOMER_REVENUE_SQL = sql_with(ORDER_CTES + [("per_day", """
    SELECT customer_id, CAST(order_created_at AS DATE) AS order_date, sum(order_total) AS revenue_day
    FROM fact_orders WHERE customer_id IS NOT NULL AND order_created_at IS NOT NULL GROUP BY 1, 2""")],
    """
SELECT a.customer_id, a.order_date, CAST(a.revenue_day AS DECIMAL(28,2)) AS revenue_day,
    CAST(sum(b.revenue_day) AS DECIMAL(28,2)) AS revenue_30d
FROM per_day a JOIN per_day b ON a.customer_id = b.customer_id
    AND b.order_date BETWEEN a.order_date - 29 AND a.order_date
GROUP BY a.customer_id, a.order_date, a.revenue_day
""")

DAILY_REVENUE_CALENDAR_SQL = sql_with(ORDER_CTES + [("daily", DAILY_REVENUE_BY_DATE_BODY)], """
SELECT c.date, CAST(dayofweek(c.date) + 1 AS BIGINT) AS day_of_week,
    CAST(coalesce(d.orders, 0) AS BIGINT) AS orders,
    CASE WHEN d.orders IS NULL THEN CAST(0 AS DECIMAL(28,2)) ELSE d.revenue END AS revenue,
    d.aov
FROM (SELECT CAST(DATE '2026-01-01' - 3650 + CAST(i AS INTEGER) AS DATE) AS date FROM range(0, 4016) r(i)) c
LEFT JOIN daily d ON c.date = d.order_date
""")

MONTHLY_REVENUE_BY_CATEGORY_BODY = """
SELECT strftime(o.order_created_at, '%Y-%m') AS year_month, p.category,
    CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
    CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM fact_order_items i
LEFT JOIN dim_products p ON i.product_id = p.product_id
LEFT JOIN fact_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""
MONTHLY_REVENUE_BY_CATEGORY_SQL = sql_with(ITEM_CTES, MONTHLY_REVENUE_BY_CATEGORY_BODY)

CATEGORY_CONTRIBUTION_SQL = sql_with(ITEM_CTES + [("m", MONTHLY_REVENUE_BY_CATEGORY_BODY)], """
SELECT year_month, category, revenue,
    CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0)
        AS share
FROM m
""")

_PRODUCT_TOTALS = """
SELECT i.product_id, p.product_name{cat},
    CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(i.quantity) AS BIGINT) AS quantity_sold
FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id
WHERE {where}
GROUP BY i.product_id, p.product_name{cat}
"""
_TOP_ORDER = "revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST"

TOP_PRODUCTS_90D_SQL = sql_with(ITEM_CTES, f"""
SELECT product_id, product_name, revenue AS revenue_90d, quantity_sold
FROM ({_PRODUCT_TOTALS.format(cat='', where=f"i.order_created_at >= {_AS_OF_SQL} - INTERVAL 2160 HOUR")})
ORDER BY {_TOP_ORDER} LIMIT 50
""")

TOP_PRODUCTS_BETWEEN_SQL = sql_with(ITEM_CTES, f"""
SELECT product_id, product_name, revenue, quantity_sold
FROM ({_PRODUCT_TOTALS.format(cat='', where="i.order_created_at >= TIMESTAMP '2025-10-03 00:00:00' "
                              "AND i.order_created_at < TIMESTAMP '2026-01-01 00:00:00'")})
ORDER BY {_TOP_ORDER} LIMIT 50
""")

TOP_PRODUCTS_BY_CATEGORY_90D_SQL = sql_with(ITEM_CTES, f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name,
    revenue AS revenue_90d, quantity_sold
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY {_TOP_ORDER}) AS rank
      FROM ({_PRODUCT_TOTALS.format(cat=', p.category',
                                    where=f"i.order_created_at >= {_AS_OF_SQL} - INTERVAL 2160 HOUR")}))
WHERE rank <= 10
""")
