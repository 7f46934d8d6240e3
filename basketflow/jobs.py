"""Runnable jobs: each takes a session and the folder holding the landing tables.

A job reads the landing tables it needs with their declared schemas, runs one relation of
the pipeline with its default parameters and returns the result as a DataFrame. Jobs whose
relation is a stored table write it (replacing it whole) under the warehouse folder and
return a scan of what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import audits, buyers, history, kpis, marts, quality, restatements, staging
from basketflow.plans import incremental, kpi_refresh
from basketflow.plans import landing as landing_plans
from basketflow.plans import layers, publication
from basketflow.sources import envelopes, generate, order_contract
from basketflow.session import configure, dataset_root, read_in_small_parts, shuffle_in_small_parts
from basketflow.sources.landing import read_landing
from basketflow.sources.sinks import materialize_table, publish_view
from basketflow.sources.tables import StoredTables

AS_OF = staging.DEFAULT_AS_OF


def _feed(spark, source_dir):
    read_in_small_parts(configure(spark))
    return shuffle_in_small_parts(read_landing(spark, source_dir, "order_feed"))


def _customers(spark, source_dir):
    configure(spark)
    return read_landing(spark, source_dir, "customer_records")


def _products(spark, source_dir):
    configure(spark)
    return read_landing(spark, source_dir, "product_catalog")


def _landing(spark, source_dir) -> layers.Landing:
    return layers.Landing(_customers(spark, source_dir), _products(spark, source_dir),
                          _feed(spark, source_dir))


def _store(spark, source_dir, name, df) -> DataFrame:
    return materialize_table(df, f"{dataset_root(spark, source_dir)}/{name}")


def _stg_orders(spark, source_dir):
    return staging.stg_orders(_feed(spark, source_dir))


def _new_folder(spark, source_dir, name) -> str:
    """A folder of this run's own, so that a job that reports on a whole store starts with an empty one."""
    return f"{dataset_root(spark, source_dir)}/{name}-{uuid.uuid4().hex[:12]}"


def _orders_snapshot(spark, source_dir) -> DataFrame:
    """Typed preferred versions, written once for a job that reads orders in several
    branches: each branch then scans the snapshot instead of re-running the dedup shuffle
    over the whole feed. A fresh folder per run keeps concurrent jobs apart."""
    path = f"{dataset_root(spark, source_dir)}/_work/stg_orders-{uuid.uuid4().hex[:12]}"
    return materialize_table(_stg_orders(spark, source_dir).drop("_raw_payload"), path)


def _fact_orders(spark, source_dir):
    return marts.fact_orders(_stg_orders(spark, source_dir))


def _items(spark, source_dir):
    return marts.fact_order_items(_stg_orders(spark, source_dir))


def _dim_products(spark, source_dir, as_of=AS_OF):
    return marts.dim_products(staging.stg_products(_products(spark, source_dir), as_of))


def _dim_customers(spark, source_dir, as_of=AS_OF):
    return marts.dim_customers(staging.stg_customers(_customers(spark, source_dir), as_of))


# Staging -------------------------------------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest typed version of each order in the feed (published as view ``stg_orders``)."""
    return publish_view(_stg_orders(spark, source_dir), "stg_orders")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed customer row, typed and cleaned (view ``stg_customers``)."""
    customers = staging.stg_customers(_customers(spark, source_dir), AS_OF)
    return publish_view(customers, "stg_customers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed product row, typed (view ``stg_products``)."""
    return publish_view(staging.stg_products(_products(spark, source_dir), AS_OF), "stg_products")


# Marts ---------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: staging customers without the payload (stored)."""
    return _store(spark, source_dir, "dim_customers", _dim_customers(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: staging products without the payload (stored)."""
    return _store(spark, source_dir, "dim_products", _dim_products(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar around the time of the last load (the latest ``landed_at`` of the feed)."""
    bounds = marts.calendar_bounds_from_feed(_feed(spark, source_dir))
    return _store(spark, source_dir, "dim_date", marts.dim_date(spark, as_of_frame=bounds))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact, one row per deduplicated order keyed ``order_id::product_id`` (stored)."""
    return _store(spark, source_dir, "fact_order_items", _items(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact at order grain, default mode (stored)."""
    return _store(spark, source_dir, "fact_orders", _fact_orders(spark, source_dir))


def fact_orders_from_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact rolled up from the item rows, with status and customer from staging (stored)."""
    orders = _orders_snapshot(spark, source_dir)
    return _store(spark, source_dir, "fact_orders_from_items",
                  marts.fact_orders_from_items(marts.fact_order_items(orders), orders))


def fact_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose latest version is DELIVERED (filtered after the dedup)."""
    return marts.fact_orders_by_status(_fact_orders(spark, source_dir), ("DELIVERED",))


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: days since sign-up, order count and revenue."""
    return marts.customer_metrics(_dim_customers(spark, source_dir),
                                  _fact_orders(spark, source_dir), AS_OF)


def product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: all-time units, item revenue and distinct orders."""
    return marts.product_metrics(_dim_products(spark, source_dir), _items(spark, source_dir))


# KPIs ----------------------------------------------------------------------------------

def daily_revenue_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored daily KPI, presented by date (a stored table keeps no order of its own)."""
    return kpis.sort_daily(_store(spark, source_dir, "daily_revenue_by_date",
                                  kpis.daily_revenue_by_date(_fact_orders(spark, source_dir))))


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and item revenue per order month and category (stored)."""
    stored = _store(spark, source_dir, "monthly_revenue_by_category",
                    kpis.monthly_revenue_by_category(_items(spark, source_dir), _dim_products(spark, source_dir)))
    return kpis.sort_monthly_by_category(stored)


def customer_ltv_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """First order time per customer and revenue in the 30 days from it (stored)."""
    facts = marts.fact_orders(_orders_snapshot(spark, source_dir))
    return _store(spark, source_dir, "customer_ltv_30d", kpis.customer_ltv_30d(facts))


def customer_ltv_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """First order time per customer and revenue in the 90 days from it."""
    return kpis.customer_ltv_90d(marts.fact_orders(_orders_snapshot(spark, source_dir)))


def top_products_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 known products with the highest item revenue since 90 days before as_of (stored)."""
    stored = _store(spark, source_dir, "top_products_90d",
                    kpis.top_products_90d(_items(spark, source_dir),
                                          _dim_products(spark, source_dir), AS_OF))
    return kpis.sort_top(stored, "revenue_90d")


def top_products_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 50 products by item revenue for orders in a fixed closed-open range (a snapshot)."""
    return kpis.top_products_between(_items(spark, source_dir), _dim_products(spark, source_dir))


def top_products_by_category_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 products per category by item revenue since 90 days before as_of."""
    top = kpis.top_products_by_category_90d(_items(spark, source_dir),
                                            _dim_products(spark, source_dir), AS_OF)
    return top.orderBy(F.col("category").asc_nulls_first(), "rank")


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of its month's item revenue."""
    monthly = kpis.monthly_revenue_by_category(_items(spark, source_dir), _dim_products(spark, source_dir))
    return kpis.category_contribution(monthly)


def rolling_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and order day, revenue of that day and of the trailing 30 days."""
    return kpis.rolling_customer_revenue(_fact_orders(spark, source_dir))


def daily_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average order value for every calendar day, zero on days without
    orders."""
    return kpis.daily_revenue_calendar(_fact_orders(spark, source_dir),
                                       marts.dim_date(spark, AS_OF))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, revenue and average order value per order month."""
    return kpis.monthly_revenue(_fact_orders(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying customers and orders per order month."""
    return kpis.monthly_active_customers(_fact_orders(spark, source_dir))


def customer_cohort_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and 30-day lifetime value per first-order month."""
    facts = marts.fact_orders(_orders_snapshot(spark, source_dir))
    return kpis.customer_cohort_ltv(kpis.customer_ltv_30d(facts))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-order month: customers, repeat customers and their share."""
    return kpis.repeat_purchase_rate(_fact_orders(spark, source_dir))


def daily_new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: orders of first-time, returning and unknown buyers."""
    return kpis.daily_new_vs_returning(marts.fact_orders(_orders_snapshot(spark, source_dir)))


def order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per order day and exact status text."""
    return kpis.order_status_daily(_fact_orders(spark, source_dir))


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and order days per day of week (1 = Sunday)."""
    return kpis.revenue_by_weekday(_fact_orders(spark, source_dir))


def daily_orders_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders and customers per order day."""
    return kpis.daily_orders_approx(_fact_orders(spark, source_dir))


def kpi_metrics_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, units and revenue by month, category and status, with all subtotals."""
    return kpis.kpi_metrics_cube(_stg_orders(spark, source_dir), _dim_products(spark, source_dir))


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return kpis.order_value_quantiles(_fact_orders(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as known at the end of each month, and what changed since the close before."""
    return restatements.revenue_restatements(_feed(spark, source_dir))


def order_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's price beside the catalogue price in force, and the revenue gained or lost."""
    return restatements.order_price_audit(_orders_snapshot(spark, source_dir), _dim_products(spark, source_dir))


def unified_customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day lifetime value per buyer, over all accounts that shared email addresses link. The table
    ``account_buyers`` keeps every account with its buyer."""
    tables = StoredTables(spark, dataset_root(spark, source_dir))
    facts = marts.fact_orders(_orders_snapshot(spark, source_dir))
    customers = staging.stg_customers(_customers(spark, source_dir), AS_OF)
    found = buyers.account_buyers(customers, facts, lambda df: tables.scan([tables.write("account_links", df)]))
    accounts = tables.replace("account_buyers", found)
    tables.discard_unpublished()
    return buyers.unified_customer_ltv(accounts, facts)


# Checks and rule reports ---------------------------------------------------------------

def _staging_relations(spark, source_dir):
    return layers.staging_relations(_landing(spark, source_dir), AS_OF)


def _marts_relations(spark, source_dir):
    orders = _orders_snapshot(spark, source_dir)
    return {
        "dim_customers": _dim_customers(spark, source_dir),
        "dim_products": _dim_products(spark, source_dir),
        "fact_order_items": marts.fact_order_items(orders),
        "fact_orders": marts.fact_orders(orders),
    }


def _kpi_relations(spark, source_dir):
    orders = _orders_snapshot(spark, source_dir)
    items, facts = marts.fact_order_items(orders), marts.fact_orders(orders)
    products = _dim_products(spark, source_dir)
    return {
        "daily_revenue_by_date": kpis.daily_revenue_by_date(facts),
        "monthly_revenue_by_category": kpis.monthly_revenue_by_category(items, products),
        "customer_ltv_30d": kpis.customer_ltv_30d(facts),
        "top_products_90d": kpis.top_products_90d(items, products, AS_OF),
    }


def check_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine staging column checks, one report row each."""
    return quality.check_report(_staging_relations(spark, source_dir), quality.STAGING_CHECKS)


def check_marts_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen marts column checks, one report row each."""
    return quality.check_report(_marts_relations(spark, source_dir), quality.MARTS_CHECKS)


def check_kpi_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six KPI column checks, one report row each."""
    return quality.check_report(_kpi_relations(spark, source_dir), quality.KPI_CHECKS)


def duplicate_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once where a relation promises a unique key."""
    rel = _staging_relations(spark, source_dir)
    orders = _orders_snapshot(spark, source_dir)
    rel["stg_orders"] = orders
    rel["fact_order_items"] = marts.fact_order_items(orders)
    rel["fact_orders"] = marts.fact_orders(orders)
    keys = [("stg_customers", "customer_id"), ("stg_products", "product_id"),
            ("stg_orders", "order_id"), ("fact_order_items", "order_item_id"),
            ("fact_orders", "order_id")]
    return quality.duplicate_key_violations(rel, keys)


def orphan_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order customer and product ids without a parent row, with their order counts."""
    rel = _staging_relations(spark, source_dir)
    return quality.orphan_order_keys(rel["stg_orders"], rel["stg_customers"], rel["stg_products"])


def unexpected_order_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside SHIPPED, DELIVERED and PROCESSING, with their counts."""
    return quality.unexpected_order_statuses(_stg_orders(spark, source_dir))


def revenue_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated orders breaking 'total = price x quantity' or 'nothing negative'."""
    return quality.revenue_rule_violations(_stg_orders(spark, source_dir))


def kpi_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the daily and monthly KPI revenue totals add up to their facts."""
    orders = _orders_snapshot(spark, source_dir)
    items, facts = marts.fact_order_items(orders), marts.fact_orders(orders)
    products = _dim_products(spark, source_dir)
    return quality.kpi_total_reconciliation(
        kpis.daily_revenue_by_date(facts), facts,
        kpis.monthly_revenue_by_category(items, products), items, products)


def quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split deduplicated orders into a clean table and a quarantine table (with the first
    broken rule) and return both together."""
    flagged = quality.with_rejection_reason(_stg_orders(spark, source_dir))
    root = dataset_root(spark, source_dir)
    staged = materialize_table(flagged, f"{root}/_work/orders_flagged")
    clean = materialize_table(staged.where("rejection_reason IS NULL"), f"{root}/orders_clean")
    held = materialize_table(staged.where("rejection_reason IS NOT NULL"),
                             f"{root}/orders_quarantine")
    return clean.unionByName(held)


# Audits --------------------------------------------------------------------------------

def landing_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per landing table, repeated rows included."""
    return audits.landing_row_counts({
        "customer_records": _customers(spark, source_dir),
        "product_catalog": _products(spark, source_dir),
        "order_feed": _feed(spark, source_dir),
    })


def order_feed_type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed feed column: NULL values and values that do not conform."""
    return audits.order_feed_type_audit(_feed(spark, source_dir))


def landing_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest arrival per landing table and whether it is within 24 hours of as_of."""
    return audits.landing_freshness({
        "customer_records": (_customers(spark, source_dir), "created_at"),
        "product_catalog": (_products(spark, source_dir), "created_at"),
        "order_feed": (_feed(spark, source_dir), "landed_at"),
    }, AS_OF, 24)


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: rows, timed rows, rows landing over 24 hours late, largest delay."""
    return audits.late_arriving_orders(_feed(spark, source_dir), 24)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status of every order, with when it began and ended."""
    return history.order_status_history(_feed(spark, source_dir))


def order_version_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id with several feed rows: versions, distinct times, tied top."""
    return audits.order_version_stats(_feed(spark, source_dir))


# Layer builds --------------------------------------------------------------------------

def _recorded(spark, source_dir, outcome: layers.LayerOutcome) -> DataFrame:
    layers.record_run(StoredTables(spark, dataset_root(spark, source_dir)), outcome.layer, AS_OF, outcome.report)
    return outcome.report


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging views, then report their nine checks and record the outcome."""
    return _recorded(spark, source_dir, layers.build_staging_layer(spark, _landing(spark, source_dir), AS_OF))


def build_marts_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dimensions, calendar and facts, then report their thirteen checks and record the outcome."""
    return _recorded(spark, source_dir, layers.build_marts_layer(
        spark, _landing(spark, source_dir), dataset_root(spark, source_dir), AS_OF))


def build_kpi_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the KPI tables from the marts (building the marts first, since KPIs read the
    stored marts), then run the six KPI checks and record the outcome."""
    target = dataset_root(spark, source_dir)
    layers.build_marts(spark, _landing(spark, source_dir), target, AS_OF)
    return _recorded(spark, source_dir, layers.build_kpi_layer(spark, target, AS_OF))


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and check staging, marts and KPIs in turn, stopping at the first failed layer."""
    return layers.refresh_all_layers(spark, _landing(spark, source_dir),
                                     dataset_root(spark, source_dir) + "/refresh", AS_OF)


def publish_checked_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and check staging and marts out of readers' sight; publish all tables or none."""
    return publication.publish_checked_layers(spark, _landing(spark, source_dir),
                                              f"{dataset_root(spark, source_dir)}/published", AS_OF)


def build_kpis_for_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts and KPI tables of delivered orders only; rows and revenue per table."""
    return publication.build_kpis_for_statuses(spark, _stg_orders(spark, source_dir), _dim_products(spark, source_dir),
                                               f"{dataset_root(spark, source_dir)}/delivered", AS_OF)


def clean_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marts and KPIs from valid customers, products and orders; rows per reason to be kept or not."""
    return publication.clean_refresh(spark, _landing(spark, source_dir), f"{dataset_root(spark, source_dir)}/clean", AS_OF)


# Landing loads --------------------------------------------------------------------------

SEED = 42


def _envelopes(spark, source_dir):
    configure(spark)
    return read_landing(spark, source_dir, "record_envelopes")


def ingest_orders_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest valid version of every order (stored); rows that break the landing contract are
    written with the rule they break."""
    root = dataset_root(spark, source_dir)
    checked = materialize_table(order_contract.checked_rows(_feed(spark, source_dir)), f"{root}/_work/order_rows_checked")
    materialize_table(checked.where("broken_rule IS NOT NULL"), f"{root}/quarantined_order_rows")
    return _store(spark, source_dir, "contract_orders", order_contract.orders_from_valid_rows(checked))


def ingest_customer_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows of accepted customer documents; rejected documents are written with
    their reason."""
    checked = envelopes.check_documents(_envelopes(spark, source_dir), envelopes.CUSTOMERS)
    _store(spark, source_dir, "rejected_customer_documents", envelopes.rejected_documents(checked))
    return envelopes.unwrap_records(checked, envelopes.CUSTOMERS)


def ingest_product_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows of accepted product documents; rejected documents are written with
    their reason."""
    checked = envelopes.check_documents(_envelopes(spark, source_dir), envelopes.PRODUCTS)
    _store(spark, source_dir, "rejected_product_documents", envelopes.rejected_documents(checked))
    return envelopes.unwrap_records(checked, envelopes.PRODUCTS)


def ingest_and_land_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land customers and products from the raw documents; rows loaded and documents rejected
    per table."""
    return landing_plans.land_envelopes(spark, _envelopes(spark, source_dir),
                                        f"{dataset_root(spark, source_dir)}/envelope_landing")


def generate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty seeded stand-in customers with names drawn from the landed customers."""
    return generate.generate_customers(_customers(spark, source_dir), 50, SEED, AS_OF)


def generate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty seeded stand-in products with names drawn from the landed catalog."""
    return generate.generate_products(_products(spark, source_dir), 30, SEED, AS_OF)


def generate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders drawn over the landed customers and (priced) products."""
    return generate.generate_orders(_customers(spark, source_dir), _products(spark, source_dir),
                                    500, SEED, AS_OF)


def generate_and_land(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate stand-in customers, products and orders and land them as three tables."""
    return landing_plans.generate_and_land(
        spark, _customers(spark, source_dir), _products(spark, source_dir),
        f"{dataset_root(spark, source_dir)}/generated_landing", 50, 30, 500, SEED, AS_OF)


# Incremental merge ----------------------------------------------------------------------

def incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the stored deduplicated orders table, 90 days of hourly batches
    per step, resuming after the last merged batch; returns the stored table, typed."""
    return incremental.merge_batches(spark, _feed(spark, source_dir),
                                     f"{dataset_root(spark, source_dir)}/order_merge")


def compact_order_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the feed to a new store in steps of 90 days, compact it, and report rows per landing month."""
    return incremental.compacted_months(spark, _feed(spark, source_dir), _new_folder(spark, source_dir, "compacted_orders"))


def incremental_kpi_refresh(spark: SparkSession, source_dir: str, since_batch: int = 16800) -> DataFrame:
    """Build the KPI tables from the batches before ``since_batch``, refresh them with the rest, and
    report every KPI row that this added, changed or removed."""
    feed, products = _feed(spark, source_dir), _dim_products(spark, source_dir)
    store = _new_folder(spark, source_dir, "kpi_refresh")
    states = []
    for batches in (feed.where(F.col("batch_id") < since_batch), feed):
        tables = kpi_refresh.refresh_kpis(spark, batches, products, store, AS_OF).tables
        states.append({name: tables.read(name) for name in kpi_refresh.KPI_KEYS})
    return kpi_refresh.kpi_differences(*states)
