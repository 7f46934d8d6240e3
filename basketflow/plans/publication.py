"""Building whole sets of tables out of readers' sight and publishing them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import line_amount
from basketflow.operators import marts, quality
from basketflow.operators.staging import ORDER_COLUMNS
from basketflow.plans import layers
from basketflow.sources.tables import StoredTables


def publish_checked_layers(spark: SparkSession, landing: layers.Landing, target: str, as_of,
                           accepted=quality.ACCEPTED_STATUSES) -> DataFrame:
    """Build staging and marts, run all their checks, and show readers the new tables only if all pass.

    Besides the column checks, every order's customer and product must exist and its status must be one
    of ``accepted``. If a check fails, readers keep the tables of the last good run, the new ones are
    removed, and ``layer_runs`` names the failed checks. Returns one row per check.
    """
    tables = StoredTables(spark, target)
    written: dict[str, str] = {}

    def stored(relations: dict[str, DataFrame]) -> dict[str, DataFrame]:
        new = {name: tables.write(name, df) for name, df in relations.items()}
        written.update(new)
        return {name: tables.scan([folder]) for name, folder in new.items()}

    try:
        staging = stored(layers.staging_relations(landing, as_of))
        customers, products, orders = (staging[name] for name in ("stg_customers", "stg_products", "stg_orders"))
        facts = stored(layers.mart_relations(spark, customers, products, orders, as_of))
        report = quality.collect_report(spark, reduce(DataFrame.unionByName, [
            quality.check_report(staging, quality.STAGING_CHECKS),
            quality.order_reference_report(orders, customers, products, accepted),
            quality.check_report(facts, quality.MARTS_CHECKS)]))
        passed = report.where(~F.col("passed")).isEmpty()
        if passed:
            tables.publish(written)
        layers.record_run(tables, "staging and marts", as_of, report)
    finally:
        tables.discard_unpublished()
    return report.withColumn("published", F.lit(passed))


def build_kpis_for_statuses(spark: SparkSession, stg_orders: DataFrame, products: DataFrame, target: str, as_of,
                            statuses=("DELIVERED",)) -> DataFrame:
    """Both facts and the four KPI tables from orders in ``statuses`` only, published together.

    ``stg_orders`` holds the preferred versions, so an older version in a listed status doesn't bring an
    order back. Statuses compare as exact text, and NULL is never listed. Returns rows and revenue per table.
    """
    tables = StoredTables(spark, target)
    chosen = stg_orders.where(F.col("order_status").isin(list(statuses))).select(*ORDER_COLUMNS)
    snapshot = tables.scan([tables.write("chosen_orders", chosen)])
    facts = {"fact_order_items": marts.fact_order_items(snapshot), "fact_orders": marts.fact_orders(snapshot)}
    written = {name: tables.write(name, df) for name, df in facts.items()}
    stored = {name: tables.scan([folder]) for name, folder in written.items()}
    for name, df in layers.kpi_relations(stored | {"dim_products": products}, as_of).items():
        written[name] = tables.write(name, df)
    tables.publish(written)
    tables.discard_unpublished()
    revenue = {"fact_order_items": line_amount(F.col("quantity"), F.col("unit_price")), "fact_orders": F.col("order_total"),
               "customer_ltv_30d": F.col("revenue_30d"), "top_products_90d": F.col("revenue_90d")}
    return reduce(DataFrame.unionByName, [
        tables.scan([folder]).agg(F.count("*").alias("row_count"),
                                  F.sum(revenue.get(name, F.col("revenue"))).cast("decimal(38,2)").alias("revenue"))
        .select(F.lit(name).alias("relation"), "row_count", "revenue") for name, folder in written.items()])


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (with ``row_no`` and ``reason``) where all but the newest good row of a key are repeated.

    The row to keep is found per key, but joined by its number: a key with very many rows stays spread out.
    """
    newest = rows.where("reason IS NULL").groupBy(key).agg(F.max(F.struct("created_at", "row_no")).alias("newest"))
    kept = newest.select(F.col("newest.row_no").alias("row_no"), F.lit(True).alias("newest"))
    return rows.join(kept, "row_no", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("newest").isNull(), "repeated_key"))).drop("newest")


REASON_COUNTS = "relation string, reason string, row_count long"


def clean_refresh(spark: SparkSession, landing: layers.Landing, target: str, as_of,
                  accepted=quality.ACCEPTED_STATUSES) -> DataFrame:
    """Marts and KPIs from valid rows only; the others are quarantined with the first reason that applies.

    Customers need an email, products a price of at least 0 and a category, and each id keeps its newest
    row. Orders keep the rules of ``rejection_rules``, refer to customers and products that stay, and have
    an accepted status or none. A layer is published once its checks pass; after a failed one no later
    layer is built, and ``layer_runs`` names the checks. Returns rows per relation and reason ('kept' included).
    """
    tables = StoredTables(spark, target)
    staging = layers.staging_relations(landing, as_of)
    written: dict[str, str] = {}

    def numbered(name: str, *rules: tuple[str, F.Column]) -> DataFrame:
        rows = staging[name].select("*", F.monotonically_increasing_id().alias("row_no"), quality.first_broken(list(rules)).alias("reason"))
        return tables.scan([tables.write(f"{name}_checked", rows)])

    def divided(name: str, rows: DataFrame) -> DataFrame:
        """Store the rows by whether they stay, and return those that do."""
        checked = tables.scan([tables.write(f"{name}_checked", rows.drop("row_no"))])
        quarantined = tables.replace(f"{name}_quarantine", checked.where("reason IS NOT NULL"))
        kept = Observation()  # counts the rows that stay while they are stored
        written[name] = tables.write(name, checked.where("reason IS NULL").drop("reason").observe(kept, F.count("*").alias("row_count")))
        counts.append(quarantined.groupBy("reason").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("relation"), "reason", "row_count"))
        if kept.get["row_count"]:
            counts.append(spark.createDataFrame([(name, "kept", kept.get["row_count"])], REASON_COUNTS))
        return tables.scan([written[name]])

    counts: list[DataFrame] = []
    price = F.col("price")
    customers = divided("stg_customers", _one_per_key(numbered("stg_customers", ("null_email", F.col("email").isNull())), "customer_id"))
    products = divided("stg_products", _one_per_key(numbered(
        "stg_products", ("null_price", price.isNull()), ("negative_price", price < 0), ("null_category", F.col("category").isNull())), "product_id"))

    orders = staging["stg_orders"].withColumn("reason", quality.first_broken(list(quality.rejection_rules())))
    parents = {"customer_id": customers, "product_id": products}
    known = reduce(DataFrame.unionByName, [rows.select(F.lit(key).alias("key"), F.col(key).alias("id")) for key, rows in parents.items()])
    referred = landing.feed.unpivot([], list(parents), "key", "id").where("id IS NOT NULL").distinct()
    # Ids without a parent are few as a rule. Stored first, they reach the orders without a shuffle of whole orders.
    missing = tables.scan([tables.write("unknown_ids", referred.join(known, ["key", "id"], "left_anti"))])
    for key in parents:
        unknown = missing.where(F.col("key") == key).select(F.col("id").alias(key), F.lit(True).alias("unknown"))
        orders = orders.join(unknown, key, "left").withColumn("reason", F.coalesce("reason", F.when(
            F.col("unknown") | F.col(key).isNull(), F.lit(f"unknown_{key.removesuffix('_id')}")))).drop("unknown")
    orders = divided("stg_orders", orders.withColumn("reason", F.coalesce(
        "reason", F.when(~F.col("order_status").isin(list(accepted)), F.lit("unexpected_status")))))
    report = quality.collect_report(spark, reduce(DataFrame.unionByName, counts), REASON_COUNTS)

    relations = {"stg_customers": customers, "stg_products": products, "stg_orders": orders}
    for layer, checks in (("staging", quality.STAGING_CHECKS), ("marts", quality.MARTS_CHECKS), ("kpis", quality.KPI_CHECKS)):
        if layer != "staging":
            new = (layers.mart_relations(spark, customers, products, orders, as_of) if layer == "marts"
                   else layers.kpi_relations(relations, as_of))
            written = {name: tables.write(name, df) for name, df in new.items()}
            relations = {name: tables.scan([folder]) for name, folder in written.items()}
        passed = layers.record_run(tables, layer, as_of, quality.check_report(relations, checks))
        if not passed:
            break
        tables.publish(written)
    tables.discard_unpublished()
    return report
