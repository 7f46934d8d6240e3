"""Customers behind several accounts: accounts that share an email address are one buyer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.kpis import customer_ltv_30d

Store = Callable[[DataFrame], DataFrame]


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns a and b), as id and component.

    Each round hangs every id's larger neighbours, then its smaller ones, on the smallest id around it,
    until nothing moves; the number of rounds grows with the logarithm of the longest path. ``store``
    writes a round's links and reads them back, so a lost executor costs one round. Null ends and links
    of an id to itself are ignored.
    """
    def hung(edges: DataFrame) -> DataFrame:
        """Every neighbour v of u, and u itself, linked to the smallest id among them."""
        lowest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        return edges.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("id"), "low")

    def directed(pairs: DataFrame) -> DataFrame:
        return pairs.where("id <> low").select(F.greatest("id", "low").alias("u"), F.least("id", "low").alias("v")).distinct()

    edges = store(directed(links.select(F.col("a").alias("id"), F.col("b").alias("low")).where("a IS NOT NULL AND b IS NOT NULL")))
    before = None
    while True:
        larger = directed(hung(edges.union(edges.select("v", "u"))).where("id > low"))
        edges = store(directed(hung(larger)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state


def account_buyers(stg_customers: DataFrame, fact_orders: DataFrame, store: Store) -> DataFrame:
    """Every account (customer_id) with its buyer: the smallest id among all accounts that a chain of
    shared email addresses links. Addresses compare as staging cleans them; NULL links nothing."""
    accounts = stg_customers.select("customer_id").union(fact_orders.select("customer_id")).where("customer_id IS NOT NULL").distinct()
    # Accounts and addresses are linked with each other, so an address shared by many is as many links.
    # The letter in front keeps them apart and puts accounts first.
    links = stg_customers.where("customer_id IS NOT NULL AND email IS NOT NULL").select(
        F.concat(F.lit("a"), "customer_id").alias("a"), F.concat(F.lit("e"), "email").alias("b"))
    groups = connected_components(links, store).where(F.col("id").startswith("a")).select(
        F.substr("id", F.lit(2)).alias("customer_id"), F.substr("component", F.lit(2)).alias("buyer_id"))
    return accounts.join(groups, "customer_id", "left").select("customer_id", F.coalesce("buyer_id", "customer_id").alias("buyer_id"))


def unified_customer_ltv(buyers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per buyer with orders: accounts, orders, first order and revenue in the 30 days from it, over all
    of the buyer's accounts. ``buyers`` comes from ``account_buyers``."""
    orders = fact_orders.join(buyers, "customer_id").withColumn("customer_id", F.col("buyer_id"))
    counts = orders.groupBy("buyer_id").agg(F.count("*").alias("orders"))
    accounts = buyers.groupBy("buyer_id").agg(F.count("*").alias("accounts"))
    return counts.join(accounts, "buyer_id").join(customer_ltv_30d(orders).withColumnRenamed("customer_id", "buyer_id"), "buyer_id").select(
        "buyer_id", "accounts", "orders", "first_order_at", "revenue_30d")
