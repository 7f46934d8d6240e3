"""Building and checking the staging, marts and KPI layers, and the full refresh.

A layer is written first and checked afterwards, as the pipeline has always done: its rows
are visible even when a check fails, and the failure stops every later layer.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators import kpis, marts, staging
from basketflow.operators.quality import (
    KPI_CHECKS,
    MARTS_CHECKS,
    STAGING_CHECKS,
    check_report,
    collect_report,
)
from basketflow.sources.landing import read_table
from basketflow.sources.sinks import materialize_table, path_exists, publish_view
from basketflow.sources.tables import StoredTables

log = logging.getLogger(__name__)

LAYERS = ("staging", "marts", "kpis")
MART_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_order_items", "fact_orders")
KPI_TABLES = ("daily_revenue_by_date", "monthly_revenue_by_category", "customer_ltv_30d",
              "top_products_90d")


@dataclass
class Landing:
    """The three landing tables a refresh reads."""
    customers: DataFrame
    products: DataFrame
    feed: DataFrame


@dataclass
class LayerOutcome:
    layer: str
    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def _failed(report: DataFrame) -> int:
    return report.where(~F.col("passed")).count()


def staging_relations(landing: Landing, as_of) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(landing.customers, as_of),
        "stg_products": staging.stg_products(landing.products, as_of),
        "stg_orders": staging.stg_orders(landing.feed),
    }


def build_staging_layer(spark: SparkSession, landing: Landing, as_of) -> LayerOutcome:
    """Publish the three staging relations as views, then run their nine checks."""
    relations = {name: publish_view(df, name) for name, df in staging_relations(landing, as_of).items()}
    report = collect_report(spark, check_report(relations, STAGING_CHECKS))
    return LayerOutcome("staging", report, _failed(report))


def build_marts(spark: SparkSession, landing: Landing, target: str, as_of) -> dict[str, DataFrame]:
    """Write the five marts tables under ``target`` and return scans of them.

    The order dedup runs once: its typed winners are written as a snapshot that both facts
    read, instead of each fact re-running the window over the whole feed.
    """
    rel = staging_relations(landing, as_of)
    orders = materialize_table(rel["stg_orders"].drop("_raw_payload"),
                               f"{target}/_work/stg_orders_snapshot")
    relations = mart_relations(spark, rel["stg_customers"], rel["stg_products"], orders, as_of)
    return {name: materialize_table(df, f"{target}/{name}") for name, df in relations.items()}


def mart_relations(spark: SparkSession, stg_customers: DataFrame, stg_products: DataFrame, stg_orders: DataFrame,
                   as_of) -> dict[str, DataFrame]:
    """The five marts tables over staging relations."""
    return {
        "dim_customers": marts.dim_customers(stg_customers),
        "dim_products": marts.dim_products(stg_products),
        "dim_date": marts.dim_date(spark, as_of),
        "fact_order_items": marts.fact_order_items(stg_orders),
        "fact_orders": marts.fact_orders(stg_orders),
    }


def kpi_relations(facts: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The four KPI tables over marts tables."""
    return {
        "daily_revenue_by_date": kpis.daily_revenue_by_date(facts["fact_orders"]),
        "monthly_revenue_by_category": kpis.monthly_revenue_by_category(facts["fact_order_items"], facts["dim_products"]),
        "customer_ltv_30d": kpis.customer_ltv_30d(facts["fact_orders"]),
        "top_products_90d": kpis.top_products_90d(facts["fact_order_items"], facts["dim_products"], as_of),
    }


def build_marts_layer(spark: SparkSession, landing: Landing, target: str, as_of) -> LayerOutcome:
    """Write dimensions, calendar and facts, then run their thirteen checks."""
    tables = build_marts(spark, landing, target, as_of)
    report = collect_report(spark, check_report(tables, MARTS_CHECKS))
    return LayerOutcome("marts", report, _failed(report))


def read_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{target}/{name}") for name in MART_TABLES}


def build_kpis(spark: SparkSession, target: str, as_of) -> dict[str, DataFrame]:
    """Write the four KPI tables from the stored marts and return scans of them."""
    relations = kpi_relations(read_marts(spark, target), as_of)
    return {name: materialize_table(df, f"{target}/{name}") for name, df in relations.items()}


def build_kpi_layer(spark: SparkSession, target: str, as_of) -> LayerOutcome:
    """Write the four KPI tables from the stored marts, then run their six checks."""
    tables = build_kpis(spark, target, as_of)
    report = collect_report(spark, check_report(tables, KPI_CHECKS))
    return LayerOutcome("kpis", report, _failed(report))


RUNS = "layer_runs"


def record_run(tables: StoredTables, layer: str, as_of, report: DataFrame) -> bool:
    """Add to the table ``layer_runs`` whether a layer passed, and which checks failed; returns whether it did."""
    failed = [f"{r.relation}.{r.column_name} {r.check_name}" for r in report.where(~F.col("passed")).collect()]
    row = (layer, str(as_of), "failed" if failed else "passed", failed, dt.datetime.now(dt.timezone.utc))
    run = tables.spark.createDataFrame(
        [row], "layer string, as_of string, status string, failed_checks array<string>, finished_at timestamp")
    tables.publish(added={RUNS: tables.write(RUNS, run.coalesce(1))})
    return not failed


STATUS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_checks", T.LongType()),
])
STATE_SCHEMA = T.StructType(STATUS_SCHEMA.fields + [T.StructField("run_id", T.StringType())])


class LayerFailed(RuntimeError):
    """A layer's checks failed; later layers were not built."""


def _read_state(spark: SparkSession, path: str, run_id: str) -> dict[str, tuple[str, int]]:
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema(STATE_SCHEMA).parquet(path).where(F.col("run_id") == run_id).collect()
    return {r["layer"]: (r["status"], r["failed_checks"]) for r in rows}


def _write_state(spark: SparkSession, path: str, run_id: str, statuses: dict[str, tuple[str, int]]) -> None:
    rows = [(layer, *statuses.get(layer, ("skipped", 0)), run_id) for layer in LAYERS]
    spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def refresh_all_layers(spark: SparkSession, landing: Landing, target: str, as_of,
                       resume: bool = True, raise_on_failure: bool = False) -> DataFrame:
    """Build and check staging, marts and KPIs in turn with one ``as_of`` for the whole run.

    A failed check stops the later layers, which are reported as skipped. Progress is
    recorded under ``target``; when a run with the same ``as_of`` stopped before finishing,
    a rerun starts at its first unfinished layer (a passed staging layer is re-published as
    views, which costs nothing). A run that finished starts over.
    """
    run_id = str(as_of)
    state_path = f"{target}/_refresh_state"
    previous = _read_state(spark, state_path, run_id) if resume else {}
    finished = previous and all(previous.get(x, ("",))[0] == "passed" for x in LAYERS)
    done = {} if finished else {k: v for k, v in previous.items() if v[0] == "passed"}

    statuses: dict[str, tuple[str, int]] = {}
    failed_layer = None
    for layer in LAYERS:
        if failed_layer:
            statuses[layer] = ("skipped", 0)
            continue
        if layer in done:
            if layer == "staging":
                for name, df in staging_relations(landing, as_of).items():
                    publish_view(df, name)
            statuses[layer] = done[layer]
            continue
        if layer == "staging":
            outcome = build_staging_layer(spark, landing, as_of)
        elif layer == "marts":
            outcome = build_marts_layer(spark, landing, target, as_of)
        else:
            outcome = build_kpi_layer(spark, target, as_of)
        statuses[layer] = ("passed" if outcome.passed else "failed", outcome.failed_checks)
        if not outcome.passed:
            failed_layer = layer
            log.warning("layer %s failed %d checks; later layers skipped", layer,
                        outcome.failed_checks)
        _write_state(spark, state_path, run_id, statuses)

    if failed_layer and raise_on_failure:
        raise LayerFailed(f"layer {failed_layer} failed its checks")
    rows = [(layer, *statuses[layer]) for layer in LAYERS]
    return spark.createDataFrame(rows, STATUS_SCHEMA)
