"""Warehouse jobs over the whole order history, archived and live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import star, stores
from orderlake.operators.silver import distinct_order_items, distinct_orders
from orderlake.plans.archive import publish_new_orders
from orderlake.plans.catalog import store_master_extract
from orderlake.plans.inputs import Inputs
from orderlake.schemas import ORDER_ITEM_SCHEMA, ORDER_SCHEMA
from orderlake.sinks.warehouse import Warehouse, publish
from orderlake.streaming.archive import backfill_rows
from orderlake.streaming.lakehouse import Lakehouse


def all_orders(inp: Inputs) -> DataFrame:
    """Distinct orders of the archive and the topic log together."""
    return distinct_orders(inp.silver_orders().unionByName(backfill_rows(inp.archive_lines(), "orders", ORDER_SCHEMA)))


def all_lines(inp: Inputs) -> DataFrame:
    """Distinct order lines of the archive and the topic log together."""
    return distinct_order_items(inp.silver_order_items().unionByName(backfill_rows(inp.archive_lines(), "orderitems", ORDER_ITEM_SCHEMA)))


def load_sales_star(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Write ``fact_order_lines``, ``dim_store`` and ``dim_item``; a rerun replaces all three."""
    inp = Inputs(spark, data_dir)
    publish(stores.current_sites(store_master_extract(spark, data_dir)), warehouse, "dim_store")
    publish(inp.menu(), warehouse, "dim_item")
    facts = star.order_line_facts(all_lines(inp), all_orders(inp), warehouse.read(spark, "dim_store"), warehouse.read(spark, "dim_item"))
    publish(facts, warehouse, "fact_order_lines")
    return warehouse.read(spark, "fact_order_lines")


def _new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse("parquet", {"path": Lakehouse.fresh(spark, label).staging("warehouse")})


def sales_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived and live order line as one fact, with the store and item dimensions beside it."""
    return load_sales_star(spark, data_dir, _new_warehouse(spark, "star"))


def warehouse_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, orders and revenue that incremental publishing never brought to the warehouse.

    Publishing appends orders with unseen ids only, so an order whose id was used
    before stays behind.  Those orders are written to ``orders_missing``, from
    where they can be published.
    """
    inp, lake = Inputs(spark, data_dir), Lakehouse.fresh(spark, "audit")
    live = lake.overwrite("orders_live", inp.orders())
    archived = lake.overwrite("orders_archived", backfill_rows(inp.archive_lines(), "orders", ORDER_SCHEMA))
    warehouse = Warehouse("parquet", {"path": lake.staging("warehouse")})
    publish_new_orders(spark, warehouse, archived, live)
    audited = lake.overwrite("orders_audited", star.missing_orders(live.unionByName(archived), warehouse.read(spark, "orders")))
    lake.overwrite("orders_missing", audited.where("missing").drop("missing"))
    return star.missing_by_country(audited)


def store_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived and live orders credited to the store site open on their day."""
    inp = Inputs(spark, data_dir)
    return stores.site_sales(all_orders(inp), store_master_extract(spark, data_dir), inp.table("store_clocks"))
