"""Batch report jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that the
dashboard reads as tables write them under the session's shared folder
(``Lakehouse``) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from orderlake.operators import baskets, double_charges, lateness, net_sales, pricing, quality, sales, schema_drift, sketches, topic_stats
from orderlake.operators.silver import classify_payloads
from orderlake.plans.inputs import Inputs, not_null
from orderlake.schemas import TOPIC_SCHEMAS
from orderlake.sources.catalog import catalog_max_id
from orderlake.sources.topics import distinct_records
from orderlake.streaming.lakehouse import Lakehouse

MAIN_COUNTRIES = ("India", "USA", "UK")


# --- shared tables -----------------------------------------------------------

def clean_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated typed orders written as table ``orders_clean``."""
    lake = Lakehouse.fresh(spark, "clean")
    return lake.overwrite("orders_clean", Inputs(spark, data_dir).orders())


def clean_order_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated typed order lines written as table ``orderitems_clean``."""
    lake = Lakehouse.fresh(spark, "clean")
    return lake.overwrite("orderitems_clean", Inputs(spark, data_dir).lines())


def order_line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined to their orders on OrderID, written as ``order_lines_wide``."""
    inp = Inputs(spark, data_dir)
    lines = inp.lines().select("OrderItemID", "OrderID", "ItemID", "ItemName",
                               "Quantity", "TotalPrice")
    orders = inp.orders().select("OrderID", "Country", "StoreID", "OrderDate", "PaymentMethod")
    wide = lines.join(orders, "OrderID").select(
        "OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity", "TotalPrice",
        "Country", "StoreID", "OrderDate", "PaymentMethod")
    return Lakehouse.fresh(spark, "wide").overwrite("order_lines_wide", wide)


# --- sales and volume ----------------------------------------------------------

def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by(Inputs(spark, data_dir).orders(), ["Country"])


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by(Inputs(spark, data_dir).orders(), ["Country", "StoreID"])


def daily_order_volume_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_order_volume(Inputs(spark, data_dir).orders())


def store_daily_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per store and day (not written)."""
    return sales.store_daily_revenue(Inputs(spark, data_dir).orders())


def publish_store_daily_revenue(lake: Lakehouse, orders: DataFrame,
                                first_day: str | None = None,
                                last_day: str | None = None) -> DataFrame:
    """Rebuild table ``store_daily_revenue`` (partitioned by day) for the days
    in [first_day, last_day] (all days when not given).

    Other days are left untouched and a day that has no orders any more ends up
    empty, so a rerun for a range of days replaces exactly that range.
    """
    table = "store_daily_revenue"

    def in_range(rows: DataFrame) -> DataFrame:
        for day, keep in ((first_day, F.col("day") >= F.to_date(F.lit(first_day))), (last_day, F.col("day") <= F.to_date(F.lit(last_day)))):
            rows = rows if day is None else rows.where(keep)
        return rows

    rows = lake.overwrite(f"{table}_rebuilt", in_range(sales.store_daily_revenue(orders)))
    # One value for each day of the range that held rows before.
    emptied = in_range(lake.read_path(table, rows.schema)).select("day").subtract(rows.select("day")).collect()
    for (day,) in emptied:
        rows.drop("day").where("false").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{lake.path(table)}/day={day}")
    return lake.replace_partitions(table, rows, ["day"]).select("Country", "StoreID", "day", "orders", "revenue")


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table of orders and revenue per store and day."""
    lake = Lakehouse.fresh(spark, "gold")
    return publish_store_daily_revenue(lake, Inputs(spark, data_dir).orders())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_rollup(Inputs(spark, data_dir).orders())


def weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_revenue_growth(Inputs(spark, data_dir).orders())


def cumulative_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cumulative_store_revenue(store_daily_revenue_rows(spark, data_dir))


def store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.store_leaderboard(sales_by_store(spark, data_dir))


def payment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payment_mix(Inputs(spark, data_dir).orders())


def top_items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sales.top_items_by_country(inp.lines(), inp.orders())


def item_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sales.item_revenue_share(inp.lines(), inp.orders())


def basket_size_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sales.basket_size(inp.orders(), inp.lines())


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_value_percentiles(Inputs(spark, data_dir).orders())


def weekly_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_hour_heatmap(Inputs(spark, data_dir).orders())


def store_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.store_revenue_anomalies(store_daily_revenue_rows(spark, data_dir))


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each country earned per day after cancelled orders and line discounts."""
    inp = Inputs(spark, data_dir)
    return net_sales.net_revenue_daily(inp.extended_records("orders", StructField("Status", StringType())),
                                       inp.extended_records("orderitems", StructField("DiscountApplied", DoubleType())))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue change came from volume, prices and mix."""
    inp = Inputs(spark, data_dir)
    return net_sales.revenue_change_drivers(inp.item_records(), inp.orders())


# --- approximate and sampled ---------------------------------------------------

def approx_distinct_orders_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Inputs(spark, data_dir).silver_orders().where(F.col("OrderID").isNotNull())
    return sketches.approx_distinct_orders(orders, ["Country", "StoreID"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(Inputs(spark, data_dir).orders())


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_items(Inputs(spark, data_dir).lines())


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.stratified_sample(Inputs(spark, data_dir).orders(),
                                      {c: 0.01 for c in MAIN_COUNTRIES}, 0.1, seed=42)


# --- baskets --------------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(Inputs(spark, data_dir).lines(), 0.01)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(Inputs(spark, data_dir).lines(), 0.01, 0.3)


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.item_pair_affinity(Inputs(spark, data_dir).lines(), 20)


# --- quality and reconciliation --------------------------------------------------

def order_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of typed orders, written beside silver."""
    report = quality.order_quality_violations(Inputs(spark, data_dir).silver_orders())
    return Lakehouse.fresh(spark, "quality").overwrite("silver_orders_violations", report)


def order_item_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of typed order lines, written beside silver."""
    inp = Inputs(spark, data_dir)
    report = quality.order_item_quality_violations(inp.silver_order_items(), inp.menu())
    return Lakehouse.fresh(spark, "quality").overwrite("silver_orderitems_violations", report)


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.order_total_reconcile(inp.orders(), inp.lines())


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of orders with the same store, amount and basket within ten minutes."""
    inp = Inputs(spark, data_dir)
    orders = double_charges.orders_with_baskets(inp.orders(), inp.lines())
    return double_charges.double_charges(Lakehouse.fresh(spark, "charges").overwrite("order_baskets", orders), 600)


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.orphan_order_items(inp.lines(), inp.orders())


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.orders_without_items(inp.orders(), inp.silver_order_items())


def reused_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.reused_order_ids(inp.orders(), inp.order_records())


def store_global_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_global_id_check(Inputs(spark, data_dir).orders())


def price_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.price_change_audit(inp.item_records(), inp.menu())


def item_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit sales of each item before and after every price change, per country."""
    inp = Inputs(spark, data_dir)
    records = Lakehouse.fresh(spark, "prices").overwrite("line_records", inp.item_records())
    return pricing.price_elasticity(records, inp.orders())


def unknown_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    lines = not_null(inp.lines(), "ItemID")
    return quality.unknown_menu_items(lines, inp.menu())


def order_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_time_parse(Inputs(spark, data_dir).order_records())


def payload_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and line records whose payload cannot be used, with a reason."""
    inp = Inputs(spark, data_dir)
    parts = []
    for topic in ("orders", "orderitems"):
        recs = distinct_records(inp.records([topic]))
        parts.append(classify_payloads(recs, topic)
                     .select("topic", "partition", "offset", "reason", "raw"))
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("reason").isNotNull())


# --- topic log ------------------------------------------------------------------

def topic_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stats.topic_throughput_per_minute(Inputs(spark, data_dir).records())


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stats.partition_progress(Inputs(spark, data_dir).records())


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stats.late_records(Inputs(spark, data_dir).records(), 3600.0)


def late_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how much revenue arrived more than one hour after its order time."""
    inp = Inputs(spark, data_dir)
    arrivals = inp.table("topic_arrivals").where(F.col("topic") == "orders")
    return lateness.late_order_impact(inp.order_records(), arrivals, 3600.0)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types in the payloads of all topics, and what silver loses of them."""
    fields = schema_drift.payload_fields(distinct_records(Inputs(spark, data_dir).records()), TOPIC_SCHEMAS)
    return schema_drift.schema_drift(Lakehouse.fresh(spark, "drift").overwrite("payload_fields", fields))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stats.duplicate_messages(
        Inputs(spark, data_dir).records(["orders", "orderitems"]))


# --- catalog ----------------------------------------------------------------------

def menu_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).menu()


def menu_max_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_max_id(Inputs(spark, data_dir).menu())
