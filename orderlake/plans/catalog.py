"""Jobs around the catalog, the store registry, order generation, data
quarantine, forecasting and store segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import forecasting, generate, sales, stores
from orderlake.operators.payload_repair import repair_payloads
from orderlake.operators.silver import classify_payloads
from orderlake.plans.inputs import Inputs
from orderlake.schemas import TOPIC_SCHEMAS
from orderlake.sinks.topics import publish_records
from orderlake.sinks.warehouse import Warehouse, publish
from orderlake.sources.database import TableSource, read_table_parallel
from orderlake.sources.topics import TopicLog, distinct_records
from orderlake.streaming.lakehouse import Lakehouse

STORE_SPLIT_COLUMN = "store_key"
STORE_READS = 4


def order_generation_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 1,000 seeded orders per country from the catalog, publish them
    doubly encoded to topics orders and orderitems, return the records."""
    menu = Inputs(spark, data_dir).menu()
    orders, lines = generate.generate_orders(spark, menu, 1000, seed=42,
                                             base_time="2026-10-01 00:00:00")
    folder = Lakehouse.fresh(spark, "generated").staging("topics")
    publish_records(generate.topic_records(orders, lines), TopicLog(folder))
    return spark.read.parquet(folder).select("topic", "value", "timestamp")


def store_source(data_dir: str) -> TableSource:
    """The store registry as exported beside the other tables."""
    return TableSource("parquet", "store_master", {"path": f"{data_dir.rstrip('/')}/store_master.parquet"})


def store_master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry read in parallel slices of store_key, complete."""
    return read_table_parallel(spark, store_source(data_dir), STORE_SPLIT_COLUMN, STORE_READS)


def store_master_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registry, keep each store's current site, tidy the city and
    publish the store dimension ``dim_store`` (overwrite)."""
    extracted = store_master_extract(spark, data_dir)
    dim = stores.current_sites(extracted)
    warehouse = Warehouse("parquet", {"path": Lakehouse.fresh(spark, "dim").staging("warehouse")})
    publish(dim, warehouse, "dim_store")
    return warehouse.read(spark, "dim_store")


def sales_by_store_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales with each store's current site name and city."""
    store_sales = sales.sales_by(Inputs(spark, data_dir).orders(), ["Country", "StoreID"])
    dim = stores.current_sites(store_master_extract(spark, data_dir))
    return stores.name_store_sales(store_sales, dim)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split order and line records into quarantine (with a reason) and usable
    silver rows; both are written, the quarantine table is returned."""
    inp = Inputs(spark, data_dir)
    lake = Lakehouse.fresh(spark, "quarantine")
    parts, cached = [], []
    for topic in ("orders", "orderitems"):
        classified = classify_payloads(distinct_records(inp.records([topic])), topic).persist()
        cached.append(classified)
        usable = classified.where(F.col("reason").isNull()).select("parsed.*")
        lake.overwrite(f"silver_{topic}_usable", usable)
        parts.append(classified.where(F.col("reason").isNotNull())
                     .select("topic", "partition", "offset", "reason", "raw"))
    quarantine = lake.overwrite("payload_quarantine", parts[0].unionByName(parts[1]))
    for df in cached:
        df.unpersist()
    return quarantine


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily orders per store for the 14 days after the history."""
    return forecasting.forecast_daily_orders(Inputs(spark, data_dir).orders(), 14, 8)


def order_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far that forecast would have been off on past days, per store."""
    orders = Lakehouse.fresh(spark, "accuracy").overwrite("orders_clean", Inputs(spark, data_dir).orders())
    return forecasting.forecast_accuracy(orders, 14, 8)


def payload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field values recovered from damaged payloads; the repaired rows are
    written to ``orders_repaired`` and ``orderitems_repaired``."""
    inp, lake = Inputs(spark, data_dir), Lakehouse.fresh(spark, "repair")
    found = [lake.overwrite(f"{topic}_repaired", repair_payloads(distinct_records(inp.records([topic])), schema))
             .select("topic", "partition", "offset", F.explode("recovered").alias("field", "value")) for topic, schema in TOPIC_SCHEMAS.items()]
    return found[0].unionByName(found[1])


def store_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average orders per store and weekday, days without orders as zero."""
    return forecasting.store_weekday_profile(Inputs(spark, data_dir).orders())


def store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores grouped by item mix and order timing (k-means, k = 4)."""
    inp = Inputs(spark, data_dir)
    menu = inp.menu().where(F.col("Id").isNotNull())
    # The catalog is small and bounded; its ids name the feature columns.
    item_ids = sorted(r[0] for r in menu.select("Id").distinct().collect())
    feats = forecasting.store_features(inp.orders(), inp.lines(), item_ids)
    return forecasting.cluster_stores(feats, k=4, seed=7)
