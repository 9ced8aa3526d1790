"""How late orders arrive, measured against their own order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import seconds_between
from orderlake.operators.sales import with_order_day
from orderlake.schemas import ORDER_COLUMNS


def late_order_impact(order_records: DataFrame, arrivals: DataFrame, allowed_s: float = 3600.0) -> DataFrame:
    """Orders and revenue per UTC day of order time, and how much of both came late.

    ``order_records`` are distinct parsed records with their ``partition`` and
    ``offset``; ``arrivals`` has (partition, offset, arrived_at) of one topic.
    An order arrives with the first of its records, so a retry does not make it
    late.  It is late when it arrives more than ``allowed_s`` seconds after its
    order time.  Orders without an order time or a known arrival are left out.
    """
    known = arrivals.groupBy("partition", "offset").agg(F.min("arrived_at").alias("arrived_at"))
    orders = (order_records.where(F.col("OrderID").isNotNull()).join(known, ["partition", "offset"])
              .groupBy(*ORDER_COLUMNS).agg(F.min("arrived_at").alias("arrived_at")).where(F.col("arrived_at").isNotNull()))
    delay = seconds_between(F.col("arrived_at"), F.col("order_time"))
    late = F.col("delay") > allowed_s
    revenue = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    return with_order_day(orders).withColumn("delay", delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), revenue("TotalAmount").alias("revenue"), F.count_if(late).alias("late_orders"),
        revenue(F.when(late, F.col("TotalAmount"))).alias("late_revenue"), F.max("delay").alias("max_delay_seconds"))
