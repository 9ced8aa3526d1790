"""Approximate and sampled reports with bounded memory per group.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) or mergeable
  HLL sketches, a few kilobytes per group whatever its size.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters are weighted counts per item combined map-side, so each task
  ships one partial sum per item it saw.
* Sampling decides per row from a hash of the seed and the row, so the sample
  does not depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_COLUMNS

# Relative standard deviation of the distinct-count estimates.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders(silver_orders: DataFrame, keys: list[str],
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL OrderIDs per group.

    A distinct count ignores repeats, so the raw silver rows are counted
    directly without a prior deduplication shuffle.
    """
    return (silver_orders.groupBy(*keys)
            .agg(F.approx_count_distinct("OrderID", rsd).alias("est_orders")))


def approx_order_value_quantiles(orders: DataFrame,
                                 percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of TotalAmount per country, one pass."""
    valued = orders.where(F.col("TotalAmount").isNotNull())
    agg = valued.groupBy("Country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("TotalAmount", list(percentiles), accuracy).alias("_q"))
    names = ["p" + str(p).split(".")[1].ljust(2, "0") for p in percentiles]
    return agg.select("Country", "orders",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitter_items(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Items taking at least ``share`` of all units sold, with their units.

    The total is a scalar subquery over the per-item sums, which reuses the
    same aggregation instead of scanning the lines again.
    """
    per_item = (lines.where(F.col("ItemID").isNotNull())
                .groupBy("ItemID")
                .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("est_units")))
    total = per_item.select(F.sum("est_units")).scalar()
    return per_item.where(F.col("est_units") >= F.lit(share) * total)


def stratified_sample(orders: DataFrame, fractions: dict[str, float],
                      default_fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    Strata are exact Country values in ``fractions``; every other value,
    NULL included, uses ``default_fraction``.  The draw is a 64-bit hash of
    the seed and the whole row mapped to [0, 1).
    """
    fraction = F.lit(default_fraction)
    for country, f in fractions.items():
        fraction = F.when(F.col("Country") == country, F.lit(f)).otherwise(fraction)
    draw = (F.abs(F.xxhash64(F.lit(seed), *ORDER_COLUMNS) % F.lit(1 << 53))
            / F.lit(float(1 << 53)))
    return orders.where(draw < fraction).select(*ORDER_COLUMNS)
