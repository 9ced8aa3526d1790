"""Market-basket analysis: frequent item sets, association rules, pair lift.

Baskets are the distinct ItemIDs per OrderID.  Frequent item sets and
association rules come from Spark's parallel FP-growth, which never
enumerates item combinations of a basket explicitly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


def baskets(lines: DataFrame) -> DataFrame:
    """One row per OrderID with the sorted distinct ItemIDs of its lines.

    ``collect_set`` is combined map-side, so a busy reused id carries one set
    of distinct items per task, bounded by the catalog size.
    """
    usable = lines.where(F.col("OrderItemID").isNotNull() & F.col("OrderID").isNotNull()
                         & F.col("ItemID").isNotNull())
    return (usable.groupBy("OrderID")
            .agg(F.array_sort(F.collect_set("ItemID")).alias("items")))


def _stored_baskets(lines: DataFrame) -> DataFrame:
    """The baskets written to the shared folder, since counting and mining both
    read them and FP-growth reads them twice."""
    df = baskets(lines)
    path = new_run_dir(df.sparkSession, "baskets")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fp_model(basket_df: DataFrame, min_count: int, n_baskets: int,
              min_confidence: float = 1.0):
    # FP-growth keeps sets with freq >= ceil(minSupport * n); choose minSupport
    # so that ceiling is exactly min_count.
    min_support = (min_count - 0.5) / n_baskets if n_baskets else 1.0
    fp = FPGrowth(itemsCol="items", minSupport=min(min_support, 1.0),
                  minConfidence=min_confidence)
    return fp.fit(basket_df.select("items"))


def _itemsets(model) -> DataFrame:
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("long").alias("freq"))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Item sets contained in at least ceil(min_support x baskets) baskets."""
    b = _stored_baskets(lines)
    n = b.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    return _itemsets(_fp_model(b, min_count, n))


def association_rules(lines: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y with X plus y frequent and confidence at least the bound,
    from one FP-growth pass (Spark ML derives the rules from its item sets)."""
    b = _stored_baskets(lines)
    n = b.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    rules = _fp_model(b, min_count, n, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"),
                        "confidence", "support", "lift")


def item_pair_affinity(lines: DataFrame, min_pair_count: int = 20) -> DataFrame:
    """Support, confidence both ways and lift of item pairs bought together in
    at least ``min_pair_count`` baskets.

    Each basket lists its pairs, counted before any shuffle; a basket holds at
    most the catalog's items, so their number is bounded."""
    b = _stored_baskets(lines)
    n = b.count()
    within = F.flatten(F.transform("items", lambda x, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias("item_a"), y.alias("item_b")))))
    pairs = (b.select(F.inline(within)).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))
             .where(F.col("pair_count") >= min_pair_count))
    singles = b.select(F.explode("items").alias("_item")).groupBy("_item").agg(
        F.count(F.lit(1)).alias("_n"))
    a = singles.select(F.col("_item").alias("item_a"), F.col("_n").alias("n_a"))
    bb = singles.select(F.col("_item").alias("item_b"), F.col("_n").alias("n_b"))
    joined = pairs.join(a, "item_a").join(bb, "item_b")
    support = F.col("pair_count") / F.lit(n)
    return joined.select(
        "item_a", "item_b", "pair_count", support.alias("support"),
        (F.col("pair_count") / F.col("n_a")).alias("confidence_ab"),
        (F.col("pair_count") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / F.lit(n)) * (F.col("n_b") / F.lit(n)))).alias("lift"))
