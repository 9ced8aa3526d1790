"""The item catalog (menu): id, name and current price.

It lands as a CSV file with a byte-order mark, a header and zero-padded ids,
so every column arrives as text.  Typing turns ids and prices into integers
and leaves names untouched (trailing spaces and accents kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.fields import int_value
from orderlake.schemas import MENU_TEXT_SCHEMA


def read_menu_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed CSV with its header, declared schema, no inference.

    The header line (which carries the byte-order mark) is skipped, so the
    mark never reaches the data.
    """
    return (spark.read
            .option("header", "true")
            .option("encoding", "UTF-8")
            .option("enforceSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .schema(MENU_TEXT_SCHEMA)
            .csv(path))


def type_menu(menu_text: DataFrame) -> DataFrame:
    """Typed catalog rows: ``Id INT, Item STRING, Price INT``.

    '001' gives 1; text that is not a plain decimal integer gives NULL.
    """
    return menu_text.select(
        int_value(F.col("Id")).alias("Id"),
        F.col("Item"),
        int_value(F.col("Price")).alias("Price"),
    )


def catalog_max_id(menu: DataFrame) -> DataFrame:
    """Highest id, number of distinct ids, and whether ids are exactly 1..max."""
    ids = menu.where(F.col("Id").isNotNull())
    return ids.agg(
        F.max("Id").alias("max_id"),
        F.count_distinct("Id").alias("items"),
        F.min("Id").alias("_min"),
    ).select(
        "max_id",
        "items",
        F.coalesce((F.col("_min") == 1) & (F.col("items") == F.col("max_id")),
                   F.lit(False)).alias("dense"),
    )
