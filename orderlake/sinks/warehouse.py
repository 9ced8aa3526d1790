"""Publishing snapshots to the analytics warehouse.

The warehouse is a writer format plus options: ``jdbc`` for SQL databases,
the Snowflake connector's format in production, or ``parquet`` folders.
Credentials are passed in by the caller for each call and never stored on
the object or written anywhere.

Publishing overwrites by default, so a rerun leaves exactly one copy of the
current snapshot; ``append_new_keys`` appends only rows whose key the target
does not hold yet (a left anti join against the target's keys), so rerunning
it appends nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


#: How databases say that a table does not exist.  Any other error is one.
NOT_FOUND = re.compile(r"42P01|42S02|ORA-00942|table or view not found|no such table"
                       r"|(table|relation|object)\b.{0,200}\bdoes not exist", re.IGNORECASE)


@dataclass(frozen=True)
class Warehouse:
    """Where warehouse tables live.

    For ``parquet`` the options hold ``path``, the folder of the tables; for
    ``jdbc`` they hold ``url`` and driver settings; other formats receive the
    options unchanged plus ``dbtable``.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def _table_path(self, table: str) -> str:
        return f"{self.options['path'].rstrip('/')}/{table}"

    def writer(self, df: DataFrame, table: str, credentials: dict[str, str] | None):
        w = df.write
        if self.format == "parquet":
            return w.format("parquet").option("path", self._table_path(table))
        opts = {k: v for k, v in self.options.items()}
        opts.update(credentials or {})
        w = w.format(self.format).options(**opts).option("dbtable", table)
        if self.format == "jdbc":
            # Keep the target's definition on overwrite; replace its rows.
            w = w.option("truncate", "true")
        return w

    def read(self, spark: SparkSession, table: str,
             credentials: dict[str, str] | None = None) -> DataFrame:
        if self.format == "parquet":
            return spark.read.parquet(self._table_path(table))
        opts = {**self.options, **(credentials or {})}
        return spark.read.format(self.format).options(**opts).option("dbtable", table).load()

    def exists(self, spark: SparkSession, table: str,
               credentials: dict[str, str] | None = None) -> bool:
        if self.format == "parquet":
            from orderlake.streaming.lakehouse import Storage
            return Storage(spark).exists(self._table_path(table))
        try:
            self.read(spark, table, credentials).schema
            return True
        except Exception as error:
            if NOT_FOUND.search(str(error)):
                return False
            raise


def publish(df: DataFrame, warehouse: Warehouse, table: str,
            credentials: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Copy a snapshot unchanged to a warehouse table (overwrite by default)."""
    warehouse.writer(df, table, credentials).mode(mode).save()


def append_new_keys(spark: SparkSession, df: DataFrame, warehouse: Warehouse, table: str,
                    key: str, credentials: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the target does not hold yet.

    The target's keys are read once (column-pruned) and anti-joined; rows of
    ``df`` sharing a new key are all appended.
    """
    if not warehouse.exists(spark, table, credentials):
        publish(df, warehouse, table, credentials, mode="errorifexists")
        return
    held = warehouse.read(spark, table, credentials).select(key).where(F.col(key).isNotNull()).distinct()
    new_rows = df.join(held, key, "left_anti").select(*df.columns)
    # Materialize before writing: the target is both read (for its keys) and
    # appended to.
    staged = new_run_dir(spark, "warehouse-append")
    new_rows.write.parquet(staged)
    publish(spark.read.schema(df.schema).parquet(staged), warehouse, table, credentials, mode="append")
