"""What tables of a format with schema merge and MERGE are asked to do; no such format is installed here."""

from __future__ import annotations

from types import SimpleNamespace

from orderlake.schemas import BRONZE_SCHEMA
from orderlake.streaming.ingest import BRONZE_POSITION_SCHEMA
from orderlake.streaming.lakehouse import Lakehouse


class Calls:
    """Notes every method called on it, with the arguments as text."""

    def __init__(self):
        self.made = []

    def __getattr__(self, name):
        return lambda *args: self.made.append((name, *map(str, args))) or self


def test_parquet_tables_grow_by_statement(spark):
    lake = Lakehouse.fresh(spark, "t_format")
    lake.create("t", BRONZE_SCHEMA)
    lake.ensure_columns("t", BRONZE_POSITION_SCHEMA)
    assert lake.read("t").columns == BRONZE_POSITION_SCHEMA.fieldNames() and lake.append_options() == {}


def test_merging_tables_grow_with_the_append(spark, monkeypatch):
    lake = Lakehouse.fresh(spark, "t_format")
    lake.create("t", BRONZE_SCHEMA)
    lake.table_format = "delta"
    statements = []
    monkeypatch.setattr(lake, "spark", SimpleNamespace(sql=statements.append, table=spark.table, catalog=SimpleNamespace(tableExists=lambda _: False)))
    lake.create("u", BRONZE_SCHEMA)
    assert len(statements) == 1 and " USING delta " in statements[0]
    lake.ensure_columns("t", BRONZE_POSITION_SCHEMA)  # left to the append
    assert len(statements) == 1 and lake.append_options() == {"mergeSchema": "true"}


def test_newer_rows_are_merged_by_key(spark):
    lake = Lakehouse.fresh(spark, "t_format")
    rows = Calls()
    lake.merge_newer("orders_current", rows, "OrderID", ["updated_at", "_offset"])
    names = [name for name, *_ in rows.made]
    assert names == ["alias", "mergeInto", "whenMatched", "updateAll", "whenNotMatched", "insertAll", "merge"]
    assert rows.made[1][1] == f"{lake.database}.orders_current"
    assert "orders_current.OrderID" in rows.made[1][2] and "new.updated_at" in rows.made[2][1]
