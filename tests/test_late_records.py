"""Streams give the same rows however the log is cut into micro-batches."""

from __future__ import annotations


def test_a_failing_warehouse_read_is_no_missing_table(spark):
    import pytest

    from orderlake.sinks.warehouse import NOT_FOUND, Warehouse

    with pytest.raises(Exception):
        Warehouse("no.such.format").exists(spark, "orders")
    assert NOT_FOUND.search('ERROR: relation "orders" does not exist') and not NOT_FOUND.search("password expired")
