"""Parallel extraction of a business-database table.

The table is read in ``num_reads`` slices on ranges of a numeric split
column.  For JDBC, Spark's partitioned reader issues one query per slice;
the first slice also takes values below the lower bound and NULLs, the last
those above the upper bound, so the result never depends on the bounds.
The bounds are read from the table itself (one aggregate query), and
connection settings and credentials are passed in per call, never stored.

Other formats (a table exported to Parquet, a lakehouse table) are sliced
the same way with pushed-down range filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSource:
    """A database table: reader format, its options and the table name.

    For ``jdbc``, ``options`` holds ``url`` and driver settings; for file
    formats it holds ``path``.
    """

    format: str
    table: str
    options: dict[str, str] = field(default_factory=dict)


def _bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def read_table_parallel(spark: SparkSession, source: TableSource, split_column: str,
                        num_reads: int = 8, credentials: dict[str, str] | None = None) -> DataFrame:
    """Every row of the table once, read in ``num_reads`` parallel slices."""
    opts = {**source.options, **(credentials or {})}
    if source.format == "jdbc":
        reader = spark.read.format("jdbc").options(**opts)
        bounds_q = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {source.table}) b"
        lo, hi = reader.option("dbtable", bounds_q).load().first()
        if lo is None:
            return reader.option("dbtable", source.table).load()
        return (spark.read.format("jdbc").options(**opts)
                .option("dbtable", source.table)
                .option("partitionColumn", split_column)
                .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
                .option("numPartitions", str(num_reads))
                .load())
    path = opts.pop("path")
    base = spark.read.format(source.format).options(**opts).load(path)
    lo, hi = _bounds(base, split_column)
    if lo is None or num_reads <= 1:
        return base
    step = max(1, -(-(hi - lo + 1) // num_reads))
    col = F.col(split_column)
    slices = []
    for i in range(num_reads):
        start, end = lo + i * step, lo + (i + 1) * step
        if i == 0:
            cond = col.isNull() | (col < end)
        elif i == num_reads - 1:
            cond = col >= start
        else:
            cond = (col >= start) & (col < end)
        slices.append(base.where(cond))
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out
