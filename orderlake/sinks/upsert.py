"""Keyed upserts into a Parquet table from streaming micro-batches.

Parquet tables have no MERGE statement, so a keyed table is laid out in
``_bucket`` partitions (a hash of the key).  Each micro-batch:

1. arrives already reduced to at most one row per key (mergeable measures);
2. reads only the buckets it touches (partition pruning) and merges them
   with the batch rows using the table's combine expressions;
3. writes the merged buckets to a staging folder named for the batch id;
4. replaces exactly those buckets in the table (dynamic partition overwrite).

Step 4 works from the complete staging copy, so a batch replayed after a
failure redoes only the replacement and never counts a row twice.  A batch
whose buckets are all new (a new day of a time-keyed table) skips the
staging copy: a marker records that the buckets were new, so a replay just
writes them again.  This layout keeps the cost of a batch proportional to the
buckets it touches.

Combine expressions must be associative and commutative (sums, least,
greatest, sketch unions, max_by on a total order), so the final table does
not depend on how rows were grouped into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.streaming.lakehouse import Lakehouse

BUCKET = "_bucket"


class KeyedTable:
    """A table holding one row per key, merged batch by batch."""

    def __init__(self, lake: Lakehouse, table: str, schema: StructType, keys: list[str],
                 combine: dict[str, Callable[[str], Column]] | None = None, buckets: int = 16,
                 merge: Callable[[DataFrame], DataFrame] | None = None,
                 bucket_by: Column | None = None):
        """Rows are merged per key with ``combine`` (one aggregate per measure
        column), or by ``merge``, a function from the rows of touched buckets
        to their merged rows (for tables holding several rows per key, such
        as sessions).

        The bucket is a hash of the keys, or ``bucket_by``: for time-keyed
        results (windows, hours) the UTC day of the key, so a micro-batch
        rewrites only the days it touches - usually today - and a late record
        only its own day."""
        self.lake = lake
        self.bucket_by = bucket_by
        self.custom_merge = merge
        self.table = table
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine
        self.buckets = buckets
        self.full_schema = StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])
        self.path = lake.path(table)
        self._staged: dict[int, str] = {}
        lake.storage.mkdirs(self.path)

    def _drop_staging_before(self, batch_id: int) -> None:
        """Delete this run's staging copies of earlier batches.

        A batch starts only once the one before is committed, so those can no
        longer be replayed.
        """
        for earlier in [b for b in self._staged if b < batch_id]:
            self.lake.storage.delete(self._staged.pop(earlier))

    def _bucket(self) -> Column:
        if self.bucket_by is not None:
            return self.bucket_by.cast("int")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _merge(self, rows: DataFrame) -> DataFrame:
        if self.custom_merge is not None:
            return self.custom_merge(rows).select(*self.schema.fieldNames(), BUCKET)
        measures = [c for c in self.schema.fieldNames() if c not in self.keys]
        aggs = [self.combine[c](c).alias(c) for c in measures]
        return rows.groupBy(*self.keys, BUCKET).agg(*aggs)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch (any number of rows per key) into the table.

        When every bucket the batch touches is new, its rows are written
        straight into those buckets (a marker first records that they were
        new, so a replay simply rewrites them).  Otherwise the merged buckets
        are staged under the batch id and then swapped in.
        """
        spark = batch.sparkSession
        storage = self.lake.storage
        stage = f"{self.lake.staging(self.table)}/batch={batch_id}"
        done = f"{stage}/_MERGED"
        self._drop_staging_before(batch_id)
        if storage.exists(done):
            self._replace(spark.read.schema(self.full_schema).parquet(stage))
            return
        incoming = batch.select(*self.schema.fieldNames()).withColumn(BUCKET, self._bucket())
        incoming = self._merge(incoming).persist()
        try:
            touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
            if not touched:
                return
            direct = f"{stage}/_NEW_BUCKETS"
            if storage.exists(direct) or not any(
                    storage.exists(f"{self.path}/{BUCKET}={b}") for b in touched):
                storage.write_text(direct, ",".join(map(str, sorted(touched))))
                self._staged[batch_id] = stage
                self._replace(incoming)
                return
            self._staged[batch_id] = stage
            current = (self.read_all()
                       .where(F.col(BUCKET).isin(touched))
                       .select(*self.schema.fieldNames(), BUCKET))
            merged = self._merge(current.unionByName(incoming))
            (merged.repartition(BUCKET).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(stage))
            # Written only once the staging copy is complete.
            storage.write_text(done, ",".join(map(str, sorted(touched))))
        finally:
            incoming.unpersist()
        self._replace(spark.read.schema(self.full_schema).parquet(stage))

    def _replace(self, rows: DataFrame) -> None:
        """Overwrite exactly the buckets present in ``rows``, one file each."""
        (rows.select(*self.schema.fieldNames(), BUCKET).repartition(BUCKET)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))

    def read_all(self) -> DataFrame:
        return self.lake.spark.read.schema(self.full_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The table's rows (without the bucket column)."""
        return self.read_all().select(*self.schema.fieldNames())


def utc_day_number(column: str) -> Column:
    """Days since 1970-01-01 (UTC) of a timestamp column, as a bucket."""
    return F.floor(F.unix_seconds(F.col(column)) / F.lit(86400))


def sum_of(c: str) -> Column:
    return F.sum(c)


def min_of(c: str) -> Column:
    return F.min(c)


def max_of(c: str) -> Column:
    return F.max(c)


def hll_union_of(c: str) -> Column:
    return F.hll_union_agg(c, True)


class BatchTable:
    """A plain table of reduced micro-batches, for keys without bound.

    Every payload or every OrderID would touch nearly all buckets of a
    ``KeyedTable``.  Here each micro-batch is reduced to one row per key and
    written to its own partition ``batch=<id>``, so a write costs the batch and a
    replayed batch replaces itself.  Reading reduces all batches with one
    ``groupBy``; the result does not depend on how rows fell into batches.
    """

    def __init__(self, lake: Lakehouse, table: str, schema: StructType, keys: list[str],
                 combine: dict[str, Callable[[str], Column]]):
        self.lake = lake
        self.table = table
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine
        self.path = lake.path(table)
        lake.storage.mkdirs(self.path)

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        measures = [c for c in self.schema.fieldNames() if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*[self.combine[c](c).alias(c) for c in measures])

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        reduced = self.reduce(batch.select(*self.schema.fieldNames()))
        reduced.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """One row per key over all batches."""
        return self.reduce(self.lake.spark.read.schema(self.schema).parquet(self.path))
