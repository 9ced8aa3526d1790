"""Helpers shared by the corpus operators: stored intermediates and lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import Block, blocks
from orderlake.session import new_run_dir
from orderlake.streaming.lakehouse import Storage

#: Slots of the filter that narrows a table to wanted ids: the filter has at
#: most this many rows, whatever the number of ids.
LOOKUP_SLOTS = 1 << 20
#: Delete the shuffle files of a query when it ends, not at some later garbage collection.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES, "false")
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared run folder and read it back.

    The result no longer depends on earlier stages, so a lost executor costs
    only the tasks it was running, and their shuffle files are deleted.
    """
    return _write(df, new_run_dir(df.sparkSession, label))


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A table as ``store`` returns it, deleted at the end of the ``with`` block.

    What is made from it has to be stored within the block.
    """
    path = new_run_dir(df.sparkSession, label)
    try:
        yield _write(df, path)
    finally:
        Storage(df.sparkSession).delete(path)


def _slot(name: str):
    return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(LOOKUP_SLOTS)).cast("int")


def _by_slot(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    slot = fresh(df, "_slot")
    used = ids.select(_slot(ids.columns[0]).alias(slot)).distinct()
    return df.withColumn(slot, _slot(key)).join(F.broadcast(used), slot, how).drop(slot)


def narrow(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key may be in the one-column table ``ids``.

    Ids are hashed to a fixed number of slots and the slots in use are
    broadcast.  Every wanted row stays; a few others may too, so an exact join
    has to follow, which then shuffles little of a wide table.
    """
    return _by_slot(df, key, ids, "left_semi")


def others(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows that ``narrow`` leaves out: none of them has a key in ``ids``."""
    return _by_slot(df, key, ids, "left_anti")


def without(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is not in the one-column table ``ids``; null keys stay."""
    drop = ids.select(F.col(ids.columns[0]).alias(fresh(df, "_id")))
    rest = narrow(df, key, ids)
    return others(df, key, ids).union(rest.join(drop, rest[key].cast("long") == drop[drop.columns[0]], "left_anti"))


def with_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text) of all rows that have an id."""
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                            ).where("doc_id is not null")


def map_words(df: DataFrame, make: Callable[[pa.RecordBatch, Block], dict], schema: str,
              fold_case: bool = False, start: Callable[[], Callable] | None = None) -> DataFrame:
    """Apply ``make(rows, block)`` to bounded blocks of (doc_id, text, ...) rows.

    ``make`` returns a dict of columns.  With ``start``, each task calls it
    once for a ``make`` of its own that may remember earlier rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start() if start else make
        for batch in batches:
            for block in blocks(batch.column("text"), fold_case):
                yield pa.RecordBatch.from_pydict(apply(batch.slice(block.first, block.rows), block))

    return df.mapInArrow(run, schema)


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
