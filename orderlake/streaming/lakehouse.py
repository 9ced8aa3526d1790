"""Tables and checkpoints of one deployment, kept together under one root.

Every layer table is an external Parquet table at ``<root>/tables/<name>``
registered in its own database, and every streaming query has its checkpoint
at ``<root>/checkpoints/<layer>/<name>``.  Because tables are registered by
location, a new session (a restarted job) re-attaches to the same data.

A checkpoint and its table belong together: a fresh checkpoint on a table
that already holds rows would replay or skip batches, and a checkpoint reused
for another table would resume from wrong positions.  ``pair`` records the
pairing on both sides and refuses a mismatch.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import new_run_dir

_SINK_MARKER = "_orderlake_sink"
_CHECKPOINT_MARKER = "_orderlake_checkpoint"


class CheckpointMismatch(RuntimeError):
    """A checkpoint does not belong to the table it is about to write."""


class SchemaConflict(RuntimeError):
    """An append would change the type of an existing column."""


class Storage:
    """Small file operations on any Hadoop-compatible URI, through the JVM."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def has_data_files(self, path: str) -> bool:
        """True when the folder holds any file not starting with '_' or '.'."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return False
        it = fs.listFiles(p, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def list_files(self, path: str) -> list[str]:
        """Full paths of the files directly in a folder."""
        p, fs = self._fs(path)
        return [str(st.getPath()) for st in fs.listStatus(p) if st.isFile()]

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._fs(src)
        d, _ = self._fs(dst)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.rename(s, d))


class Lakehouse:
    """Names and locations of layer tables and checkpoints under one root."""

    def __init__(self, spark: SparkSession, root: str, database: str, table_format: str = "parquet"):
        """``table_format`` is that of the tables it creates.  All but ``parquet``
        are taken to grow with an append (``mergeSchema``) and to know ``MERGE``,
        as Delta tables do; their connector has to be installed."""
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"invalid database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.table_format = table_format
        self.storage = Storage(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/tables'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lakehouse":
        """A new, empty lakehouse under the session's shared folder."""
        root = new_run_dir(spark, label)
        return cls(spark, root, f"{label}_{uuid.uuid4().hex[:10]}")

    @property
    def merges(self) -> bool:
        """Whether the table format adds columns and merges rows by itself."""
        return self.table_format != "parquet"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, layer: str, table: str) -> str:
        return f"{self.root}/checkpoints/{layer}/{table}"

    def staging(self, label: str) -> str:
        return f"{self.root}/staging/{label}"

    def exists(self, table: str) -> bool:
        return bool(self.spark.catalog.tableExists(f"{self.database}.{table}"))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create(self, table: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Register the table at its location (no-op when registered)."""
        if self.exists(table):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = ""
        if partition_by:
            part = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({cols}) USING {self.table_format}{part} "
                       f"LOCATION '{self.path(table)}'")
        if partition_by and not self.merges and self.storage.exists(self.path(table)):
            # Re-attaching existing data: register its partitions.
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def ensure_columns(self, table: str, schema: StructType) -> None:
        """Add the schema's missing columns (nullable) to the table.

        Rows written before read NULL in the new columns.  A column whose type
        would change is refused.  A format that merges schemas adds the columns
        itself, with the first append that has them (``append_options``).
        """
        current = {f.name: f.dataType for f in self.read(table).schema.fields}
        added = []
        for f in schema.fields:
            if f.name in current:
                if current[f.name] != f.dataType:
                    raise SchemaConflict(
                        f"column {f.name} of {table} is {current[f.name].simpleString()}, "
                        f"not {f.dataType.simpleString()}")
            else:
                added.append(f"`{f.name}` {f.dataType.simpleString()}")
        if added and not self.merges:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({', '.join(added)})")

    def append_options(self) -> dict[str, str]:
        """Writer options of an append that may bring new columns."""
        return {"mergeSchema": "true"} if self.merges else {}

    def merge_newer(self, table: str, rows: DataFrame, key: str, version: list[str]) -> None:
        """Merge one row per key into a table: new keys are inserted, and a row is
        replaced by one whose ``version`` columns are greater."""
        both = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in version])
        (rows.alias("new").mergeInto(f"{self.database}.{table}", F.col(f"{table}.{key}") == F.col(f"new.{key}"))
         .whenMatched(both("new") > both(table)).updateAll().whenNotMatched().insertAll().merge())

    def pair(self, table: str, checkpoint: str) -> None:
        """Check and record that ``checkpoint`` drives writes to ``table``."""
        st = self.storage
        table_path = self.path(table)
        sink_marker = f"{checkpoint}/{_SINK_MARKER}"
        cp_marker = f"{table_path}/{_CHECKPOINT_MARKER}"
        if st.exists(sink_marker) and st.read_text(sink_marker) != table_path:
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} writes {st.read_text(sink_marker)}, not {table_path}")
        if st.exists(cp_marker) and st.read_text(cp_marker) != checkpoint:
            raise CheckpointMismatch(
                f"table {table} is written by checkpoint {st.read_text(cp_marker)}, "
                f"not {checkpoint}")
        if not st.exists(cp_marker) and not st.exists(checkpoint) and st.has_data_files(table_path):
            raise CheckpointMismatch(
                f"table {table} already holds rows; a fresh checkpoint would not match them")
        if not st.exists(sink_marker):
            st.write_text(sink_marker, table_path)
        if not st.exists(cp_marker):
            st.write_text(cp_marker, checkpoint)

    def replace_partitions(self, table: str, df: DataFrame, partition_by: list[str],
                           cluster: bool = True) -> DataFrame:
        """Replace exactly the partitions present in ``df``; other partitions
        keep their rows.  Returns the whole table as read back.

        Partitioned tables are addressed by path (partition discovery), so a
        write touches only the folders of its partitions and no catalog
        bookkeeping per partition is needed.  With ``cluster`` the rows are
        first gathered by partition value, so each partition is written as
        one file - right for aggregated tables whose partitions are small (a
        day of store totals).
        """
        data_cols = [c for c in df.columns if c not in partition_by]
        ordered = df.select(*data_cols, *partition_by)
        if cluster:
            ordered = ordered.repartition(*partition_by)
        (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(table)))
        return self.read_path(table, ordered.schema)

    def read_path(self, table: str, schema: StructType) -> DataFrame:
        """A path-addressed (partitioned) table with its declared schema."""
        self.storage.mkdirs(self.path(table))
        return self.spark.read.schema(schema).parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's contents (or create it) and return it read back."""
        writer = df.write.mode("overwrite").format(self.table_format).option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database}.{table}")
        return self.read(table)
