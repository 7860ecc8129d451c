"""Idempotent outputs and versioned state for ``foreachBatch`` jobs.

``foreachBatch`` runs at least once per micro-batch: after a failure the
same batch id is replayed with the same input.  Every write here is keyed by
the batch id and overwrites its own folder, so a replay rewrites the same
rows instead of adding duplicates:

* appended tables get one folder per batch, ``<root>/<table>/batch=<id>``;
* mutable tables and carried state get one version per batch,
  ``<root>/<table>/v=<id>``, computed only from version ``id - 1`` and the
  batch, so a replay recomputes the same version.

State is read back from these written tables, which also cuts the lineage
of long-running jobs.  The root must be a folder every executor can reach
(on a cluster: under ``spark.checkpoint.dir``).

A large table of which each batch changes few rows is a :class:`KeyedTable`:
its batches write the changed rows only.

Versions that no later batch can need are deleted, but only those that the
same run has written.  What an earlier run left stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INITIAL = -1
#: Later than any batch.
END = 10**12
#: After so many batches, a keyed table is written whole again.
FOLD_EVERY = 32


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))

    # appended tables ------------------------------------------------------

    def append(self, table: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.batch_path(table, batch_id))
        self.written.add(self.batch_path(table, batch_id))

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/batch={batch_id:012d}"

    def keep(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write an intermediate result of a batch and read it back.

        What follows starts from a plain table: plans stay short, nothing is
        computed twice and a lost executor costs no more than its own work.
        The results of earlier batches are deleted.
        """
        self.append(table, batch_id, df)
        for path in [p for p in self.written if p.startswith(f"{self.path(table)}/batch=") and p != self.batch_path(table, batch_id)]:
            self.remove(path)
        return self.spark.read.schema(df.schema).parquet(self.batch_path(table, batch_id))

    def appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All batches written so far (partition column dropped)."""
        if not self.has_any(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(
            f"{self.path(table)}/batch=*"
        )
        return df.select(*[f.name for f in schema.fields])

    def batches(self, table: str) -> list[int]:
        """The batches that an appended table has rows of, in increasing order."""
        return self._numbers(table, "batch=")

    def has_any(self, table: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # versioned tables -----------------------------------------------------

    def version_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/v={version:012d}" if version >= 0 else f"{self.path(table)}/initial"

    def write_version(self, table: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.version_path(table, version))
        self.written.add(self.version_path(table, version))

    def has_version(self, table: str, version: int) -> bool:
        return self.exists(self.version_path(table, version))

    def read_version(self, table: str, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.version_path(table, version))

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of a table, in increasing order."""
        return self._numbers(table, "v=")

    def _numbers(self, table: str, prefix: str) -> list[int]:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(prefix):]))
        return sorted(found)

    def latest_version(self, table: str, before: int, schema: T.StructType) -> DataFrame:
        """The newest version older than ``before`` (falls back to the initial one)."""
        older = [v for v in self.versions(table) if v < before]
        return self.read_version(table, older[-1] if older else INITIAL, schema)

    def remove(self, path: str) -> None:
        """Delete a folder if this run has written it."""
        if path in self.written:
            hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hpath, True)
            self.written.discard(path)

    def forget(self, table: str, batch_id: int) -> None:
        """Delete the versions that neither this batch nor a later one reads.

        A batch starts after the one before has been committed, so it needs the
        newest version older than itself only, also when it is run again.
        """
        for version in [v for v in self.versions(table) if v < batch_id][:-1]:
            self.remove(self.version_path(table, version))

    def init_version(self, table: str, df: DataFrame) -> None:
        """Write the initial version once; a restarted job keeps the first one."""
        if not self.has_version(table, INITIAL):
            self.write_version(table, INITIAL, df)


class KeyedTable:
    """A mutable table of which each batch replaces all rows of a few keys.

    A batch writes the new rows of the keys it has changed.  Every
    ``fold_every`` batches the changes are folded into a whole new copy, so the
    amount written grows with the changes and not with the table.  Keys never
    lose all their rows; a removed row is marked as such by its own columns.
    """

    def __init__(self, store: BatchStore, name: str, schema: T.StructType, key: str, fold_every: int = FOLD_EVERY):
        self.store, self.schema, self.key, self.fold_every = store, schema, key, fold_every
        self.whole, self.changes = name, f"{name}_changes"

    def _parts(self, before_whole: int, before_change: int) -> tuple[int, list[int]]:
        """The newest whole copy and the changes since."""
        copies = [v for v in self.store.versions(self.whole) if v < before_whole]
        base = copies[-1] if copies else INITIAL
        return base, [v for v in self.store.versions(self.changes) if base < v < before_change]

    def _read(self, base: int, changes: list[int]) -> DataFrame:
        table = self.store.read_version(self.whole, base, self.schema)
        if not changes:
            return table
        paths = [self.store.version_path(self.changes, v) for v in changes]
        reader = self.store.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("v", T.LongType())]))
        changed = reader.option("basePath", self.store.path(self.changes)).parquet(*paths)
        newest = F.max("v").over(Window.partitionBy(self.key))
        changed = changed.withColumn("_newest", newest).where("v = _newest").select(*self.schema.fieldNames())
        keys = changed.select(F.col(self.key).alias("_key")).distinct()
        return table.join(keys, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti").unionByName(changed)

    def init(self, rows: DataFrame) -> None:
        self.store.init_version(self.whole, rows)

    def before(self, batch_id: int) -> DataFrame:
        """The table as earlier batches left it."""
        return self._read(*self._parts(batch_id, batch_id))

    def current(self) -> DataFrame:
        return self.before(END)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the rows of all keys in ``rows``."""
        self.store.write_version(self.changes, batch_id, rows.select(*self.schema.fieldNames()))
        base, changes = self._parts(batch_id, batch_id + 1)
        if len(changes) >= self.fold_every:
            self.store.write_version(self.whole, batch_id, self._read(base, changes))

    def forget(self, batch_id: int) -> None:
        """Delete what neither this batch nor a later one reads (see :meth:`BatchStore.forget`)."""
        base, _ = self._parts(batch_id, batch_id)
        self.store.forget(self.whole, batch_id)
        for version in self.store.versions(self.changes):
            if version <= base:
                self.store.remove(self.store.version_path(self.changes, version))
