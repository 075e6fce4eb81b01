"""Tables that change by whole snapshots, and append-only batch landing.

Without a transactional table format, a table is made safe to update the way
Spark users usually do it on plain files: every change writes a complete new
snapshot folder, and a numbered pointer file, created only if it does not yet
exist, names the current snapshot. A reader sees either the old or the new
snapshot, never a half-written one; a job stopped mid-write leaves an unnamed
folder that no reader ever opens.

Batch landing works the same way per batch: a batch is written to a fresh
scratch folder and then renamed to its final name; the rename is the commit,
and a marker file records it for resuming.

All file operations go through Hadoop's FileSystem API, so the same code runs
on a local disk, HDFS or any file system Spark is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``; False when it already exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


class SnapshotTable:
    """A parquet table replaced snapshot by snapshot under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _pointers(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_pointers") if n.isdigit())

    def current(self) -> str | None:
        """Folder of the current snapshot, or None before the first commit."""
        nums = self._pointers()
        if not nums:
            return None
        name = read_text(self.spark, f"{self.root}/_pointers/{nums[-1]:010d}")
        return f"{self.root}/{name}"

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(cur)

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot and make it current."""
        base = self._pointers()
        name = f"snap-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.root}/{name}")
        nxt = (base[-1] + 1) if base else 0
        if not create_text(self.spark, f"{self.root}/_pointers/{nxt:010d}", name):
            raise RuntimeError(f"another writer committed to {self.root} concurrently")
        return f"{self.root}/{name}"
