"""Readers that turn files into DataFrames with a declared schema.

Every reader selects columns by name and casts them to the declared type, so a
file written by another tool with ``int`` ids or extra columns still lands in
the same shape. Required columns are checked against the file footer before any
data is read, and a missing one raises ``ValueError`` naming it.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from galeworks.sources import schemas


def require_columns(columns: list[str], required: list[str], what: str) -> None:
    """Raise ``ValueError`` listing every required column absent from ``columns``."""
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields by name and cast them; absent fields become typed nulls.

    Floating NaN becomes NULL on entry so comparisons and ``coalesce`` behave.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.nanvl(c, F.lit(None).cast(field.dataType))
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType,
                       required: list[str] | None = None, what: str | None = None) -> DataFrame:
    """Read Parquet and conform it to ``schema`` after checking required columns."""
    raw = spark.read.parquet(path)
    require_columns(raw.columns, required or [], what or path)
    return _conform(raw, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``data_dir`` with its declared schema."""
    return read_parquet_table(spark, table_path(data_dir, name), schemas.TABLES[name],
                              schemas.REQUIRED.get(name), name)


def read_optional_table(spark: SparkSession, path: str | None, schema: T.StructType,
                        required: list[str] | None = None) -> DataFrame:
    """Read a table that may be absent: no path or a missing path gives an empty table.

    Any other read error propagates.
    """
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return read_parquet_table(spark, path, schema, required, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   required: list[str] | None = None) -> DataFrame:
    """Read headed CSV as all-string columns, then cast by name with ``try_cast``.

    Unparseable numbers become NULL instead of failing the job.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)
    require_columns(raw.columns, required or [], path)
    return typed_text(raw, schema)


def typed_text(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to the types of ``schema`` by name; absent ones become typed nulls."""
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            c = F.col(f"`{field.name}`")
            if not isinstance(field.dataType, T.StringType):
                if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ByteType)):
                    # Integers written as "4611.0" parse through double first.
                    c = c.try_cast("double").try_cast(field.dataType)
                else:
                    c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def _header_lines(spark: SparkSession, folder: str) -> tuple[dict[str, str], list[str]]:
    """The first line of each CSV file below ``folder``, by path, and the files without one.

    Damaged files have none, and files of no bytes count as absent. Only paths and first lines reach the driver.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.csv*").load(folder).select("path"))
    paths = sorted(r["path"] for r in listed.collect())
    if not paths:
        raise ValueError(f"no CSV files in {folder}")
    # Lines keep their order inside a file's first block, which one task reads.
    lines = (spark.read.option("ignoreCorruptFiles", True).text(paths)
             .select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
             .where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header")))
    heads = {_plain_path(r["file_path"]): r["header"] for r in lines.collect() if r["header"]}
    return heads, [p for p in paths if _plain_path(p) not in heads]


def _plain_path(path: str) -> str:
    """A file's path in one spelling: local files are named with one slash or with three."""
    return re.sub("^file:/+", "file:/", unquote(path))


def read_csv_directory(spark: SparkSession, folder: str, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """All rows of the CSV files below ``folder``, aligned by column name, and the unreadable files.

    Headers may name other columns or the same ones in another order; files with one header
    are read together, and columns that a file lacks are null. Every value stays text.
    Quoted values may hold line breaks, so a file is read by one task. Added columns:
    ``source_file``, and ``key_value``, the value of the first of ``keys`` that the file has.
    Raises ``ValueError`` if there is no file, none can be read, or one has no key column.
    """
    heads, unreadable = _header_lines(spark, folder)
    if not heads:
        raise ValueError(f"none of the {len(unreadable)} CSV files in {folder} can be read")
    by_header: dict[str, list[str]] = {}
    for path, header in heads.items():
        by_header.setdefault(header, []).append(path)
    parts = []
    for files in by_header.values():
        rows = spark.read.csv(files, header=True, multiLine=True, escape='"', inferSchema=False)
        key = next((k for k in keys if k in rows.columns), None)
        if key is None:
            raise ValueError(f"{files[0]} has none of the key columns {', '.join(keys)}")
        parts.append(rows.select("*", F.col("_metadata.file_path").alias("source_file"), F.col(key).alias("key_value")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), unreadable
