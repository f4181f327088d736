"""Loads the scheme's tables under their declared schemas.

A table is one Parquet dataset ``<folder>/<name>.parquet``. The schema is declared, never
inferred: the file's own footer is checked against the declaration first, and a missing
column or a column of another type fails the read instead of being coerced or filled with
NULLs. Extra columns in the file are not returned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faresettle import schemas


class SchemaMismatch(ValueError):
    """A stored table does not fit its declared schema."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return declared == found


# (path, modification time, declared schema) of stored tables already checked in this process.
_CHECKED: set = set()


def _modification_time(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if the stored columns do not fit it.

    The footer check is repeated only when the dataset's modification time changes.
    """
    stamp = (path, _modification_time(spark, path), schema.json())
    if stamp not in _CHECKED:
        _check_stored_schema(spark, path, schema)
        _CHECKED.add(stamp)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def _check_stored_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, stored[field.name]):
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the scheme's tables, by name, from ``folder``."""
    return read_declared(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.TABLES[name])


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw terminal feed: every row, copies included, values untouched."""
    return read_table(spark, folder, "card_feed")


def open_tables(spark: SparkSession, source) -> Tables:
    """``source`` itself if it is a :class:`Tables` already, else the tables of that folder."""
    return source if isinstance(source, Tables) else Tables(spark, source)


class Tables:
    """Lazily loaded tables of one input folder; each is read at most once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "card_feed")

    @cached_property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.folder, "txn_ledger")

    @cached_property
    def terminals(self) -> DataFrame:
        return read_table(self.spark, self.folder, "terminal_map")

    @cached_property
    def merchants(self) -> DataFrame:
        return read_table(self.spark, self.folder, "merchant_accounts")

    @cached_property
    def organisations(self) -> DataFrame:
        return read_table(self.spark, self.folder, "organisations")

    @cached_property
    def settings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "settings")

    @cached_property
    def references(self) -> DataFrame:
        return read_table(self.spark, self.folder, "reference_values")

    @cached_property
    def settlements(self) -> DataFrame:
        return read_table(self.spark, self.folder, "settlement_history")

    @cached_property
    def run_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "run_log")
