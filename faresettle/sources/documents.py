"""Document sink and text-file readers.

A document is a DataFrame ``(file_name, line_no, line)``. :func:`write_documents` writes each
file_name as one text file with its lines in ``line_no`` order: the lines are hash-partitioned
by file name, sorted within partitions and written by Spark's partitioned text writer, and the
single part file of each name is then renamed into place, replacing an earlier file of that
name. Reading back numbers lines without funnelling a file through one task: each input split
is numbered locally and offset by the line counts of the splits before it.
"""

from __future__ import annotations

import urllib.parse
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, _, p, fs = _hadoop(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the visible files directly inside ``folder``."""
    _, _, p, fs = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the sub-folders directly inside ``folder``."""
    _, _, p, fs = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def write_documents(docs: DataFrame, out_dir: str) -> list[str]:
    """Write one text file per ``file_name`` into ``out_dir``; returns the written paths.

    Lines are written in ``line_no`` order, each ended by a newline. A file of the same name
    already in ``out_dir`` is replaced by a rename, so readers see the old or the new file.
    """
    spark = docs.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    (
        docs.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(staging)
    )
    jvm, conf, staging_path, fs = _hadoop(spark, staging)
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jvm.org.apache.hadoop.fs.Path(out_dir).toUri(), conf)

    def place(status) -> str | None:
        folder = status.getPath()
        if not status.isDirectory() or not folder.getName().startswith("file_name="):
            return None
        name = urllib.parse.unquote(folder.getName()[len("file_name="):])
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"document {name} was written as {len(parts)} parts")
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}")
        context.rename(parts[0], target, rename_options)
        return target.toString()

    # Renames are metadata calls on the driver; a few threads overlap their round trips.
    with ThreadPoolExecutor(max_workers=8) as pool:
        written = [p for p in pool.map(place, list(fs.listStatus(staging_path))) if p]
    fs.delete(staging_path, True)
    return sorted(written)


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_path, file_name, line_no, line)`` for every line of the given text files."""
    if not paths:
        return spark.createDataFrame([], "file_path string, file_name string, line_no bigint, line string")
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    local = raw.withColumn("_local", F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_seq")))
    blocks = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, ["file_path", "_block"]).select(
        "file_path", "file_name", (F.col("_offset") + F.col("_local")).cast("long").alias("line_no"), "line"
    )


def read_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Written documents read back as ``(file_name, line_no, line)``."""
    return read_lines(spark, paths).select("file_name", "line_no", "line")


def read_bank_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Detail records of any number of bank files, typed by the fixed-width bank layout.

    Header (``0``) and footer (``7``) records are skipped; a number field that does not parse
    gives NULL rather than failing the read.
    """
    lines = read_lines(spark, paths)
    line = F.col("line")
    return lines.filter(F.substring(line, 1, 1) == "1").select(
        "file_name",
        "line_no",
        F.concat(F.substring(line, 2, 3), F.substring(line, 6, 3)).alias("bsb"),
        F.substring(line, 9, 9).alias("account_nr"),
        F.substring(line, 19, 2).try_cast("int").alias("tran_code"),
        F.substring(line, 21, 10).try_cast("long").alias("settle_cents"),
        F.rtrim(F.substring(line, 31, 32)).alias("account_title"),
        F.substring(line, 63, 3).alias("bank_flag"),
        F.substring(line, 66, 15).alias("lodgement_nr"),
    )
