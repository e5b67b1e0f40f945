"""Readers for the parquet tables of one data folder.

Readers only declare the scan; Catalyst prunes columns and pushes filters into
it.  ``events`` adds ``ts`` (a UTC timestamp) next to the epoch-millisecond
``timestamp`` so range filters can still be pushed down on the raw column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with ``row_position``: the 0-based row index in file order.

    The index comes from parquet row indexes plus per-file offsets.  The offsets
    are a small aggregate with one row per file (bounded by the file count, not
    the row count), broadcast back to the scan, so the rows themselves are never
    sorted or funnelled through one task.
    """
    df = read_table(spark, data_dir, name)
    cols = df.columns
    with_meta = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    per_file = with_meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        with_meta.join(F.broadcast(offsets), "_file")
        .select(*cols, (F.col("_offset") + F.col("_row_index")).alias("row_position"))
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded event log ``customer_events`` with a ``ts`` timestamp column."""
    df = read_table(spark, data_dir, "customer_events")
    return df.withColumn("ts", F.timestamp_millis("timestamp"))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The parquet table ``name`` of ``data_dir`` as a file stream, in file order.

    A table that is a folder of part files is itself the stream source, and part
    files added later are new input.  For a table of one file, its folder is the
    source and a glob filter selects the file.
    """
    schema = read_table(spark, data_dir, name).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    in_parts = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema)
    if not in_parts:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path.toString() if in_parts else data_dir.rstrip("/"))


def read_events(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The event log at ``path`` (files of ``fmt``), as a batch table or as a stream.

    A stream resumes from the position its query's checkpoint recorded; a batch
    read is the backfill path.  Either way ``ts`` is added next to ``timestamp``.
    """
    opts = options or {}
    if streaming:
        schema = spark.read.format(fmt).options(**opts).load(path).schema
        df = spark.readStream.format(fmt).schema(schema).options(**opts).load(path)
    else:
        df = spark.read.format(fmt).options(**opts).load(path)
    return df.withColumn("ts", F.timestamp_millis("timestamp"))
