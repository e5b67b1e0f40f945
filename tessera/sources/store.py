"""The store: the folder where jobs write their side outputs.

Side outputs (new counter versions, exported feature hashes, appended verdicts,
reward rows, archived webhooks, quarantines, the refitted policy) go to
``<store root>/<table>``.  The root is the session setting ``tessera.store.dir``
when present, else a ``tessera-store`` folder inside the shared checkpoint
folder (``spark.checkpoint.dir``), so every executor sees the same files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from tessera.session import checkpoint_dir


# Version of the stored table layouts (schemas, partitioning, stream state).  It
# is part of every store path, so a layout change starts from fresh tables and
# checkpoints instead of reading state written in an older layout.
STORE_LAYOUT = "7"


def store_root(spark: SparkSession, data_dir: str) -> str:
    """The store folder for jobs reading ``data_dir``; one per input folder and layout."""
    root = spark.conf.get("tessera.store.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tessera-store"
    tag = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:8]
    return f"{root.rstrip('/')}/layout-{STORE_LAYOUT}/{tag}-{digest}"


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Path of one store table for jobs reading ``data_dir``."""
    return f"{store_root(spark, data_dir)}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def read_if_any(spark: SparkSession, path: str):
    """The parquet table at ``path``, or None when it does not exist or holds no files yet."""
    from pyspark.errors import AnalysisException

    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
