"""Versioned tables: append timestamped versions, read the newest per key.

Counter, membership and metric tables are append-only; the current value of a
key is its row with the greatest version timestamp.  ``latest_versions`` is one
hash aggregate (partial aggregation before the shuffle), so a hot key costs one
row per map task in the exchange, not one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, keys: Sequence[str], version: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Newest row per key: greatest ``version``, then greatest ``tie_breakers``.

    Exact duplicate rows collapse into one.  Values are compared as a struct, so
    the winner of a tie is deterministic regardless of partitioning.
    """
    value_cols = [c for c in df.columns if c not in keys]
    order = [version, *tie_breakers]
    rest = [c for c in value_cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_v")
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def latest_counters(counters: DataFrame) -> DataFrame:
    """Current counter value per (account, customer, metric)."""
    return latest_versions(
        counters, ["account_id", "customer_id", "metric_name"], "computed_at", ["metric_value"]
    ).select("account_id", "customer_id", "metric_name", "metric_value", "computed_at")


def latest_segment_verdicts(membership: DataFrame) -> DataFrame:
    """Current verdict per (account, customer, segment); negative verdicts are kept."""
    return latest_versions(
        membership, ["account_id", "customer_id", "segment_name"], "evaluated_at", ["in_segment"]
    ).select("account_id", "customer_id", "segment_name", "in_segment", "evaluated_at")


def latest_account_metrics(metrics: DataFrame) -> DataFrame:
    """Current value per (account, metric)."""
    return latest_versions(
        metrics, ["account_id", "metric_name"], "computed_at", ["metric_value"]
    ).select("account_id", "metric_name", "metric_value", "computed_at")


def append_version(df: DataFrame, path: str, version_col: str, job: str) -> None:
    """Write ``df`` as the rows that ``job`` adds to one version of the table at ``path``.

    Rows are partitioned by month, version instant and job; with dynamic partition
    overwrite a rerun of the job for the same instant replaces its own rows instead of
    adding them twice, and leaves those of other jobs alone.
    """
    out = df.withColumn("version_ms", F.unix_millis(F.col(version_col))).withColumn("job", F.lit(job))
    out = out.withColumn("month", F.date_format(F.col(version_col), "yyyyMM"))
    parts = ["month", "version_ms", "job"]
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_versions(spark, path: str) -> DataFrame:
    """All versions written by :func:`append_version`, without the partition columns."""
    df = spark.read.parquet(path)
    return df.drop("month", "version_ms", "job")


def read_version(spark, path: str, version_ms: int, like: DataFrame, job: str) -> DataFrame:
    """The rows that ``job`` wrote as one version (partition-pruned), with the columns of ``like``.

    The schema is given explicitly so an empty version (no data files) reads as
    an empty table rather than failing schema inference.
    """
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType(
        list(like.schema.fields)
        + [StructField("month", StringType()), StructField("version_ms", LongType()), StructField("job", StringType())]
    )
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.filter((F.col("version_ms") == F.lit(version_ms)) & (F.col("job") == job)).select(*like.columns)


def log_decisions(decisions: DataFrame, path: str) -> None:
    """Append decisions (with their feature snapshot) to the decision log, partitioned by month."""
    out = decisions.withColumn("month", F.date_format(F.col("created_at"), "yyyyMM"))
    out.write.mode("append").partitionBy("month").parquet(path)


def log_rewards(rewards: DataFrame, logged: DataFrame, path: str) -> DataFrame:
    """Append rewards whose decision has no logged reward yet; returns the rows appended."""
    fresh = rewards.join(logged.filter(F.col("decision_id").isNotNull()).select("decision_id"), "decision_id", "left_anti")
    # Materialise in the shared checkpoint folder first: ``logged`` may read the
    # very table being appended to, and the returned rows must be this append.
    fresh = fresh.checkpoint(eager=True)
    fresh.withColumn("month", F.date_format(F.col("created_at"), "yyyyMM")).write.mode("append").partitionBy("month").parquet(path)
    return fresh
