"""Jobs that read raw inputs or write tables: broker decoding, validation, event
publishing, counter and metric backfills, feature export and segment refresh.

Side outputs go to the store (:mod:`tessera.sources.store`).  Versioned writes
use the job's ``as_of`` as the version, so a rerun replaces its own version and
never adds a second copy; results are read back from what was written, which
also cuts the lineage of the multi-step jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import EVENT_TYPES, SAMPLE_AS_OF
from tessera.operators import accounts, counters, features, segments, validation
from tessera.session import materialize
from tessera.sources import store
from tessera.sources.broker import decode_records, encode_records, encoding_problem
from tessera.sources.feature_store import export_features
from tessera.sources.feature_store import load_features as load_feature_hashes
from tessera.sources.tables import events, read_table, read_with_position, stream_table
from tessera.sources.versioned import append_version, latest_counters, read_version

LOOKBACK_MS = 10 * 60 * 1000

DECODED_COLUMNS = (
    "partition",
    "offset",
    "event_id",
    "customer_id",
    "account_id",
    "event_type",
    "ts",
    "campaign_id",
    "product_id",
    "product_category",
    "amount",
    "email_subject",
)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat event rows of every decodable broker record (repeats kept)."""
    return decode_records(read_table(spark, data_dir, "event_messages")).select(*DECODED_COLUMNS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with its validity and first failing check; invalid rows are quarantined."""
    labelled = validation.validate_events(read_with_position(spark, data_dir, "customer_events"))
    quarantine = store.table_path(spark, data_dir, "event_quarantine")
    labelled.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return labelled.select("row_position", "event_id", "valid", "reason")


def broker_rejection_reason() -> F.Column:
    """First failing check of a decoded record, or null when it is valid."""

    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        F.when(missing("event_id"), F.lit("missing_event_id"))
        .when(missing("customer_id"), F.lit("missing_customer_id"))
        .when(missing("account_id"), F.lit("missing_account_id"))
        .when(F.col("ts").isNull(), F.lit("missing_timestamp"))
        .when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("bad_event_type"))
    )


def ingest_broker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event topic into the event table, exactly once.

    The topic (here its record table, read as a file stream) is consumed with a
    checkpoint, so a restart resumes from the last committed position.  Each
    micro-batch is decoded, checked, and written with the batch id as its
    partition: invalid events to the quarantine with a reason, valid ones to the
    event table.  Rewriting a batch's partition on replay keeps the sink
    idempotent.  Records delivered twice (same topic, partition, offset) are
    found among those already written, however late they or their copies are.
    """
    events_path = store.table_path(spark, data_dir, "broker_events")
    quarantine_path = store.table_path(spark, data_dir, "broker_quarantine")
    checkpoint = store.table_path(spark, data_dir, "_checkpoints/broker_events")
    decoded = decode_records(stream_table(spark, data_dir, "event_messages"))
    key = ["topic", "partition", "offset"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(key).cache()
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        fresh = batch
        for path in (events_path, quarantine_path):
            if low is not None and (written := store.read_if_any(spark, path)) is not None:
                # Offsets grow within each file, so the range skips most of what is stored.
                earlier = written.filter((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
                fresh = fresh.join(earlier.select(*key), key, "left_anti")
        labelled = fresh.select(*batch.columns).withColumn("reason", broker_rejection_reason()).withColumn("batch_id", F.lit(batch_id))
        good = labelled.filter(F.col("reason").isNull()).drop("reason")
        bad = labelled.filter(F.col("reason").isNotNull())
        for df, path in ((good, events_path), (bad, quarantine_path)):
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        batch.unpersist()

    query = (
        decoded.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = store.read_if_any(spark, events_path)
    if written is None:
        written = spark.createDataFrame([], decoded.schema)
    return written.select(*[c for c in DECODED_COLUMNS if c not in ("partition", "offset")], "partition", "offset")


def publish_events(spark: SparkSession, data_dir: str, sink: str = "files", kafka_options: dict | None = None) -> DataFrame:
    """Write valid events keyed and grouped by customer.

    ``sink="files"`` writes parquet in the order of account, customer and event time,
    in ranges of equal size: a customer's events sit together, and one with a large
    part of all events fills several files, each for a stretch of time.
    ``sink="kafka"`` writes them to the event topic, as :func:`encode_events` does.
    """
    good, _ = validation.split_valid(events(spark, data_dir))
    keyed = good.withColumn("key", F.col("customer_id"))
    if sink == "kafka":
        encode_records(good).write.format("kafka").options(**(kafka_options or {})).save()
        return keyed
    out = store.table_path(spark, data_dir, "published_events")
    (
        keyed.repartitionByRange("account_id", "customer_id", "timestamp")
        .sortWithinPartitions("account_id", "customer_id", "timestamp")
        .write.mode("overwrite")
        .parquet(out)
    )
    return spark.read.parquet(out)


def encode_events(spark: SparkSession, data_dir: str, sink: str = "files", kafka_options: dict | None = None) -> DataFrame:
    """Events as framed binary records of the event topic; those that do not fit its schema are quarantined.

    ``sink="files"`` writes the records as a table, ``sink="kafka"`` to the broker
    that ``kafka_options`` names (the Kafka package must be on the classpath).
    """
    rows = events(spark, data_dir)
    unfit = rows.withColumn("reason", encoding_problem()).filter(F.col("reason").isNotNull())
    unfit.write.mode("overwrite").parquet(store.table_path(spark, data_dir, "unencoded_events"))
    records = encode_records(rows)
    if sink == "kafka":
        records.write.format("kafka").options(**(kafka_options or {})).save()
        return records
    out = store.table_path(spark, data_dir, "event_records")
    records.write.mode("overwrite").parquet(out)
    return spark.read.schema(records.schema).parquet(out)


def rebuild_profiles(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Every customer's features and segments, rebuilt from the event log alone.

    Window counters and the purchase history form one version of the counter
    table, features are made from it and exported, their scores join the same
    version, and the seven rules are evaluated over all of it.
    """
    as_of_ms = to_epoch_ms(as_of)
    log = events(spark, data_dir)
    rebuilt = materialize(counters.customer_counters(log, as_of_ms).unionByName(counters.history_counters(log, as_of_ms)))
    vectors = features.customer_features(rebuilt, as_of_ms)
    vectors = materialize(vectors)
    _export(spark, data_dir, vectors, as_of_ms, "rebuild_profiles")
    scores = features.score_writeback(vectors, as_of_ms).filter(F.col("metric_name") != "days_since_last_purchase")
    version = rebuilt.unionByName(scores.select(*rebuilt.columns))
    path = store.table_path(spark, data_dir, "customer_counters")
    append_version(version, path, "computed_at", "rebuild_profiles")
    verdicts = segments.evaluate_from_counters(read_version(spark, path, as_of_ms, version, "rebuild_profiles"), as_of_ms)
    verdicts = materialize(verdicts)
    append_version(verdicts, store.table_path(spark, data_dir, "segment_membership"), "evaluated_at", "rebuild_profiles")
    held = verdicts.groupBy("account_id", "customer_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("in_segment") == 1, F.col("segment_name")))).alias("segments")
    )
    return vectors.drop("updated_at").join(held, ["account_id", "customer_id"])


def backfill_customer_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """All customer counters at ``as_of``, appended as one version of the counter table."""
    as_of_ms = to_epoch_ms(as_of)
    rows = counters.customer_counters(events(spark, data_dir), as_of_ms)
    path = store.table_path(spark, data_dir, "customer_counters")
    append_version(rows, path, "computed_at", "backfill_customer_counters")
    return read_version(spark, path, as_of_ms, rows, "backfill_customer_counters")


def expire_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Zeros for stored window counters that have no event in their window at ``as_of``.

    Without them the newest version of such a counter keeps its last value for
    ever when its customer has no new events.  Stored counters are the given table and
    what jobs have stored at earlier instants; the zeros join them as a version of
    ``as_of``.
    """
    as_of_ms = to_epoch_ms(as_of)
    stored = read_table(spark, data_dir, "customer_counters")
    path = store.table_path(spark, data_dir, "customer_counters")
    if (written := store.read_if_any(spark, path)) is not None:
        stored = stored.unionByName(written.filter(F.col("version_ms") < F.lit(as_of_ms)).select(*stored.columns))
    alive = counters.customer_counters(events(spark, data_dir), as_of_ms)
    rows = counters.expired_counters(latest_counters(stored), alive, as_of_ms)
    append_version(rows, path, "computed_at", "expire_counters")
    return read_version(spark, path, as_of_ms, rows, "expire_counters")


def backfill_account_metrics(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """The four account metrics at ``as_of``, appended as one version of the metric table."""
    as_of_ms = to_epoch_ms(as_of)
    rows = accounts.account_period_metrics(events(spark, data_dir), as_of_ms)
    path = store.table_path(spark, data_dir, "account_metrics")
    append_version(rows, path, "computed_at", "backfill_account_metrics")
    return read_version(spark, path, as_of_ms, rows, "backfill_account_metrics")


def _export(spark: SparkSession, data_dir: str, vectors: DataFrame, as_of_ms: int, job: str) -> DataFrame:
    hashes = export_features(vectors, as_of_ms).withColumn("exported_at", ts_lit(as_of_ms))
    path = store.table_path(spark, data_dir, "feature_store")
    append_version(hashes, path, "exported_at", job)
    return read_version(spark, path, as_of_ms, hashes, job).drop("exported_at")


def publish_features(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Export every profile's feature vector as a hash expiring 48 hours after ``as_of``."""
    as_of_ms = to_epoch_ms(as_of)
    vectors = features.customer_features(read_table(spark, data_dir, "customer_counters"), as_of_ms)
    return _export(spark, data_dir, vectors, as_of_ms, "publish_features")


def load_features(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Unexpired feature hashes as typed vectors with defaults."""
    return load_feature_hashes(read_table(spark, data_dir, "feature_store"), as_of)


def refresh_features(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, lookback_ms: int | None = LOOKBACK_MS) -> DataFrame:
    """Recompute, export and write back the vectors of the profiles changed within the lookback."""
    as_of_ms = to_epoch_ms(as_of)
    counter_rows = read_table(spark, data_dir, "customer_counters")
    changed = features.changed_profiles(counter_rows, as_of_ms, lookback_ms)
    vectors = features.customer_features(counter_rows, as_of_ms, profiles=changed)
    exported = _export(spark, data_dir, vectors, as_of_ms, "refresh_features")
    back = features.score_writeback(load_feature_hashes(exported, as_of_ms - 1), as_of_ms)
    append_version(back, store.table_path(spark, data_dir, "customer_counters"), "computed_at", "refresh_features")
    return load_feature_hashes(exported, as_of_ms - 1).drop("updated_at")


def refresh_segments(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, lookback_ms: int | None = LOOKBACK_MS) -> DataFrame:
    """Re-evaluate the seven rules for changed profiles, append the verdicts, return current membership.

    The membership table is the given ``segment_membership`` plus verdicts earlier
    runs appended; this run's verdicts are the version of ``as_of``.
    """
    as_of_ms = to_epoch_ms(as_of)
    fresh = segments.refreshed_verdicts(read_table(spark, data_dir, "customer_counters"), as_of_ms, lookback_ms)
    path = store.table_path(spark, data_dir, "segment_membership")
    stored = read_table(spark, data_dir, "segment_membership")
    if (written := store.read_if_any(spark, path)) is not None:
        earlier = written.filter(F.col("version_ms") < F.lit(as_of_ms)).select(*stored.columns)
        stored = stored.unionByName(earlier)
    append_version(fresh, path, "evaluated_at", "refresh_segments")
    written = read_version(spark, path, as_of_ms, fresh, "refresh_segments")
    return segments.merge_verdicts(stored, written)
