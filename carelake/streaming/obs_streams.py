"""Structured Streaming jobs over the observation feed.

The feed is read with a declared schema from a folder where new Parquet files land. Each job
keeps its progress and state in a checkpoint folder, so a stopped or failed query restarts
where it left off: file sinks and idempotent ``foreachBatch`` writes make the output
exactly-once, and state (seen observation ids, running counts) survives the restart.

* ``stream_dedupe``: forwards the first copy of each ``obs_id``; later copies are dropped by
  the streaming de-duplication state, however late they arrive.
* ``stream_daily_counts``: per day and clinic, distinct observations; late rows update their
  day's count, copies do not. Updated counts are written per micro-batch.
* ``stream_extract``: enriches each arriving observation with its encounter (a stream-static
  left join), appending the 17-column extract.

State of the de-duplication grows with the number of distinct ids, so the stateful jobs start
their queries with the RocksDB state store, which keeps state on local disk and in the
checkpoint rather than on the executor heap (unless the session already names a provider).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.tables import ENCOUNTERS, EXTRACT_COLUMNS, OBS, OBS_COLUMNS


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and checkpoints."""

    source: str  # folder (or glob) where observation files land
    output: str
    checkpoint: str


def read_obs_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The observation feed as a stream, with the declared observation schema."""
    reader = spark.readStream.schema(OBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Start queries with the RocksDB state store when the session uses the in-heap default.

    The provider is fixed in a query's checkpoint when it first starts, so the setting only has
    to hold while the query starts; the session's own value is restored afterwards.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current and not current.endswith(_DEFAULT_PROVIDER_SUFFIX):
        yield
        return
    changelog = spark.conf.get(CHANGELOG_CONF, None)
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(CHANGELOG_CONF, "true")  # commit a change log per batch, snapshot now and then
    try:
        yield
    finally:
        for key, old in ((STATE_PROVIDER_CONF, current), (CHANGELOG_CONF, changelog)):
            if old:
                spark.conf.set(key, old)
            else:
                spark.conf.unset(key)


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def stream_dedupe(spark: SparkSession, paths: StreamPaths, available_now: bool = True, processing_time: str | None = None):
    """Append the first copy of each observation id to a Parquet folder."""
    firsts = read_obs_stream(spark, paths.source).dropDuplicates(["obs_id"]).select(*OBS_COLUMNS)
    writer = (
        firsts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    with disk_backed_state(spark):
        return _run(writer, available_now, processing_time)


def stream_extract(
    spark: SparkSession, paths: StreamPaths, encounters: DataFrame, available_now: bool = True, processing_time: str | None = None
):
    """Append each arriving observation, enriched with its encounter, to a Parquet folder."""
    obs = read_obs_stream(spark, paths.source)
    enc = encounters.select(F.col("encounter_id").alias("_enc_id"), "patient_id", "encounter_datetime", "visit_id")
    joined = obs.join(enc, obs["encounter_id"] == enc["_enc_id"], "left").select(*EXTRACT_COLUMNS)
    writer = (
        joined.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now, processing_time)


COUNT_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("obs_date", T.DateType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_daily_counts(spark: SparkSession, paths: StreamPaths, available_now: bool = True, processing_time: str | None = None):
    """Keep per-day, per-clinic distinct observation counts up to date.

    Each micro-batch's updated counts go to ``output/batch_id=N``, overwriting that one
    partition, so a micro-batch replayed after a failure rewrites the same rows instead of
    adding new ones. ``current_daily_counts`` reads the latest count per key.
    """
    firsts = read_obs_stream(spark, paths.source).dropDuplicates(["obs_id"])
    counts = firsts.groupBy(F.to_date("obs_datetime").alias("obs_date"), "location_id").agg(
        F.count(F.lit(1)).alias("n_obs")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("obs_date", "location_id", "n_obs").write.mode("overwrite").parquet(
            f"{paths.output}/batch_id={int(batch_id)}"
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    with disk_backed_state(spark):
        return _run(writer, available_now, processing_time)


def current_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count per ``(obs_date, location_id)`` written by ``stream_daily_counts``."""
    changes = spark.read.schema(COUNT_CHANGES_SCHEMA).parquet(output)
    latest = changes.groupBy("obs_date", "location_id").agg(F.max_by("n_obs", "batch_id").alias("n_obs"))
    return latest.select("obs_date", "location_id", "n_obs")


def extract_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the folder written by ``stream_extract``."""
    fields = {f.name: f for f in OBS.fields + ENCOUNTERS.fields}
    schema = T.StructType([fields[c] for c in EXTRACT_COLUMNS])
    return spark.read.schema(schema).parquet(output).select(*EXTRACT_COLUMNS)


def dedupe_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the folder written by ``stream_dedupe``."""
    return spark.read.schema(OBS).parquet(output).select(*OBS_COLUMNS)

