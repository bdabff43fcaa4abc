"""A live appointment book: one current row per patient, kept from the observation feed.

State per patient is the latest appointment seen and the latest day with any observation. Both
are maxima, so rows may arrive in any order, late or more than once, and give the same book. A
patient's row is written again whenever it may have changed; the newest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.streaming.obs_streams import StreamPaths, _run, disk_backed_state, read_obs_stream

RETURN_DATE_CONCEPT = 5096

BOOK = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("obs_id", T.LongType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("scheduled_date", T.DateType()),
        T.StructField("seen_since", T.BooleanType()),
    ]
)


def appointments(obs: DataFrame) -> DataFrame:
    """The book of a batch or stream of observations; patients without an appointment are left out."""
    is_appointment = (F.col("concept_id") == RETURN_DATE_CONCEPT) & F.col("value_datetime").isNotNull()
    booked = F.struct("obs_datetime", "obs_id", "location_id", F.to_date("value_datetime").alias("scheduled_date"))
    state = obs.groupBy("person_id").agg(
        F.max(F.when(is_appointment, booked)).alias("booked"), F.max(F.to_date("obs_datetime")).alias("last_seen")
    )
    return state.where(F.col("booked").isNotNull()).select(
        "person_id", "booked.obs_id", "booked.location_id", "booked.scheduled_date",
        (F.col("last_seen") > F.to_date("booked.obs_datetime")).alias("seen_since"),
    )


def stream_appointments(
    spark: SparkSession,
    paths: StreamPaths,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Keep the book up to date with the feed.

    Each micro-batch's changed rows go to ``output/batch_id=N``, overwriting that one partition, so
    a micro-batch that is repeated after a failure leaves no second copy.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch_id={int(batch_id)}")

    book = appointments(read_obs_stream(spark, paths.source, max_files_per_trigger))
    writer = book.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    with disk_backed_state(spark):
        return _run(writer, available_now, processing_time)


def current_appointments(spark: SparkSession, output: str) -> DataFrame:
    """Each patient's newest row among those written by ``stream_appointments``."""
    changes = spark.read.schema(T.StructType([*BOOK.fields, T.StructField("batch_id", T.LongType())])).parquet(output)
    newest = changes.groupBy("person_id").agg(F.max_by(F.struct(*BOOK.names[1:]), "batch_id").alias("r"))
    return newest.select("person_id", "r.*")
