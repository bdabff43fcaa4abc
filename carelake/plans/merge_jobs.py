"""Patient merges: records that prove to be one person get one patient id in every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.components import connected
from carelake.plans.common import table
from carelake.sources import sinks
from carelake.workspace import job_dir

OWNERS = {"encounters": "patient_id", "obs": "person_id", "flat_obs": "person_id"}


def merge_patients(spark: SparkSession, base_dir: str, notices: DataFrame, target: str | None = None) -> DataFrame:
    """Re-key all patient tables after merge notices; returns each replaced id and what changed.

    ``notices`` has ``patient_id`` and ``same_as``, each row saying that two ids are one person. Notices
    chain in any order and length; the smallest id of a group survives. Rows with a null side are
    ignored. The tables are written as ``<name>.parquet`` in ``target`` (a fresh folder when none is
    named), with no change but the ids, and a second merge of them changes nothing.
    """
    folder = job_dir(spark, "patient_record_merge", target)
    pairs = notices.select(F.col("patient_id").alias("id"), F.col("same_as").alias("root")).where("id IS NOT NULL AND root IS NOT NULL")
    replaced = connected(pairs).where("id <> root").select(F.col("id").alias("replaced"), F.col("root").alias("surviving_id"))
    sinks.write_parquet(replaced, f"{folder}/replaced_ids")
    replaced = spark.read.parquet(f"{folder}/replaced_ids")
    out = replaced
    for name, owner in OWNERS.items():
        rows = table(spark, base_dir, name)
        keyed = rows.join(replaced, F.col(owner) == F.col("replaced"), "left")
        columns = [F.coalesce("surviving_id", owner).alias(owner) if c == owner else F.col(c) for c in rows.columns]
        sinks.write_parquet(keyed.select(*columns), f"{folder}/{name}.parquet")
        counts = rows.groupBy(F.col(owner).alias("replaced")).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        out = out.join(counts, "replaced", "left")
    return out.select(
        F.col("replaced").alias("patient_id"), "surviving_id", *[F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in OWNERS]
    )
