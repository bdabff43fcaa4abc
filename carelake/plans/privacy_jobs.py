"""Privacy jobs: a research release without identities, and the erasure of patients."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.common import table
from carelake.sources import sinks
from carelake.workspace import job_dir

TEST_PATIENTS = (999,)
PLACEHOLDER_DATES = ("1900-01-01", "2099-01-01")
#: Dates move back by 1 to this many days.
MOST_SHIFT_DAYS = 365


def keyed_digest(secret: bytes, purpose: str, value: Column) -> Column:
    """HMAC-SHA-256 of ``value`` under ``secret`` as 64 hexadecimal digits; NULL for NULL.

    ``purpose`` separates uses of one secret, so equal numbers of different kinds share no digest.
    """
    block = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{purpose}:"), value.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def deidentified_research_extract(spark: SparkSession, base_dir: str, secret: bytes | None = None) -> DataFrame:
    """All observations without patient identifiers, true dates or free text.

    Patients and encounters get keyed pseudonyms, and all dates of one patient move back by the same
    1 to 365 days, so each history stays linked and its intervals stay true. Releases made with the
    same ``secret`` (at least 16 random bytes) link up; without one, a fresh secret is drawn and
    forgotten, so that release links to no other. The secret is in no output row or file, but Spark
    holds it in the query's plan: guard event logs of this job as you guard the secret.
    """
    if secret is None:
        secret = secrets.token_bytes(32)
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    digits = F.substring(keyed_digest(secret, "shift", F.col("person_id")), 1, 15)
    shift = (F.conv(digits, 16, 10).cast("long") % MOST_SHIFT_DAYS + 1).cast("int")
    value_date = F.to_date("value_datetime")
    real = ~value_date.isin(*[F.lit(d).cast("date") for d in PLACEHOLDER_DATES])
    needed = ("obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "value_coded", "value_drug", "value_numeric", "value_datetime")
    obs = table(spark, base_dir, "obs").select(*needed).dropDuplicates(["obs_id"])
    return obs.select(
        keyed_digest(secret, "patient", F.col("person_id")).alias("patient_key"),
        keyed_digest(secret, "encounter", F.col("encounter_id")).alias("encounter_key"),
        "concept_id",
        F.date_sub(F.to_date("obs_datetime"), shift).alias("obs_date"),
        "value_coded",
        "value_drug",
        "value_numeric",
        F.when(real, F.date_sub(value_date, shift)).alias("value_date"),
    )


def patient_record_erasure(
    spark: SparkSession, base_dir: str, patients: Sequence[int] = TEST_PATIENTS, target: str | None = None
) -> DataFrame:
    """Write all patient tables without the given patients; returns what each table lost.

    A key in ``loaded_encounters`` goes when every record of that encounter goes. The reduced tables
    are written as ``<name>.parquet`` in ``target`` (a fresh folder when none is named), so jobs can
    read them from there, and a second erasure of the same patients finds nothing.
    """
    folder = job_dir(spark, "patient_record_erasure", target)
    owners = {"encounters": "patient_id", "obs": "person_id", "flat_obs": "person_id"}
    marked = {
        name: table(spark, base_dir, name).withColumn("_gone", F.coalesce(F.col(owner).isin(*patients), F.lit(False)))
        for name, owner in owners.items()
    }
    keys = marked["encounters"].select("encounter_id", "_gone").unionByName(marked["flat_obs"].select("encounter_id", "_gone"))
    erased = keys.groupBy("encounter_id").agg(F.bool_and("_gone").alias("_gone")).where("_gone")
    loaded = table(spark, base_dir, "loaded_encounters").join(erased, "encounter_id", "left")
    marked["loaded_encounters"] = loaded.withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    counts = []
    for name, rows in marked.items():
        columns = table(spark, base_dir, name).columns
        sinks.write_parquet(rows.where(~F.col("_gone")).select(*columns), f"{folder}/{name}.parquet")
        counts.append(
            rows.agg(F.count(F.lit(1)).alias("n_before"), F.count_if("_gone").alias("n_removed")).select(
                F.lit(name).alias("table_name"), "n_before", "n_removed", (F.col("n_before") - F.col("n_removed")).alias("n_after")
            )
        )
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
