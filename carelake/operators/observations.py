"""Observation-level operators: de-duplication, the observation extract and cohorts.

The extract is the observation table left-joined to encounters on ``encounter_id``. Both are
fact tables that grow with the data, so neither side is broadcast by hint; Spark's adaptive
execution switches to a broadcast at run time only when a filtered side measures under
``spark.sql.autoBroadcastJoinThreshold``.

Rows whose ``encounter_id`` is NULL can never match, yet a sort-merge join hashes them all into
one shuffle partition (about 2% of observations here, far more on some sources). Adaptive
execution's skew-join handling (``spark.sql.adaptive.skewJoin.enabled``, on by default) detects
that partition at run time and splits it across tasks, which it can do for the preserved side of
a left outer join; the observation table is therefore scanned once, not once per key class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.tables import EXTRACT_COLUMNS, OBS_COLUMNS

ONCOLOGY_TYPES = (38, 39)
ENCOUNTER_FIELDS = ("patient_id", "encounter_datetime", "visit_id")


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per ``obs_id``; re-sent copies are identical, so any copy may stay.

    ``dropDuplicates`` on the key shuffles only once, on ``obs_id``, and dedupes map-side first.
    """
    return obs.dropDuplicates(["obs_id"]).select(*OBS_COLUMNS)


def _encounter_side(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        F.col("encounter_id").alias("_enc_id"),
        *[F.col(c) for c in ENCOUNTER_FIELDS],
    )


def observation_extract(obs: DataFrame, encounters: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 17-column enriched observation, one row per observation row.

    ``encounter_id`` and ``location_id`` are the observation's own. Observations with a NULL or
    unknown ``encounter_id`` stay, with NULL patient, time and visit. ``extra`` appends more
    observation columns after the 17.
    """
    enc = _encounter_side(encounters.where(F.col("encounter_id").isNotNull()))
    joined = obs.join(enc, obs["encounter_id"] == enc["_enc_id"], "left")
    return joined.select(*EXTRACT_COLUMNS, *extra)


def extract_for_encounter_ids(obs: DataFrame, encounters: DataFrame, ids: Sequence[int]) -> DataFrame:
    """The extract for observations whose own ``encounter_id`` is in ``ids``.

    The id filter is applied to both scans before the join, so it reaches both Parquet readers
    (or both database queries) as a pushed ``IN`` filter.
    """
    ids = [int(i) for i in ids]
    o = obs.where(F.col("encounter_id").isin(ids))
    enc = _encounter_side(encounters.where(F.col("encounter_id").isin(ids)))
    return o.join(enc, o["encounter_id"] == enc["_enc_id"], "left").select(*EXTRACT_COLUMNS)


def extract_for_encounter_types(obs: DataFrame, encounters: DataFrame, types: Sequence[int] = ONCOLOGY_TYPES) -> DataFrame:
    """The extract for observations whose encounter has one of ``types``.

    The type filter is pushed into the encounters scan; the join is then inner, which drops
    NULL and unknown keys without shuffling them.
    """
    e = encounters.where(F.col("encounter_type").isin([int(t) for t in types]))
    enc = _encounter_side(e)
    o = obs.where(F.col("encounter_id").isNotNull())
    return o.join(enc, o["encounter_id"] == enc["_enc_id"], "inner").select(*EXTRACT_COLUMNS)


def cohort_by_encounter_type(df: DataFrame, types: Sequence[int] = ONCOLOGY_TYPES) -> DataFrame:
    """Rows whose ``encounter_type`` is one of ``types``; NULL types are dropped, repeats kept."""
    return df.where(F.col("encounter_type").isin([int(t) for t in types]))


def cohort_by_encounter_id(df: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Rows whose ``encounter_id`` is one of ``ids``; repeats kept."""
    return df.where(F.col("encounter_id").isin([int(i) for i in ids]))


def cohort_keys(df: DataFrame) -> DataFrame:
    """The ``person_id, encounter_id`` keys of a cohort; duplicates stay."""
    return df.select("person_id", "encounter_id")
